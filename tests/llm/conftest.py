from __future__ import annotations

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts; every row also has columns whose names the operators use themselves."""

    def make(texts, sources=None, first_id=0):
        ids = [t[0] if isinstance(t, tuple) else first_id + i for i, t in enumerate(texts)]
        texts = [t[1] if isinstance(t, tuple) else t for t in texts]
        rows = list(zip(ids, texts, sources or [None] * len(texts)))
        clashing = ("key", "print", "gone", "at", "last", "spans", "label", "place", "component_id", "kept")
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return docs.withColumns({c: F.lit("extra") for c in clashing}).repartition(3)

    return make
