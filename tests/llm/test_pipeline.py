"""The corpus pipeline from documents to packed sequences, on small tables made up here."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from starledger.llm import work

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdefghilmnoprstu"), RNG.integers(3, 9))) for _ in range(900)]


def prose(n: int) -> str:
    return ". ".join(" ".join(RNG.choice(WORDS, 9)).capitalize() for _ in range(n)) + "."


def junk() -> str:
    return "".join(RNG.choice(list("$%&#@!<>01 "), 300))


def test_pipeline_keeps_one_of_each_good_document_in_the_order_of_the_mix(spark, tmp_path, monkeypatch):
    good = [prose(int(RNG.integers(20, 60))) for _ in range(240)]
    rows = [(i, text, "web" if i % 3 else "books") for i, text in enumerate(good)]
    rows += [(1000 + i, junk(), "web") for i in range(200)]
    rows += [(2000 + i, good[7].replace(" ", "  "), "web") for i in range(50)] + [(3000, good[8] + " again", "books")]
    docs = spark.createDataFrame([(*r, "en", len(r[1])) for r in rows], "doc_id long, text string, source string, lang string, n_chars long")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], int(r[0] < 1000 or r[0] >= 2000), 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    written = {}

    def keep(df, name):
        written[name] = work.materialise(df, name)
        return written[name]

    monkeypatch.setattr(corpus_pipeline, "materialise", keep)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(240))
    assert all(df.columns == docs.columns for df in written.values())
    used = defaultdict(int)
    for r in pieces:
        used[r.sequence_id] += r.length
        assert r.offset + r.length <= 1024
    assert sum(used.values()) > 0.9 * 1024 * len(used)
    # Files in name order hold the mix in order, and so do the sequences made from them.
    parts = written["source-mixing"].select("doc_id", F.col("_metadata.file_name").alias("file")).collect()
    files = sorted({r.file for r in parts})
    number = {file: int(file.split("-")[1]) for file in files}
    assert {(r.doc_id, number[r.file]) for r in parts} == {(r.doc_id, r.sequence_id >> 46) for r in pieces}
