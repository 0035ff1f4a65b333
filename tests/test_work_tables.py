"""How the tables between two stages of a job are stored."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq


def test_row_images_are_stored_whole(spark, tmp_root):
    spark.range(200).selectExpr("parse_json(concat('{\"order_id\": ', id, ', \"status\": \"open\"}')) as image").coalesce(1).write.parquet(f"{tmp_root}/t")
    (part,) = Path(f"{tmp_root}/t").glob("*.parquet")
    assert {c.path for c in map(pq.ParquetFile(part).schema.column, range(2))} == {"image.value", "image.metadata"}
    assert len(pq.ParquetFile(part).schema) == 2
