"""The ingest against a plain two-pass model, over whole test tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from starledger import jobs, spec
from tests import outcome_model as model


def _messages(path: str):
    for r in pq.read_table(path).to_pylist():
        ts = r["timestamp"]
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        yield {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
               "value": r["value"], "timestamp": ts}


def _spark_outcomes(spark, folder, options=None):
    rows = jobs.build(spark, folder, options).outcomes().collect()
    return {(r.topic, r.partition, r.offset): (r.result, r.stage, r.target_table, list(r.issue_codes)) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_the_model(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expected = model.outcomes(_messages(f"{path}/change_log.parquet"))
    got = _spark_outcomes(spark, path)
    assert set(got) == set(expected)
    diffs = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not diffs, diffs[:10]


def test_strict_references_match_the_model(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    expected = model.outcomes(_messages(f"{path}/change_log.parquet"), strict=True)
    options = spec.IngestOptions(strict_references=True)
    got = _spark_outcomes(spark, path, options)
    diffs = [(k, got.get(k), expected[k]) for k in expected if got.get(k) != expected[k]]
    assert not diffs, diffs[:10]
    assert any("unknown_order_reference" in v[3] for v in expected.values())
