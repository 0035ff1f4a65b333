"""Copies of messages and the first messages of a log, found without moving payloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger.sources import change_log
from starledger.sources.change_log import CHANGE_LOG_SCHEMA, distinct_messages, first_messages, read_change_log
from tests.cdc_builder import LogBuilder


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Made-up messages, each third one delivered two or three times, all at one of four broker times."""
    b = LogBuilder()
    for i in range(60):
        b.add(f"t{i % 3}", f"value {i}", partition=i % 2)
    rows = [(*r[:5], r[5].replace(minute=i % 4, second=0), 0) for i, r in enumerate(b.rows)]
    rows += rows[::3] + rows[::6]
    path = str(tmp_path_factory.mktemp("log") / "messages")
    spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).repartition(5).write.parquet(path)
    return read_change_log(spark, path)


def _places(df):
    return sorted((r.timestamp, r.topic, r.partition, r.offset, bytes(r.value)) for r in df.collect())


@pytest.mark.parametrize("most", [1_000_000, 3])
def test_copies_count_once(log, monkeypatch, most):
    monkeypatch.setattr(change_log, "MOST_COPIES", most)
    want = sorted(set(_places(log)))
    assert len(want) == 60 and _places(distinct_messages(log)) == want


def test_payloads_are_neither_shuffled_nor_sorted(log):
    for df in (distinct_messages(log), first_messages(distinct_messages(log), 7)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan and "TakeOrdered" not in plan
        assert not [line for line in plan.splitlines() if ("Sort" in line or "hashpartitioning" in line) and "value" in line]
        assert "SortMergeJoin" not in plan and "Aggregate" not in plan


@pytest.mark.parametrize("n", [0, 1, 14, 15, 16, 59, 60, 61])
def test_first_messages_cut_equal_times_exactly(log, n):
    messages = distinct_messages(log)
    assert _places(first_messages(messages, n)) == _places(messages)[:n]


def test_empty_log(log):
    none = log.where(F.col("offset") < 0)
    assert distinct_messages(none).count() == 0 and first_messages(distinct_messages(none), 5).count() == 0
