"""Picking messages out of a log by their coordinates."""

from __future__ import annotations

from starledger.sources.change_log import COORDINATES, distinct_messages, messages_at

ROWS = [("t", 0, 0), ("t", 0, 7), ("t", 0, 8), ("t", 0, 32_767), ("t", 0, 32_768), ("t", 1, 7), ("u", 0, 7), ("u", 0, 5_000_000_000)]


def test_messages_are_found_by_their_coordinates_without_moving_them(spark):
    messages = spark.createDataFrame([(*r, f"{r}") for r in ROWS], "topic string, partition int, offset bigint, value string")
    wanted = [ROWS[1], ROWS[3], ROWS[4], ROWS[7]]
    found = messages_at(messages, spark.createDataFrame([*wanted, ("v", 0, 7)], "topic string, partition int, offset bigint"))
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(wanted)
    assert found.columns == messages.columns
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_copies_in_a_union_of_logs_count_once(spark, tmp_root):
    rows = spark.createDataFrame([(*r, None) for r in ROWS], "topic string, partition int, offset bigint, timestamp timestamp")
    rows.write.parquet(f"{tmp_root}/log")
    log = spark.read.parquet(f"{tmp_root}/log")
    assert sorted(tuple(r) for r in distinct_messages(log.unionByName(log.limit(3))).select(*COORDINATES).collect()) == sorted(ROWS)
