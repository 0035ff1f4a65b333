"""Metrics, lags and alerts against brute force or plain SQL; the older notebook jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.operators import legacy as L
from starledger.operators.audit import CONTRACT_COVERAGE_SQL
from starledger.plans import monitoring as M
from starledger.plans.monitoring import CONSUMER_LAG_SQL, WRITE_LATENCY_SQL
from tests.cdc_builder import LogBuilder


ORACLE_SQL = {"consumer_lag": CONSUMER_LAG_SQL, "audit_contract_coverage": CONTRACT_COVERAGE_SQL,
              "write_latency": WRITE_LATENCY_SQL}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_queries_match_their_sql(spark, data_dir, name):
    con = duckdb.connect()
    for t in ("change_log", "consumer_commits", "source_contracts", "metric_samples"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    want = sorted((tuple(r) for r in con.execute(ORACLE_SQL[name]).fetchall()), key=repr)
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect()), key=repr)
    assert got == want


def test_write_latency_against_brute_force(spark, sf001):
    table = pq.read_table(f"{sf001}/metric_samples.parquet").to_pylist()
    base = "transformer_write_latency_seconds"
    series = defaultdict(dict)
    for r in table:
        if r["metric"] in (f"{base}_count", f"{base}_sum", f"{base}_max") and not math.isnan(r["value"]):
            key = (r["metric"], r["job"], r["instance"], json.dumps(r["labels"]))
            series[key][r["sample_ts"]] = r["value"]
    acc = defaultdict(lambda: {"writes": 0.0, "secs": 0.0, "max": None, "pairs": 0})

    def window(ts):
        epoch = int(ts.timestamp())
        return dt.datetime.fromtimestamp(epoch - epoch % 300, dt.timezone.utc).replace(tzinfo=None)

    for (metric, _, instance, _), points in series.items():
        pts = sorted(points.items())
        if metric.endswith("_max"):
            for ts, v in pts:
                a = acc[(instance, window(ts))]
                a["max"] = v if a["max"] is None else max(a["max"], v)
            continue
        for (t0, v0), (t1, v1) in zip(pts, pts[1:]):
            inc = v1 if v1 < v0 else v1 - v0
            a = acc[(instance, window(t1))]
            if metric.endswith("_count"):
                a["writes"] += inc
                a["pairs"] += 1
            else:
                a["secs"] += inc
    want = {k: v for k, v in acc.items() if v["pairs"] > 0 or v["max"] is not None}
    got = {(r.instance, r.window_start): r for r in jobs.write_latency(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k].writes, v["writes"], abs_tol=1e-6)
        assert math.isclose(got[k].write_seconds, v["secs"], abs_tol=1e-6)
        assert got[k].max_seconds == v["max"]


def test_outcome_counts_balance(spark, sf001):
    counts = jobs.processing_counts(spark, sf001).collect()
    recon = {r.topic: r for r in jobs.source_log_target_reconciliation(spark, sf001).collect()}
    for r in counts:
        assert r.success_messages + r.dlq_messages == recon[r.topic].log_messages
    assert all(r.balanced for r in recon.values())
    rejects = jobs.reject_counts(spark, sf001).agg(F.sum("rejects")).first()[0]
    quarantine = jobs.check_quarantine(spark, sf001).first().quarantine_records
    assert rejects == quarantine


def test_sliding_windows_hold_each_message_five_times(spark, sf001):
    rates = jobs.windowed_rates(spark, sf001)
    messages = jobs.message_outcomes(spark, sf001).count()
    assert rates.agg(F.sum("messages")).first()[0] == 5 * messages
    assert rates.filter(F.minute("window_start") % 1 != 0).count() == 0


def test_alerts_need_the_condition_to_hold(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    labels = [{"name": "status", "value": "fail"}]
    rows = [(t0 + dt.timedelta(seconds=30 * i), "dashboard", "d-0", "data_quality_overall_status", labels, v)
            for i, v in enumerate([0.0, 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, 0.0])]
    samples = spark.createDataFrame(rows, "sample_ts timestamp, job string, instance string, metric string, "
                                          "labels array<struct<name:string,value:string>>, value double")
    fired = M.alert_evaluation(samples).filter(F.col("alert") == "data_quality_failed").collect()
    assert len(fired) == 1
    assert fired[0].condition_start == t0 + dt.timedelta(seconds=30)
    assert fired[0].firing_end == t0 + dt.timedelta(seconds=120)


def test_a_gap_in_scrapes_ends_a_run(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    labels = [{"name": "status", "value": "fail"}]
    times = [0, 30, 60, 1000, 1030]
    rows = [(t0 + dt.timedelta(seconds=s), "dashboard", "d-0", "data_quality_overall_status", labels, 1.0)
            for s in times]
    samples = spark.createDataFrame(rows, "sample_ts timestamp, job string, instance string, metric string, "
                                          "labels array<struct<name:string,value:string>>, value double")
    fired = M.alert_evaluation(samples).filter(F.col("alert") == "data_quality_failed").orderBy("condition_start")
    assert [(r.condition_start, r.firing_end) for r in fired.collect()] == [
        (t0, t0 + dt.timedelta(seconds=60))]


def test_legacy_user_recoding_and_regions(spark):
    b = LogBuilder()
    for i, (genre, region) in enumerate([("F", 1), ("M", 99), ("f", None), (None, 2), (" ", 1)]):
        b.add("legacy.hospital.public.users", {"schema": None, "payload": {
            "before": None, "after": {"user_id": f"u{i}", "user_name": f"n{i}", "genre": genre, "region_id": region},
            "op": "c", "ts_ms": 1000 + i, "source": {"table": "users"}}})
    b.add("legacy.hospital.public.users", None)
    b.add("legacy.hospital.public.users", {"payload": {"before": {"user_id": "u0"}, "after": None, "op": "d",
                                                       "ts_ms": 2000, "source": {"table": "users"}}})
    regions = spark.createDataFrame([(1, "North"), (2, "Île")], "region_id int, region_name string")
    rows = sorted(L.legacy_user_enrichment(b.frame(spark), regions).collect(), key=lambda r: (r.ts_ms, r.user_id or ""))
    assert [(r.user_id, r.genre, r.region) for r in rows] == [
        ("u0", "Female", "North"), ("u1", "Male", None), ("u2", "Unknown", None), ("u3", "Unknown", "Île"),
        ("u4", "Unknown", "North"), (None, "Unknown", None)]


def test_legacy_product_history_takes_the_key_from_before_on_delete(spark):
    b = LogBuilder()

    def msg(topic, op, before, after, ts):
        b.add(f"legacy.hospital.public.{topic}", {"schema": None, "payload": {
            "before": before, "after": after, "op": op, "ts_ms": ts, "source": {"table": topic}}})

    msg("his_drugs", "c", None, {"product_id": "p1", "description": "d", "dci_code": "x"}, 10)
    msg("his_devices", "c", None, {"product_id": "p2", "description": "dev"}, 10)
    msg("his_devices", "u", None, {"product_id": "p2", "description": "dev2"}, 10)
    msg("his_other", "d", {"product_id": "p3"}, None, 20)
    rows = {(r.product_id, r.ts_ms.replace(tzinfo=None) if r.ts_ms.tzinfo else r.ts_ms): r
            for r in L.legacy_product_history(b.frame(spark)).collect()}
    assert len(rows) == 3
    p2 = [r for k, r in rows.items() if k[0] == "p2"][0]
    assert p2.description == "dev2" and p2.dci_code is None
    p3 = [r for k, r in rows.items() if k[0] == "p3"][0]
    assert p3.op == "d" and p3.description is None


def test_flatten_loses_the_key_of_deletes(spark):
    b = LogBuilder()
    b.add("legacy.hospital.public.his_drugs", {"payload": {"before": None, "after": {"product_id": "p1", "x": "1"},
                                                           "op": "c", "ts_ms": 5}})
    b.add("legacy.hospital.public.his_drugs", {"payload": {"before": {"product_id": "p1"}, "after": None,
                                                           "op": "d", "ts_ms": 6}})
    b.add("legacy.hospital.public.his_drugs", b"\x00junk")
    rows = L.flatten_changes(b.frame(spark), "legacy.hospital.public.his_drugs",
                             [("product_id", "string"), ("x", "int")]).orderBy("ts_ms").collect()
    assert [(r.product_id, r.x, r.op) for r in rows] == [("p1", 1, "c"), (None, None, "d")]


def test_slow_writes_fire_after_five_minutes(spark):
    """A hundred writes a minute: half a second each at first, then three seconds each."""
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    rows, seconds = [], 0.0
    for minute in range(30):
        seconds += 50.0 if minute < 10 else 300.0
        for part, value in (("count", 100.0 * (minute + 1)), ("sum", seconds)):
            rows.append((t0 + dt.timedelta(minutes=minute), "transformer", "t-0",
                         f"transformer_write_latency_seconds_{part}", [], value))
    samples = spark.createDataFrame(rows, "sample_ts timestamp, job string, instance string, metric string, "
                                          "labels array<struct<name:string,value:string>>, value double")
    fired = M.alert_evaluation(samples).filter(F.col("alert") == "write_latency_high").collect()
    # Of the six increases in minutes 6 to 11, two are slow: (4 * 50 + 2 * 300) / 600 is above one second.
    assert [(r.condition_start, r.firing_start, r.firing_end) for r in fired] == [
        (t0 + dt.timedelta(minutes=11), t0 + dt.timedelta(minutes=16), t0 + dt.timedelta(minutes=29))]
