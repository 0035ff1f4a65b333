"""Billing, customer history, schema drift, the log archive and retries on made-up rows with hand-worked answers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from starledger import spec
from starledger.operators.audit import schema_drift_audit
from starledger.plans import billing as B
from starledger.plans import dashboard as Q
from starledger.plans import insights as I
from starledger.plans.ingest import CdcPipeline, IngestResult, run_batch_ingest
from starledger.plans.retry import retry_dead_letters
from starledger.sources.archive import ChangeLogArchive
from tests.cdc_builder import LogBuilder, envelope, order_item, payment

HUGE = 9_000_000_000_000_000_000


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _invoice(number, order, amount, status="issued", customer="c", issued="2026-04-01T23:30:00-05:00"):
    return {"invoice_id": number, "order_id": order, "customer_id": customer, "invoice_status": status, "amount_cents": amount,
            "issued_at": issued}


def test_several_invoices_and_payments_never_multiply_each_other(spark, tmp_root):
    b = LogBuilder()
    for i, row in enumerate([_invoice("i1", "o1", 500), _invoice("i2", "o1", "250"), _invoice("i3", None, 7), _invoice("i4", "o2", "n/a")]):
        b.add("invoices", envelope("invoices", row, pos=i))
    invoices = B.current_invoices(CdcPipeline(b.frame(spark), work_dir=tmp_root).events)
    lines = spark.createDataFrame([("o1", HUGE), ("o1", HUGE), ("o3", 100)], "order_id string, gross_amount_cents bigint")
    payments = spark.createDataFrame([("p1", "o1", "captured", 300), ("p2", "o1", "captured", 400), ("p3", "o1", "failed", 9), ("p4", None, "captured", 1)],
                                     "payment_id string, order_id string, payment_status string, amount_cents bigint")
    refunds = spark.createDataFrame([("p1", 10), ("p1", 20), ("p3", 5), ("gone", 3), (None, 4)], "payment_id string, amount_cents bigint")
    assert _rows(B.billing_reconciliation(lines, payments, refunds, invoices)) == sorted([
        ("o1", 2 * HUGE / 100, 7.5, 7.0, 0.35, (750 - 2 * HUGE) / 100, 0.85), ("o2", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("o3", 1.0, 0.0, 0.0, 0.0, -1.0, 0.0), (None, 0.0, 0.07, 0.01, 0.07, 0.07, 0.13)], key=repr)


def test_open_invoices_by_age(spark):
    day = dt.date(2026, 4, 30)
    invoices = spark.createDataFrame(
        [("c", "o1", "issued", 100, day), ("c", "o1", "overdue", 50, day - dt.timedelta(30)), ("c", "o1", "issued", 1, day - dt.timedelta(31)),
         ("c", "o2", "Issued", 9, day), (None, None, "issued", 5, None), ("d", "o2", "issued", 8, day - dt.timedelta(91)), ("d", "o2", "paid", 8, day)],
        "customer_id string, order_id string, status string, cents bigint, issued_day date")
    cash = spark.createDataFrame([("o1", 30), ("o1", 12), ("o2", -5)], "order_id string, open_cents bigint")
    assert _rows(B.invoice_aging(invoices, cash)) == sorted([
        ("c", "0-30", 2, 1.5, 0.42), ("c", "31-60", 1, 0.01, 0.42), (None, "unknown", 1, 0.05, 0.0), ("d", "90+", 1, 0.08, -0.05)], key=repr)


def test_every_instant_lies_in_one_period_of_a_customer(spark):
    at = [dt.datetime(2026, 4, day) for day in range(1, 8)]
    # Arrival order, event time and city; the third one is late and splits a period.
    changes = [(1, at[0], "A", False), (2, at[4], "A", False), (3, at[2], "B", False), (4, at[5], "A", True), (5, at[5], None, True), (6, at[6], None, True)]
    rows = spark.createDataFrame([("c", t, "H", "s", city, "XX", gone, seq) for seq, t, city, gone in changes + changes[:2]],
                                 "customer_id string, event_ts timestamp, hospital_name string, segment string, city string, country string, deleted boolean, seq int")
    assert [tuple(r) for r in I.customer_history(rows).orderBy("valid_from").select("valid_from", "valid_to", "city", "deleted").collect()] == [
        (at[0], at[2], "A", False), (at[2], at[4], "B", False), (at[4], at[5], "A", False), (at[5], None, None, True)]


def test_suppliers_without_products_and_products_without_supplier(spark):
    suppliers = spark.createDataFrame([("s1", "One", "XX", False), ("s2", "Two", "XX", False), ("s3", "Old", "XX", True)],
                                      "supplier_id string, supplier_name string, country string, deleted boolean")
    products = spark.createDataFrame([("p1", "s1", False), ("p2", "s1", False), ("p3", "s3", False), ("p4", None, False), ("p5", "s1", True)],
                                     "product_id string, supplier_id string, deleted boolean")
    net = spark.createDataFrame([("p1", 5), ("p2", -7), ("p5", 100)], "product_id string, net_units bigint")
    assert _rows(I.supplier_product_coverage(suppliers, products, net)) == sorted([
        ("s1", "One", "XX", True, 2, 1, -2), ("s2", "Two", "XX", True, 0, 0, 0), ("s3", None, None, False, 1, 0, 0),
        (None, None, None, False, 1, 0, 0)], key=repr)


def test_customer_events_by_week_and_schema_drift(spark, tmp_root):
    b = LogBuilder()
    topic = spec.CDC_TOPIC_PREFIX + "mongo.engagement.customer_events"
    for event, when, extra in (("e1", {"$date": 1775433600000}, {}), ("e1", "2026-04-05T23:00:00-05:00", {}), ("e2", "2026-04-05T23:00:00Z", {}),
                               ("e3", "soon", {"note": 1}), ("e4", None, {"note": "x"})):
        image = {"event_id": event, "customer_id": "c", "event_type": "login", "event_ts": when, **extra}
        b.add(topic, envelope("customer_events", json.dumps(image), ord=len(b.rows)))
    events = CdcPipeline(b.frame(spark), work_dir=tmp_root).events
    assert _rows(I.customer_event_activity(events).select("week_start", "events")) == [
        (dt.date(2024, 3, 4), 2), (dt.date(2026, 3, 30), 1), (dt.date(2026, 4, 6), 1)]
    contracts = spark.createDataFrame([("source", "engagement.customer_events", ["event_id"], ["customer_id"]), ("target", "engagement.customer_events", ["note"], [])],
                                      "contract_kind string, data_collection string, key_fields array<string>, required_fields array<string>")
    found = {(r.field, r.json_type): (r.images, r.in_contract, r.first_seen.second) for r in schema_drift_audit(events, contracts).collect()}
    assert found == {("event_id", "string"): (5, True, 1), ("customer_id", "string"): (5, True, 1), ("event_type", "string"): (5, False, 1),
                     ("event_ts", "object"): (1, False, 1), ("event_ts", "string"): (3, False, 2), ("event_ts", "null"): (1, False, 5),
                     ("note", "number"): (1, False, 4), ("note", "string"): (1, False, 5)}


def test_archive_is_the_same_however_the_log_comes_in(spark, tmp_root):
    rows = [("t", p, o, None if o % 7 else b"k", b"\xff\x00" * (o % 3), dt.datetime(2026, 4, 1) + dt.timedelta(microseconds=o), 0)
            for p in (0, 1) for o in [*range(40), 32767, 32768, 70001]]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int")
    archives = [ChangeLogArchive(spark, f"{tmp_root}/{name}") for name in "ab"]
    archives[0].add(log.union(log))
    for part in (F.col("offset") % 3 == 1, F.col("offset") > 20, F.lit(True), F.lit(True)):
        archives[1].add(log.where(part))
    for archive in archives:
        assert _rows(archive.read()) == _rows(log)
    assert _rows(archives[1].contents().select("partition", "messages", "first_offset", "last_offset", "missing_offsets")) == [
        (0, 43, 0, 70001, 69959), (1, 43, 0, 70001, 69959)]


def test_payments_that_overtook_their_order_lines_are_recovered(spark, tmp_root):
    b = LogBuilder()
    b.add("order_items", envelope("order_items", order_item("i-1", "o-1", quantity=1, price=100), lsn=1))
    late = b.add("payments", envelope("payments", payment("p-1", "o-1", amount=500), pos=1))
    large = b.add("payments", envelope("payments", payment("p-2", "o-1", amount=5000), pos=2))
    broken = b.add("payments", "{")
    b.add("order_items", envelope("order_items", order_item("i-2", "o-1", quantity=1, price=400), lsn=2))
    result = run_batch_ingest(b.frame(spark), tmp_root)
    assert result.star(spec.FACT_PAYMENT).count() == 0
    layered = IngestResult(spark, f"{tmp_root}/retried", base=result)
    want = {late: ("guard", "written", None), large: ("guard", "dead_lettered", "guard"), broken: ("decode", "dead_lettered", "decode")}
    for again in (False, True):
        if again:
            del want[late]
        found = {(r.topic, r.partition, r.offset): (r.previous_stage, r.result, r.stage) for r in retry_dead_letters(result, layered).collect()}
        assert found == want
        assert [r.payment_id for r in layered.star(spec.FACT_PAYMENT).collect()] == ["p-1"]
        assert {(r.topic, r.partition, r.offset) for r in layered.dead_letters().collect()} == {large, broken}
    assert result.dead_letters().count() == 3


def test_open_amounts_of_orders(spark):
    day, at = dt.date(2026, 4, 1), dt.datetime(2026, 4, 1)
    lines = spark.createDataFrame(
        [("paid", "a", day, 300, at), ("paid", "a", day + dt.timedelta(2), 200, at), ("two buyers", "a", day, 50, at),
         ("two buyers", "b", day, 70, at), ("unpaid", None, day, HUGE, at), ("unpaid", None, day, HUGE, at)],
        "order_id string, customer_id string, order_day date, gross_amount_cents bigint, event_ts timestamp")
    later = at + dt.timedelta(hours=1)
    payments = spark.createDataFrame(
        [("paid", "a", day, "captured", 450, later), ("paid", "a", day, "captured", 100, at), ("paid", "a", day, "failed", 9, at),
         ("two buyers", "c", day, "pending", 40, at), ("no lines", "a", day, "captured", 1, at)],
        "order_id string, customer_id string, payment_day date, payment_status string, amount_cents bigint, event_ts timestamp")
    assert _rows(Q.order_to_cash(lines, payments)) == sorted([
        ("paid", "a", day, day, 5.0, 5.5, 0.09, -0.5, later), ("two buyers", "a", day, day, 0.5, 0.0, 0.0, 0.5, at),
        ("two buyers", "b", day, day, 0.7, 0.0, 0.0, 0.7, at), ("unpaid", None, day, None, 2 * HUGE / 100, None, None, 2 * HUGE / 100, at)], key=repr)
    periods = {r.period: r.gross_revenue for r in I.revenue_by_period(lines.withColumn("quantity", F.lit(1)), F.lit(day)).collect()}
    assert periods == {name: (2 * HUGE + 420) / 100 for name in ("day", "week", "month")}
