"""Business questions and audits on a few made-up rows with hand-worked answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starledger import spec
from starledger.operators.audit import audit_unique_keys
from starledger.plans import insights as I
from starledger.plans import quality as C
from starledger.plans.ingest import CdcPipeline
from tests.cdc_builder import LogBuilder, envelope

DAY = dt.date(2026, 4, 20)
NOON = dt.datetime(2026, 4, 20, 12)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_products_ordered_more_than_before_with_low_stock(spark):
    lines = spark.createDataFrame(
        [("up", DAY, 5), ("up", DAY - dt.timedelta(7), 4), ("down", DAY, 1), ("down", DAY - dt.timedelta(7), 2),
         ("stocked", DAY, 9), ("new", DAY - dt.timedelta(6), 1), ("later", DAY + dt.timedelta(1), 8), ("tie", DAY, None)],
        "product_id string, order_day date, quantity int")
    net = spark.createDataFrame([("up", -3), ("stocked", 1)], "product_id string, net_units bigint")
    names = spark.createDataFrame([("up", "Gloves")], "product_id string, product_name string")
    assert _rows(I.rising_orders_low_stock(lines, net, names, F.lit(DAY))) == [
        ("new", None, 1, 0, 0), ("up", "Gloves", 5, 4, -3)]


def test_payment_problems_and_customer_health(spark):
    cash = spark.createDataFrame(
        [("o1", "a", 500, 100), ("o2", "a", 0, 900), ("o3", "b", -5, 10), ("o4", None, 7, 0)],
        "order_id string, customer_id string, open_cents bigint, captured_cents bigint")
    payments = spark.createDataFrame([("c", "failed", 250), ("a", "captured", 1000), (None, "failed", 1)],
                                     "customer_id string, payment_status string, amount_cents bigint")
    customers = spark.createDataFrame([("a", "North", "clinic", False), ("c", "Gone", "clinic", True)],
                                      "customer_id string, hospital_name string, segment string, deleted boolean")
    assert _rows(I.customers_with_payment_problems(cash, payments, customers)) == [
        ("a", "North", 1, 5.0, 0, 0.0), ("c", None, 0, 0.0, 1, 2.5)]

    lines = spark.createDataFrame([("a", "o1", 600, DAY), ("a", "o1", 900, DAY), ("b", "o3", None, DAY)],
                                  "customer_id string, order_id string, gross_amount_cents bigint, order_day date")
    cases = spark.createDataFrame([("b", "resolved", NOON, NOON)],
                                  "customer_id string, status string, closed_at timestamp, sla_due_at timestamp")
    health = I.customer_health(lines, cash, payments, cases, customers, F.lit(NOON))
    assert _rows(health.select("customer_id", "orders", "ordered_amount", "open_amount", "sla_breaches", "health")) == [
        ("a", 1, 15.0, 5.0, 0, "watch"), ("b", 1, 0.0, 0.0, 0, "healthy"), ("c", 0, 0.0, 0.0, 0, "at_risk")]


def test_tickets_closed_or_still_open_after_their_due_time(spark):
    hour = dt.timedelta(hours=1)
    cases = spark.createDataFrame(
        [("open late", None, NOON - hour), ("open", None, NOON + hour), ("closed late", NOON - hour, NOON - 2 * hour),
         ("closed at the due time", NOON - hour, NOON - hour), ("no due time", None, None)],
        "ticket_id string, closed_at timestamp, sla_due_at timestamp").select(
        "*", *[F.lit("x").alias(c) for c in ("customer_id", "priority", "status")], F.lit(DAY).alias("opened_day"))
    assert _rows(I.sla_breached_tickets(cases, F.lit(NOON)).select("ticket_id", "overdue_seconds")) == [
        ("closed late", 3600), ("open late", 3600)]


def test_current_rows_suppliers_freshness_and_unique_keys(spark, tmp_root):
    orders, suppliers = "cdc.prod.acmemed.postgres.public.orders", spec.CDC_TOPIC_PREFIX + "oracle.ERP_APP.SUPPLIERS"
    b = LogBuilder()
    b.add("orders", envelope("orders", {"order_id": "o1", "n": 1}))
    b.add("orders", envelope("orders", {"order_id": "o1", "n": 2}, op="u", ts_ms=1710000060000))
    b.add("orders", envelope("orders", {"order_id": "o2"}))
    b.add("orders", envelope("orders", before={"order_id": "o2"}, op="d"))
    b.add("orders", envelope("orders", {"n": 3}))
    b.add("orders", envelope("orders", {"order_id": "o2", "n": 4}, ts_ms=1709999999000))
    b.add("orders", envelope("orders", before={"order_id": "o2"}, op="d"))
    b.add(suppliers, envelope("SUPPLIERS", {"SUPPLIER_ID": "s1", "SUPPLIER_NAME": "Old", "COUNTRY": "DE"}))
    b.add(suppliers, envelope("SUPPLIERS", {"supplier_id": "s1", "Supplier_Name": "New", "country": None}, op="u"))
    b.rows += b.rows[:3]
    events = CdcPipeline(b.frame(spark), work_dir=tmp_root).events
    assert _rows(I.entity_current_state(events, orders, ["order_id"]).select("key_value", "image", "op")) == [
        ('"o1"', '{"n":2,"order_id":"o1"}', "u")]
    assert _rows(I.supplier_dimension(events)) == [("s1", "New", None, False)]
    as_of = F.lit(dt.datetime(2024, 3, 9, 16, 2))
    assert [r[2:] for r in _rows(I.source_freshness(events, as_of, 90))] == [(120, True), (60, False)]
    contracts = spark.createDataFrame([("source", "public.orders", ["order_id"])],
                                      "contract_kind string, data_collection string, key_fields array<string>")
    assert _rows(audit_unique_keys(events, contracts)) == [("public.orders", '"o2"', 2)]


def test_findings_count_rows_not_columns(spark):
    stars = {t: spark.createDataFrame([], spec.ddl(t)) for t in spec.STAR_TABLES}
    assert set(C.quality_findings(stars).first()) == {0}
    payments = spark.createDataFrame([(-1, "p"), (None, None), (0, "p")], "amount_cents bigint, payment_id string")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in stars[spec.FACT_PAYMENT].schema
            if f.name not in payments.columns]
    stars[spec.FACT_PAYMENT] = payments.select("*", *rest)
    found = {k: v for k, v in C.quality_findings(stars).first().asDict().items() if v}
    assert found == {"negative_payment_facts": 1, "null_payment_dimensions": 3, "unknown_payment_enums": 3}
