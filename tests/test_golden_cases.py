"""Expected results of single change events and short sequences, end to end."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from starledger import spec
from starledger.operators.guardrails import running_order_totals
from starledger.operators.repair import dedupe_fact_versions
from starledger.plans.ingest import CdcPipeline
from tests.cdc_builder import LogBuilder, envelope, order_item, payment


def _pipeline(spark, log, tmp_root, **rules):
    options = spec.IngestOptions(**rules)
    return CdcPipeline(log.frame(spark), options, work_dir=f"{tmp_root}/work")


def _outcomes(p):
    return {(r.topic, r.partition, r.offset): r for r in p.message_outcomes().collect()}


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    """One log with many independent cases; each test reads its own messages."""
    b = LogBuilder()
    c = {}
    c["line"] = b.add("order_items", envelope("order_items", order_item("line-a", "basket-a", quantity=6, price=1150), lsn=7311))
    twice = envelope("payments", payment("paid-a", "basket-z", amount=860), file="billing.000317", pos=88104)
    c["pay_a"], c["pay_b"] = b.add("payments", twice), b.add("payments", twice)
    c["refund"] = b.add("refunds", envelope("refunds", {
        "refund_id": "back-a", "payment_id": "paid-a", "refund_reason": "duplicate_charge", "amount_cents": 431,
        "refunded_at": "2024-03-17T06:20:00Z"}, file="billing.000317", pos=90555))
    c["product"] = b.add("products", envelope("products", {
        "product_id": "gauze-20", "sku": "GZ20", "product_name": "Gauze roll", "product_category": "dressings",
        "supplier_id": "mill-3"}, lsn=7312))
    c["movement"] = b.add("stock_movements", envelope("stock_movements", {
        "movement_id": "pallet-a", "product_id": "gauze-20", "warehouse_id": "north", "movement_type": "receipt",
        "quantity": 144, "movement_ts": "2024-03-11T05:45:00Z"}, lsn=7313))
    c["customer_delete"] = b.add("customers", envelope("customers", None, before={
        "customer_id": "cust-9", "hospital_name": "H", "segment": "s", "city": "c", "country": "XX"},
        op="d", lsn=52))
    c["unknown_table"] = b.add("cdc.prod.acmemed.postgres.public.returns", envelope("returns", {"return_id": "r"}))
    ticket = {"_id": {"$oid": "abc"}, "ticket_id": "t-1", "customer_id": "cust-1", "priority": "high",
              "status": "open", "opened_at": {"$date": 1710000000000}, "sla_due_at": {"$date": 1710086400000},
              "closed_at": None, "subject": "invoice"}
    c["ticket"] = b.add("support_tickets", envelope("support_tickets", json.dumps(ticket), ord=7))
    c["negative_payment"] = b.add("payments", envelope("payments", payment("pay-2", "ord-y", amount=-1), pos=1))
    c["settled"] = b.add("payments", envelope("payments", payment("pay-3", "ord-y", status="settled"), pos=2))
    c["pending"] = b.add("payments", envelope("payments", payment("pay-4", "ord-y", status="pending",
                                                                  amount=7777), pos=3))
    c["ticket_null_customer"] = b.add("support_tickets", envelope(
        "support_tickets", json.dumps({**ticket, "ticket_id": "t-2", "customer_id": None}), ord=8))
    no_id = dict(ticket)
    del no_id["ticket_id"]
    c["ticket_no_id"] = b.add("support_tickets", envelope("support_tickets", json.dumps(no_id), ord=9))
    c["ticket_bad_date"] = b.add("support_tickets", envelope(
        "support_tickets", json.dumps({**ticket, "ticket_id": "t-3", "opened_at": "not-a-date"}), ord=10))
    c["payload_null"] = b.add("payments", {"schema": None, "payload": None})
    c["tombstone"] = b.add("payments", None)
    c["malformed"] = b.add("payments", '{"payload": {"op": "c",')
    c["garbage"] = b.add("payments", b"\xff\xfe\x00garbage")
    c["no_table"] = b.add("payments", {"payload": {"op": "c", "after": {"a": 1}, "source": {"db": "x"}}})
    c["bare"] = b.add("order_items", envelope("order_items", order_item("line-2", "ord-2"), wrapped=False, lsn=43))
    c["negative_qty"] = b.add("order_items", envelope("order_items", order_item("line-3", "ord-3", quantity=-3,
                                                                                 price=1000), lsn=44))
    c["null_amount"] = b.add("payments", envelope("payments", payment("pay-5", "ord-y", amount=None), pos=4))
    c["offset_day"] = b.add("order_items", envelope("order_items", order_item(
        "line-4", "ord-4", ordered_at="2026-05-07T23:30:00-05:00"), lsn=45))
    c["compact_time"] = b.add("order_items", envelope("order_items", order_item(
        "line-5", "ord-5", ordered_at="20260507T103000"), lsn=46))
    c["string_qty"] = b.add("order_items", envelope("order_items", order_item("line-6", "ord-6", quantity="2"),
                                                    lsn=47))
    c["decimal_text_qty"] = b.add("order_items", envelope("order_items", order_item(
        "line-7", "ord-7", quantity="2.7"), lsn=48))
    c["upper_case_blank"] = b.add("order_items", envelope("order_items", order_item(
        "line-8", "ord-8", channel="\tNULL "), lsn=49))
    p = _pipeline(spark, b, str(tmp_path_factory.mktemp("mixed")))
    return p, c, _outcomes(p)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_order_line_gross_and_position(mixed):
    p, c, out = mixed
    assert out[c["line"]].result == "written"
    row = p.star(spec.FACT_ORDER_LINE).filter(F.col("order_item_id") == "line-a").first()
    assert (row.gross_amount_cents, row.source_position, row.order_day) == (6900, "lsn:7311", dt.date(2024, 3, 9))
    assert row.fact_id == _digest("order_line:line-a:lsn:7311")


def test_redelivered_payment_keeps_one_fact(mixed):
    p, c, out = mixed
    rows = p.star(spec.FACT_PAYMENT).filter(F.col("payment_id") == "paid-a").collect()
    assert [r.fact_id for r in rows] == [_digest("payment:paid-a:file:billing.000317|pos:88104")]


def test_refund_product_movement_and_delete(mixed):
    p, c, out = mixed
    refund = p.star(spec.FACT_REFUND).collect()
    assert [(r.refund_id, r.refund_day, r.amount_cents) for r in refund] == [("back-a", dt.date(2024, 3, 17), 431)]
    product = p.star(spec.DIM_PRODUCT).collect()
    assert [(r.product_id, r.sku, r.supplier_id) for r in product] == [("gauze-20", "GZ20", "mill-3")]
    movement = p.star(spec.FACT_INVENTORY).collect()
    assert [(r.movement_id, r.quantity, r.movement_ts) for r in movement] == [("pallet-a", 144, dt.datetime(2024, 3, 11, 5, 45))]
    deleted = p.star(spec.DIM_CUSTOMER).filter(F.col("customer_id") == "cust-9").first()
    assert deleted.deleted is True and deleted.hospital_name == "H"


def test_unknown_table_is_skipped(mixed):
    _, c, out = mixed
    assert out[c["unknown_table"]].result == "skipped"
    assert out[c["unknown_table"]].target_table is None


def test_ticket_document_text_with_dates(mixed):
    p, c, out = mixed
    assert out[c["ticket"]].result == "written"
    t = p.star(spec.FACT_SUPPORT).filter(F.col("ticket_id") == "t-1").first()
    assert t.opened_day == dt.date(2024, 3, 9)
    assert t.sla_due_at == dt.datetime(2024, 3, 10, 16, 0)
    assert t.closed_at is None


@pytest.mark.parametrize("case,stage,codes", [
    ("negative_payment", "validate", ["negative_number"]),
    ("settled", "validate", ["unknown_enum_value"]),
    ("ticket_null_customer", "validate", ["required_field_missing"]),
    ("ticket_no_id", "map", []),
    ("ticket_bad_date", "map", []),
    ("malformed", "decode", []),
    ("garbage", "decode", []),
    ("no_table", "decode", []),
    ("negative_qty", "validate", ["non_positive_number", "negative_number"]),
    ("null_amount", "map", []),
    ("compact_time", "map", []),
    ("decimal_text_qty", "map", []),
    ("upper_case_blank", "validate", ["required_field_missing"]),
])
def test_rejections(mixed, case, stage, codes):
    _, c, out = mixed
    o = out[c[case]]
    assert (o.result, o.stage, list(o.issue_codes)) == ("dead_lettered", stage, codes)


def test_null_customer_ticket_names_the_field(mixed):
    p, c, _ = mixed
    issues = p.validation_issues().filter(
        (F.col("topic") == c["ticket_null_customer"][0]) & (F.col("offset") == c["ticket_null_customer"][2]))
    assert [r.field for r in issues.orderBy("issue_index").collect()] == ["customer_id"]


@pytest.mark.parametrize("case", ["pending", "bare", "offset_day", "string_qty", "line", "pay_a"])
def test_accepted(mixed, case):
    _, c, out = mixed
    assert out[c[case]].result == "written"


@pytest.mark.parametrize("case", ["payload_null", "tombstone"])
def test_skipped(mixed, case):
    _, c, out = mixed
    assert out[c[case]].result == "skipped"


def test_day_follows_the_value_offset(mixed):
    p, _, _ = mixed
    row = p.star(spec.FACT_ORDER_LINE).filter(F.col("order_item_id") == "line-4").first()
    assert row.order_day == dt.date(2026, 5, 7)


def test_dead_letters_are_redacted_with_metadata(mixed):
    p, c, _ = mixed
    dl = {(r.topic, r.partition, r.offset): r for r in p.dead_letters().collect()}
    neg = dl[c["negative_payment"]]
    assert neg.key == "[redacted]" and neg.value == "[redacted]"
    assert neg.metadata.validation_error_code == "negative_number"
    assert neg.metadata.field == "amount_cents"
    assert neg.error.startswith("negative_number fact_payment_by_day.amount_cents: ")
    assert dl[c["malformed"]].metadata is None
    assert set(dl) == {k for k, v in _outcomes(p).items() if v.result == "dead_lettered"}


def test_error_text_shows_three_issues_then_more(spark, tmp_root):
    b = LogBuilder()
    bad = order_item("line-1", "", customer=" ", product="none", quantity=0, price=-1, channel="fax",
                     order_status="lost")
    k = b.add("order_items", envelope("order_items", bad, lsn=1))
    p = _pipeline(spark, b, tmp_root)
    dl = p.dead_letters().first()
    assert (dl.topic, dl.partition, dl.offset) == k
    assert dl.error.count("; ") == 3 and dl.error.endswith(" more")
    assert len(dl.metadata.issues) == 7 and dl.error.endswith("; +4 more")


def _guard_log(amounts, order_total=10_000, tolerance_case=False):
    b = LogBuilder()
    b.add("order_items", envelope("order_items", order_item("i-1", "o-1", quantity=1, price=order_total), lsn=1))
    keys = [b.add("payments", envelope("payments", payment(f"p-{i}", "o-1", amount=a), pos=i))
            for i, a in enumerate(amounts)]
    return b, keys


@pytest.mark.parametrize("amount,tolerance,ok", [(5000, 0, True), (10_000, 0, True), (10_001, 0, False),
                                                  (10_100, 100, True), (10_101, 100, False)])
def test_overpayment_guard(spark, tmp_root, amount, tolerance, ok):
    b, keys = _guard_log([amount])
    out = _outcomes(_pipeline(spark, b, tmp_root, overpayment_margin_cents=tolerance))
    o = out[keys[0]]
    assert (o.result == "written") == ok
    if not ok:
        assert list(o.issue_codes) == ["payment_amount_exceeds_order_total"]


def test_each_payment_is_judged_alone(spark, tmp_root):
    b, keys = _guard_log([6000, 6000])
    out = _outcomes(_pipeline(spark, b, tmp_root))
    assert [out[k].result for k in keys] == ["written", "written"]


def test_unknown_order_deferred_and_strict(spark, tmp_root):
    b = LogBuilder()
    k = b.add("payments", envelope("payments", payment("p-1", "nowhere", customer="ghost"), pos=1))
    assert _outcomes(_pipeline(spark, b, f"{tmp_root}/d"))[k].result == "written"
    o = _outcomes(_pipeline(spark, b, f"{tmp_root}/s", strict_references=True))[k]
    assert list(o.issue_codes) == ["unknown_order_reference", "unknown_customer_reference"]


def test_payment_cap(spark, tmp_root):
    b = LogBuilder()
    k = b.add("payments", envelope("payments", payment("p-1", "nowhere", amount=10_001), pos=1))
    o = _outcomes(_pipeline(spark, b, tmp_root, payment_cap_cents=10_000))[k]
    assert list(o.issue_codes) == ["payment_amount_exceeds_configured_max"]


def test_item_moving_orders_leaves_a_known_empty_order(spark, tmp_root):
    b = LogBuilder()
    b.add("order_items", envelope("order_items", order_item("i-1", "A", quantity=1, price=500), lsn=1))
    b.add("order_items", envelope("order_items", order_item("i-1", "B", quantity=1, price=500), op="u", lsn=2))
    k = b.add("payments", envelope("payments", payment("p-1", "A", amount=1), pos=1))
    p = _pipeline(spark, b, tmp_root)
    assert list(_outcomes(p)[k].issue_codes) == ["payment_amount_exceeds_order_total"]
    rows = {r.offset: r for r in running_order_totals(p.accepted_lines).collect()}
    assert rows[1].order_id == "B" and rows[1].order_total_cents == 500
    assert rows[1].previous_order_id == "A" and rows[1].previous_order_total_cents == 0


def test_versions_are_facts_until_deduplicated(spark, tmp_root):
    b = LogBuilder()
    b.add("order_items", envelope("order_items", order_item("i-1", "A"), lsn=1))
    b.add("order_items", envelope("order_items", order_item("i-1", "A", quantity=5), op="u", lsn=2))
    b.add("order_items", envelope("order_items", None, before=order_item("i-1", "A", quantity=5), op="d", lsn=3))
    p = _pipeline(spark, b, tmp_root)
    assert p.star(spec.FACT_ORDER_LINE).count() == 3
    assert dedupe_fact_versions(p.star(spec.FACT_ORDER_LINE, with_seq=True), "order_item_id").count() == 0
