"""Purges, backfills and audits."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starledger import jobs, spec
from starledger.operators import audit as A
from starledger.operators import repair as R
from starledger.plans.ingest import CdcPipeline
from tests.cdc_builder import LogBuilder, envelope, order_item


def test_prefix_scope_is_validated():
    with pytest.raises(ValueError):
        R.check_prefixes({spec.FACT_PAYMENT: "PAY-1"})
    with pytest.raises(ValueError):
        R.purge_facts({}, {}, ())


def test_purge_keeps_exactly_the_rows_outside_the_scope(spark, sf001):
    b = jobs.build(spark, sf001)
    facts = {t: b.star(t) for t in spec.FACTS}
    low = facts[spec.FACT_PAYMENT].agg(F.min("payment_id")).first()[0]
    prefixes = {spec.FACT_PAYMENT: low[:9]}
    positions = [r[0] for r in facts[spec.FACT_ORDER_LINE].select("source_position").limit(3).collect()]
    kept = R.purge_facts(facts, prefixes, positions)
    for t, df in facts.items():
        removed = df.filter(R.purge_match(t, prefixes, positions))
        assert kept[t].count() + removed.count() == df.count()
        assert kept[t].filter(R.purge_match(t, prefixes, positions)).count() == 0
    assert facts[spec.FACT_PAYMENT].filter(F.col("payment_id").startswith(low[:9])).count() > 0


def test_purging_unknown_positions_keeps_everything(spark, sf001):
    b = jobs.build(spark, sf001)
    facts = {t: b.star(t) for t in spec.FACTS}
    kept = R.purge_facts(facts, {}, ["lsn:not-a-position"])
    assert all(kept[t].count() == facts[t].count() for t in spec.FACTS)


def test_recovery_dry_run_and_purge(spark, sf001):
    b = jobs.build(spark, sf001)
    low = b.star(spec.FACT_PAYMENT).agg(F.min("payment_id")).first()[0]
    scope = {spec.FACT_PAYMENT: low[:9]}
    dry = jobs.recover_bad_facts(spark, sf001, scope, dry_run=True, skip_gate=True).first()
    assert dry.matched_before > 0 and dry.deleted == 0 and dry.matched_after == dry.matched_before
    assert dry.passed is False and dry.gate_passed is None
    done = jobs.recover_bad_facts(spark, sf001, scope).first()
    assert done.deleted == done.matched_before and done.matched_after == 0
    assert done.prefixes == [f"payment_id:{low[:9]}"]
    assert done.quality_before in ("pass", "warn", "fail") and done.gate_passed is not None


def _events(spark, tmp_root, builder):
    return CdcPipeline(builder.frame(spark), work_dir=f"{tmp_root}/w").events


def test_order_context_backfill_overwrites_all_four(spark, tmp_root):
    b = LogBuilder()
    b.add("orders", envelope("orders", {"order_id": "o-1", "customer_id": "c-1", "channel": "edi",
                                        "order_status": "shipped", "ordered_at": "2024-03-01T00:00:00Z"}))
    b.add("order_items", envelope("order_items", order_item("i-1", "o-1", customer=None, channel="portal")))
    b.add("order_items", envelope("order_items", order_item("i-2", "o-1", channel="portal")))
    b.add("order_items", envelope("order_items", order_item("i-3", "o-2", customer=None)))
    b.add("order_items", envelope("order_items", order_item("i-4", "o-1"), op="c"))
    b.add("order_items", envelope("order_items", None, before=order_item("i-4", "o-1"), op="d"))
    rows = {r.order_item_id: r for r in R.backfill_order_context(_events(spark, tmp_root, b)).collect()}
    assert set(rows) == {"i-1", "i-2", "i-3"}
    assert (rows["i-1"].customer_id, rows["i-1"].channel, rows["i-1"].backfilled) == ("c-1", "edi", True)
    assert (rows["i-2"].channel, rows["i-2"].backfilled) == ("portal", False)
    assert (rows["i-3"].customer_id, rows["i-3"].backfilled) == (None, False)


def test_payment_context_backfill_fills_only_nulls(spark, tmp_root):
    b = LogBuilder()
    b.add("invoices", envelope("invoices", {"invoice_id": "inv-1", "order_id": "o-1", "customer_id": "c-1"}))
    b.add("payments", envelope("payments", {"payment_id": "p-1", "invoice_id": "inv-1", "order_id": None,
                                            "customer_id": "c-9"}))
    b.add("payments", envelope("payments", {"payment_id": "p-2", "invoice_id": "inv-x", "order_id": None,
                                            "customer_id": None}))
    rows = {r.payment_id: r for r in R.backfill_payment_context(_events(spark, tmp_root, b)).collect()}
    assert (rows["p-1"].order_id, rows["p-1"].customer_id, rows["p-1"].backfilled) == ("o-1", "c-9", True)
    assert (rows["p-2"].order_id, rows["p-2"].backfilled) == (None, False)


def test_ticket_document_audit(spark, tmp_root):
    b = LogBuilder()
    good = {"ticket_id": "t-1", "customer_id": "c-1", "priority": "low", "status": "open",
            "opened_at": {"$date": 1}, "sla_due_at": None}
    k1 = b.add("support_tickets", envelope("support_tickets", json.dumps(good), ord=1))
    bad = {"ticket_id": 5, "customer_id": "", "priority": "LOW", "status": None, "opened_at": "2024-01-01",
           "closed_at": {"$date": "x"}}
    k2 = b.add("support_tickets", envelope("support_tickets", json.dumps(bad), ord=2))
    found = {(r.offset, r.field, r.issue) for r in A.audit_ticket_documents(_events(spark, tmp_root, b)).collect()}
    assert not {f for f in found if f[0] == k1[2]}
    assert {(f, i) for o, f, i in found if o == k2[2]} == {
        ("ticket_id", "not_string"), ("customer_id", "empty"), ("priority", "enum"), ("status", "enum"),
        ("opened_at", "not_date"), ("closed_at", "not_date")}


def test_foreign_key_orphans(spark, tmp_root):
    b = LogBuilder()
    b.add("customers", envelope("customers", {"customer_id": "c-1"}))
    b.add("orders", envelope("orders", {"order_id": "o-1", "customer_id": "c-1"}))
    b.add("orders", envelope("orders", {"order_id": "o-2", "customer_id": "c-404"}))
    b.add("order_items", envelope("order_items", order_item("i-1", "o-404", customer="c-1")))
    b.add("order_items", envelope("order_items", order_item("i-2", "o-1", customer=None)))
    got = {tuple(r) for r in A.audit_foreign_keys(_events(spark, tmp_root, b)).collect()}
    assert got == {("order_customer", "o-2", "c-404"), ("item_order", "i-1", "o-404")}


def test_contract_audits_run_on_test_tables(spark, sf001):
    checked = jobs.audit_constraints(spark, sf001)
    assert checked.filter(F.col("violations") > F.col("checked")).count() == 0
    target = {r.table_name: r for r in jobs.audit_target_contracts(spark, sf001).collect()}
    assert set(target) == set(spec.STAR_TABLES)
    assert all(r.status == "pass" for r in target.values())
    findings = jobs.audit_event_contracts(spark, sf001)
    assert findings.filter(F.col("finding") == "bad_topic_prefix").count() == 0
