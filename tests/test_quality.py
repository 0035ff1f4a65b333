"""Quality checks, the report, the snapshot gate and the snapshot metrics on made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starledger.plans import quality as C

AS_OF = dt.datetime(2026, 5, 1, 12, 0, 0)


def _revenue(spark, gross, ts=AS_OF):
    return spark.createDataFrame([(dt.date(2026, 5, 1), 1, 1, gross, ts)],
                                 "order_day date, order_lines bigint, units_ordered bigint, gross_revenue double, "
                                 "last_event_ts timestamp")


def _payments(spark, rows):
    return spark.createDataFrame([(dt.date(2026, 5, 1), s, 1, a, AS_OF) for s, a in rows],
                                 "payment_day date, payment_status string, payment_count bigint, amount double, "
                                 "last_event_ts timestamp")


def _cash(spark, opens):
    return spark.createDataFrame([(f"o{i}", "c", dt.date(2026, 5, 1), None, 0.0, None, None, o, AS_OF)
                                  for i, o in enumerate(opens)],
                                 "order_id string, customer_id string, first_order_day date, first_payment_day date, "
                                 "ordered_amount double, captured_amount double, failed_amount double, "
                                 "open_amount double, last_event_ts timestamp")


def _support(spark):
    return spark.createDataFrame([(dt.date(2026, 5, 1), "high", "open", 1, AS_OF)],
                                 "opened_day date, priority string, status string, ticket_count bigint, "
                                 "last_event_ts timestamp")


def test_reconciliation_passes_when_paid_less_than_ordered(spark):
    r = C.check_reconciliation(_revenue(spark, 100.0), _payments(spark, [("captured", 80.0)]),
                               _cash(spark, [20.0])).first()
    assert r.status == "pass" and r.net_captured_payments == 80.0


def test_reconciliation_fails_on_overpayment(spark):
    r = C.check_reconciliation(_revenue(spark, 100.0), _payments(spark, [("captured", 120.0)]),
                               _cash(spark, [-20.0])).first()
    assert r.status == "fail" and r.negative_open_orders == 1


def test_refunds_reduce_net_captured(spark):
    r = C.check_reconciliation(_revenue(spark, 100.0), _payments(spark, [("captured", 120.0), ("refunded", -30.0)]),
                               _cash(spark, [0.0])).first()
    assert (r.refunds, r.net_captured_payments, r.status) == (30.0, 90.0, "pass")


def _findings(spark, **counts):
    row = {c: 0 for c in C.FINDING_COLUMNS}
    row.update(counts)
    return spark.createDataFrame([tuple(row[c] for c in C.FINDING_COLUMNS)],
                                 ", ".join(f"{c} bigint" for c in C.FINDING_COLUMNS))


def test_findings_fail_their_checks(spark):
    f = _findings(spark, negative_payment_facts=1, null_order_dimensions=1, unknown_payment_enums=1)
    assert C.check_payment_amounts(f).first().status == "fail"
    assert C.check_required_dimensions(f).first().status == "fail"
    assert C.check_enum_domains(f).first().status == "fail"
    clean = _findings(spark)
    assert {C.check_payment_amounts(clean).first().status, C.check_required_dimensions(clean).first().status,
            C.check_enum_domains(clean).first().status} == {"pass"}


def test_freshness_pass_fail_and_warn(spark):
    fresh = C.check_freshness([_revenue(spark, 1.0, AS_OF - dt.timedelta(seconds=8))], F.lit(AS_OF), 60).first()
    assert (fresh.status, fresh.age_seconds) == ("pass", 8)
    stale = C.check_freshness([_revenue(spark, 1.0, AS_OF - dt.timedelta(seconds=61))], F.lit(AS_OF), 60).first()
    assert stale.status == "fail"
    none = C.check_freshness([_revenue(spark, 1.0, None)], F.lit(AS_OF), 60).first()
    assert (none.status, none.age_seconds) == ("warn", None)
    future = C.check_freshness([_revenue(spark, 1.0, AS_OF + dt.timedelta(hours=1))], F.lit(AS_OF), 60).first()
    assert future.age_seconds == 0


def _outcomes(spark, rows):
    return spark.createDataFrame(rows, "result string, stage string, issue_codes array<string>")


def test_quarantine_counts_messages_and_issues(spark):
    o = _outcomes(spark, [("dead_lettered", "validate", ["a", "b"]), ("dead_lettered", "decode", []),
                          ("dead_lettered", "guard", []), ("written", None, [])])
    r = C.check_quarantine(o, spark).first()
    assert (r.dlq_records, r.quarantine_records, r.status) == (3, 2, "fail")
    assert C.check_quarantine(o, spark, dlq_max=3, quarantine_max=2).first().status == "pass"
    assert C.check_quarantine(None, spark).first().status == "pass"


def test_report_downgrades_named_failures(spark):
    o = _outcomes(spark, [("dead_lettered", "validate", ["a", "b"])] + [("dead_lettered", "decode", [])] * 2)
    checks = [C.check_quarantine(o, spark),
              C.check_freshness([_revenue(spark, 1.0, AS_OF)], F.lit(AS_OF), 60)]
    rows = C.quality_report(checks, ["dlq_quarantine_thresholds"]).collect()
    assert [(r.name, r.status, r.configured_as_warning) for r in rows] == [
        ("dlq_quarantine_thresholds", "warn", True), ("pipeline_event_freshness", "pass", False)]
    assert {r.overall_status for r in rows} == {"warn"}
    assert {r.overall_status for r in C.quality_report(checks).collect()} == {"fail"}


def _snap(spark, docs):
    rows = [(i, AS_OF, "h", d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "snapshot_id bigint, captured_at timestamp, host string, payload string")


GEN = int(AS_OF.replace(tzinfo=dt.timezone.utc).timestamp())
GOOD = {"generatedAt": GEN, "summary": {"orderLines": 3, "grossRevenue": 1.5},
        "dataQuality": {"overallStatus": "pass", "checks": [{"name": "a", "status": "pass",
                                                              "details": {"n": 2, "flag": True, "s": "x"}}]}}


@pytest.mark.parametrize("doc,reasons", [
    (GOOD, []),
    ({**GOOD, "generatedAt": GEN - 120}, []),
    ({**GOOD, "generatedAt": GEN - 301}, [("stale", None, None)]),
    ("{truncated", [("invalid_payload", None, None)]),
    ({**GOOD, "generatedAt": "soon"}, [("missing_generated_at", None, None)]),
    ({"generatedAt": GEN}, [("missing_report", None, None)]),
    ({**GOOD, "dataQuality": {"overallStatus": "PASS", "checks": []}},
     [("overall_invalid", None, None), ("no_checks", None, None)]),
    ({**GOOD, "dataQuality": {"overallStatus": "warn", "checks": [
        {"name": "a", "status": "warn"}, {"name": None, "status": "fail"}, "x", {"name": "b", "status": "ok"}]}},
     [("overall_warn", None, None), ("check_warn", 0, "a"), ("check_fail", 1, "unknown"),
      ("check_not_object", 2, "unknown"), ("check_invalid", 3, "b")]),
])
def test_snapshot_gate_reasons(spark, doc, reasons):
    got = [(r.reason, r.check_index, r.check_name)
           for r in C.snapshot_quality_gate(_snap(spark, [doc]), F.lit(AS_OF)).collect()]
    assert got == reasons


def test_gate_allows_warnings_when_asked(spark):
    doc = {**GOOD, "dataQuality": {"overallStatus": "warn", "checks": [{"name": "a", "status": "warn"}]}}
    assert C.snapshot_quality_gate(_snap(spark, [doc]), F.lit(AS_OF), allow_warnings=True).count() == 0


def test_quality_metrics_of_a_snapshot(spark):
    rows = {(r.metric, r.check, r.label): r.value for r in C.quality_metrics(_snap(spark, [GOOD, "{bad"])).collect()}
    assert rows[("snapshot_generated_at", None, None)] == GEN
    assert rows[("summary_value", None, "orderLines")] == 3.0
    assert rows[("overall_status", None, "pass")] == 1.0 and rows[("overall_status", None, "fail")] == 0.0
    assert rows[("check_passed", "a", "pass")] == 1.0
    assert rows[("check_status", "a", "warn")] == 0.0
    assert rows[("check_detail_value", "a", "n")] == 2.0
    assert ("check_detail_value", "a", "flag") not in rows and ("check_detail_value", "a", "s") not in rows
