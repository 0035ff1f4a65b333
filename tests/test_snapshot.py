"""The dashboard snapshot and its report from one set of results, also when a result set fails."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from starledger import spec
from starledger.plans import dashboard as Q
from starledger.plans import quality as C
from starledger.plans import snapshot as S

DAY, NOON = dt.date(2026, 5, 1), dt.datetime(2026, 5, 1, 12)


def _stars(spark):
    """Serving tables with a few made-up rows; columns not named are null."""
    rows = {
        spec.FACT_ORDER_LINE: [{"order_id": "o1", "order_day": DAY, "quantity": 2, "gross_amount_cents": 1005},
                               {"order_id": "o2", "order_day": DAY, "quantity": 1, "gross_amount_cents": 33}],
        spec.FACT_PAYMENT: [{"order_id": "o1", "payment_day": DAY, "payment_status": "captured", "amount_cents": 700}],
        spec.FACT_REFUND: [{"refund_day": DAY, "amount_cents": 101}],
        spec.FACT_SUPPORT: [{"opened_day": DAY, "priority": "high", "status": "open"}],
    }
    stars = {}
    for table in spec.STAR_TABLES:
        columns = spec.column_names(table)
        values = [tuple(r.get(c, NOON if c == "event_ts" else None) for c in columns) for r in rows.get(table, [])]
        stars[table] = spark.createDataFrame(values, spec.ddl(table))
    return stars


def test_a_failed_result_set_leaves_a_document_that_says_so(spark):
    as_of = F.lit(NOON)
    results = S.result_sets(_stars(spark))
    broken = F.raise_error(F.lit("made-up failure")).cast("bigint")
    results["support_risk_by_day"] = results["support_risk_by_day"].withColumn("ticket_count", broken)
    results["quality_findings"] = results["quality_findings"].withColumn("negative_payment_facts", broken)
    state = S.grade_results(spark, results, None, as_of)
    payload = json.loads(state.document(as_of).first()["payload"])
    assert sorted(state.errors) == ["quality_findings", "support_risk_by_day"]
    assert "made-up failure" in payload["support"][0]["error"] and "made-up failure" in payload["findings"][0]["error"]
    assert [r["order_id"] for r in payload["topOpenOrders"]] == ["o1", "o2"] and payload["revenue"]
    checks = payload["dataQuality"]["checks"]
    assert [c["name"] for c in checks] == list(C.CHECK_ORDER)
    assert checks[0]["status"] == payload["dataQuality"]["overallStatus"] == "fail"
    assert checks[0]["details"] == {"error_count": 2}


def test_the_published_summary_is_that_of_the_tables(spark):
    stars = _stars(spark)
    summary = Q.dashboard_summary(*[stars[t] for t in (
        spec.FACT_ORDER_LINE, spec.FACT_PAYMENT, spec.FACT_REFUND, spec.FACT_SUPPORT)]).first()
    assert S.headline_summary(S.result_sets(stars)).first() == summary
