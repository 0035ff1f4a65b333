"""The dashboard snapshot: every dashboard result set plus the quality verdict.

One state of the serving tables is graded from one computation of its result
sets: each is written once, and the checks, the report, the headline summary and
the published document all read the written copies. A result set whose job fails
becomes one error entry; the others still run and the document is still published,
with a failed report. Result sets in the document are bounded by the calendar
(days, statuses, priorities) or by the top-k limit, which is what makes one
document feasible.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import session, spec
from starledger.plans import dashboard as Q
from starledger.plans import quality as C

CHECK_DESCRIPTIONS = {
    "dashboard_queries_ok": "dashboard result sets complete without error entries",
    "non_negative_row_counts": "aggregated counts and unit totals are never negative",
    "order_payment_reconciliation": "net captured payments do not exceed ordered revenue and no order is overpaid",
    "serving_payment_amounts_valid": "no negative payment or refund facts",
    "serving_required_dimensions_present": "required dimension columns of the serving tables are present",
    "serving_enum_values_known": "enum columns of the serving tables hold known values",
    "dlq_quarantine_thresholds": "dead letters and quarantined issues stay within their limits",
    "pipeline_event_freshness": "the newest materialised event is recent enough",
}


def result_sets(stars: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dashboard result sets that a snapshot publishes and the checks read."""
    lines, payments = stars[spec.FACT_ORDER_LINE], stars[spec.FACT_PAYMENT]
    return {
        "revenue_by_day": Q.revenue_by_day(lines),
        "payment_health_by_day": Q.payment_health_by_day(payments, stars[spec.FACT_REFUND]),
        "support_risk_by_day": Q.support_risk_by_day(stars[spec.FACT_SUPPORT]),
        "order_to_cash": Q.order_to_cash(lines, payments, ordered=False),
        "quality_findings": C.quality_findings(stars),
    }


def write_result_sets(spark: SparkSession, results: dict[str, DataFrame],
                      out_dir: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Writes every result set under ``out_dir``; returns the written tables and the errors by name.

    A result set that fails is an empty table.
    """
    written, errors = {}, {}
    for name, df in results.items():
        try:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            written[name] = spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")
        except (PySparkException, Py4JJavaError) as exc:
            errors[name] = f"{type(exc).__name__}: {str(exc).partition('JVM stacktrace')[0].strip()}"
            written[name] = spark.createDataFrame([], df.schema)
    return written, errors


def error_rows(spark: SparkSession, errors: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(list(errors.items()), "result_set string, error string")


def headline_summary(results: dict[str, DataFrame]) -> DataFrame:
    """The dashboard summary, added up from the result sets in exact cents."""
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    def money(c: str) -> Column:
        return (F.coalesce(F.sum(C.cents(F.col(c))), F.lit(0)).cast("double") / 100.0).alias(c)

    return (results["revenue_by_day"].agg(money("gross_revenue"), total("order_lines"))
            .crossJoin(results["payment_health_by_day"].agg(money("amount"), total("payment_count")))
            .crossJoin(results["support_risk_by_day"].agg(total("ticket_count")))
            .crossJoin(results["order_to_cash"].agg(money("open_amount")))
            .select("gross_revenue", "order_lines", F.col("amount").alias("payment_amount"), "payment_count",
                    F.col("ticket_count").alias("support_cases"), "open_amount"))


@dataclass(frozen=True)
class GradedState:
    """One state of the serving tables: its written result sets, their errors, the checks and the report."""

    results: dict[str, DataFrame]
    errors: dict[str, str]
    checks: list[DataFrame]
    report: DataFrame

    def document(self, as_of: Column, max_age: int = 86_400) -> DataFrame:
        return snapshot_document(self, as_of, max_age=max_age)


def grade(spark: SparkSession, stars: dict[str, DataFrame], outcomes: DataFrame | None, as_of: Column,
          warning_checks: tuple[str, ...] = (), dlq_max: int = 0, quarantine_max: int = 0,
          max_age: int = 86_400) -> GradedState:
    """Computes the result sets of ``stars`` once and grades them."""
    return grade_results(spark, result_sets(stars), outcomes, as_of, warning_checks, dlq_max, quarantine_max, max_age)


def grade_results(spark: SparkSession, results: dict[str, DataFrame], outcomes: DataFrame | None, as_of: Column,
                  warning_checks: tuple[str, ...] = (), dlq_max: int = 0, quarantine_max: int = 0,
                  max_age: int = 86_400) -> GradedState:
    """Writes ``results`` and runs the eight checks, in report order, over the written tables."""
    r, errors = write_result_sets(spark, results, session.work_path(spark, "result-sets"))
    # Findings that failed count as none; the first check reports the failure.
    findings = r["quality_findings"].agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in C.FINDING_COLUMNS])
    by_day = [r["revenue_by_day"], r["payment_health_by_day"], r["support_risk_by_day"]]
    checks = [
        C.check_queries_ok(error_rows(spark, errors)),
        C.check_row_counts(*by_day),
        C.check_reconciliation(r["revenue_by_day"], r["payment_health_by_day"], r["order_to_cash"]),
        C.check_payment_amounts(findings),
        C.check_required_dimensions(findings),
        C.check_enum_domains(findings),
        C.check_quarantine(outcomes, spark, dlq_max, quarantine_max),
        C.check_freshness([*by_day, r["order_to_cash"]], as_of, max_age),
    ]
    return GradedState(r, errors, checks, C.quality_report(checks, warning_checks))


def snapshot_document(state: GradedState, as_of: Column, snapshot_id: int = 0, host: str = "spark",
                      max_age: int = 86_400) -> DataFrame:
    """One row shaped like a published snapshot: ``snapshot_id, captured_at, host, payload``."""
    check_docs = None
    for i, c in enumerate(state.checks):
        details = [x for x in c.columns if x not in ("name", "status")]
        doc = c.select(F.lit(i).alias("i"), "name", F.to_json(F.struct(*details)).alias("details"))
        check_docs = doc if check_docs is None else check_docs.unionByName(doc)
    graded = check_docs.join(state.report.select(F.col("check_index").alias("i"), "status", "overall_status"), "i")
    desc = F.create_map(*[F.lit(x) for kv in CHECK_DESCRIPTIONS.items() for x in kv])
    one = graded.agg(
        F.to_json(F.transform(
            F.array_sort(F.collect_list(F.struct("i", "name", "status", "details"))),
            lambda s: F.struct(s["name"].alias("name"), s["status"].alias("status"),
                               F.element_at(desc, s["name"]).alias("description"),
                               F.parse_json(s["details"]).alias("details")))).alias("checks"),
        F.max("overall_status").alias("overall"))
    one = one.crossJoin(headline_summary(state.results).select(F.to_json(F.struct(
        F.col("gross_revenue").alias("grossRevenue"), F.col("order_lines").alias("orderLines"),
        F.col("payment_amount").alias("paymentAmount"), F.col("payment_count").alias("paymentCount"),
        F.col("support_cases").alias("supportCases"), F.col("open_amount").alias("openAmount"))).alias("summary")))
    sections = {"revenue": "revenue_by_day", "payments": "payment_health_by_day", "support": "support_risk_by_day",
                "topOpenOrders": "order_to_cash", "findings": "quality_findings"}
    payload = [
        F.lit('{"generatedAt":'), F.floor(F.unix_micros(as_of) / 1_000_000).cast("string"),
        F.lit(',"summary":'), F.col("summary"),
        F.lit(',"dataQuality":{"overallStatus":"'), F.col("overall"),
        F.lit(f'","maxEventAgeSeconds":{max_age},"checks":'), F.col("checks"), F.lit("}"),
    ]
    for section, name in sections.items():
        payload.append(F.lit(f',"{section}":'))
        if name in state.errors:
            payload.append(F.lit(json.dumps([{"error": f"{name}: {state.errors[name]}"}])))
            continue
        rows = state.results[name]
        rows = Q.top_open_orders(rows) if section == "topOpenOrders" else rows.orderBy(rows.columns[0])
        one = one.crossJoin(rows.agg(F.to_json(F.collect_list(F.struct(*rows.columns))).alias(section)))
        payload.append(F.col(section))
    return one.select(F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), as_of.alias("captured_at"),
                      F.lit(host).alias("host"), F.concat(*payload, F.lit("}")).alias("payload"))
