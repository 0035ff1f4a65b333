"""Data-quality checks over the serving tables and the dashboard result sets.

Each check is a one-row DataFrame ``(name, status, ...details)``; the report
unions them in a fixed order. Counts over the serving tables are single-pass
``count_if`` aggregates per table, joined as one-row frames. The snapshot gate
and the monitoring metrics read published snapshot documents as variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger import spec
from starledger.functions import json as J

CHECK_ORDER = (
    "dashboard_queries_ok",
    "non_negative_row_counts",
    "order_payment_reconciliation",
    "serving_payment_amounts_valid",
    "serving_required_dimensions_present",
    "serving_enum_values_known",
    "dlq_quarantine_thresholds",
    "pipeline_event_freshness",
)

NULL_DIMENSIONS = {
    "null_customer_dimensions": (spec.DIM_CUSTOMER, ("customer_id", "hospital_name", "segment", "city", "country")),
    "null_product_dimensions": (spec.DIM_PRODUCT, ("product_id", "sku", "product_name", "product_category", "supplier_id")),
    "null_order_dimensions": (spec.FACT_ORDER_LINE, ("order_id", "order_item_id", "customer_id", "product_id")),
    "null_payment_dimensions": (spec.FACT_PAYMENT, ("payment_id", "invoice_id", "order_id", "customer_id")),
    "null_support_dimensions": (spec.FACT_SUPPORT, ("customer_id", "ticket_id", "priority", "status")),
    "null_inventory_dimensions": (spec.FACT_INVENTORY, ("product_id", "movement_id", "warehouse_id")),
}

UNKNOWN_ENUMS = {
    "unknown_order_enums": spec.FACT_ORDER_LINE,
    "unknown_payment_enums": spec.FACT_PAYMENT,
    "unknown_refund_enums": spec.FACT_REFUND,
    "unknown_support_enums": spec.FACT_SUPPORT,
    "unknown_inventory_enums": spec.FACT_INVENTORY,
}

FINDING_COLUMNS = (["negative_payment_facts", "negative_refund_facts"] + list(NULL_DIMENSIONS)
                   + list(UNKNOWN_ENUMS))


def quality_findings(star: dict[str, DataFrame]) -> DataFrame:
    """One row of thirteen counts over the seven serving tables (0 for empty tables)."""
    per_table: dict[str, list[Column]] = {t: [] for t in spec.STAR_TABLES}
    per_table[spec.FACT_PAYMENT].append(F.count_if(F.col("amount_cents") < 0).alias("negative_payment_facts"))
    per_table[spec.FACT_REFUND].append(F.count_if(F.col("amount_cents") < 0).alias("negative_refund_facts"))
    for name, (table, cols) in NULL_DIMENSIONS.items():
        cond = None
        for c in cols:
            cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
        per_table[table].append(F.count_if(cond).alias(name))
    for name, table in UNKNOWN_ENUMS.items():
        cond = None
        for c, domain in spec.DOMAINS[table].items():
            bad = F.col(c).isNull() | ~F.col(c).isin(list(domain))
            cond = bad if cond is None else cond | bad
        per_table[table].append(F.count_if(cond).alias(name))
    one = None
    for table, aggs in per_table.items():
        if not aggs:
            continue
        row = star[table].agg(*aggs)
        one = row if one is None else one.crossJoin(row)
    return one.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FINDING_COLUMNS])


def _status(fail: Column) -> Column:
    return F.when(fail, F.lit("fail")).otherwise(F.lit("pass"))


def check_queries_ok(errors: DataFrame) -> DataFrame:
    """``errors``: one row per dashboard result set that ended in an error."""
    n = errors.agg(F.count(F.lit(1)).cast("bigint").alias("error_count"))
    return n.select(F.lit("dashboard_queries_ok").alias("name"), _status(F.col("error_count") > 0).alias("status"),
                    "error_count")


def check_row_counts(revenue: DataFrame, payments: DataFrame, support: DataFrame) -> DataFrame:
    def neg(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return df.agg(sum(F.count_if(F.coalesce(F.col(c), F.lit(0)) < 0) for c in cols).alias("n"))

    total = neg(revenue, ("order_lines", "units_ordered")).crossJoin(
        neg(payments, ("payment_count",)).withColumnRenamed("n", "m")).crossJoin(
        neg(support, ("ticket_count",)).withColumnRenamed("n", "k"))
    v = (F.col("n") + F.col("m") + F.col("k")).cast("bigint")
    return total.select(F.lit("non_negative_row_counts").alias("name"), _status(v > 0).alias("status"),
                        v.alias("negative_values"))


def cents(amount: Column) -> Column:
    """Exact cents of an amount, wide enough for any sum of them."""
    return F.round(amount * 100).cast("decimal(38,0)")


def check_reconciliation(revenue: DataFrame, payments: DataFrame, cash: DataFrame) -> DataFrame:
    """Net captured payments against ordered revenue, in exact cents."""
    gross = revenue.agg(F.coalesce(F.sum(cents(F.col("gross_revenue"))), F.lit(0)).alias("gross"))
    pay = payments.agg(
        F.coalesce(F.sum(F.when(F.col("payment_status") == "captured", cents(F.col("amount")))), F.lit(0)).alias("captured"),
        F.abs(F.coalesce(F.sum(F.when(F.col("payment_status") == "refunded", cents(F.col("amount")))), F.lit(0))).alias("refunds"),
    )
    neg = cash.agg(F.count_if(F.col("open_amount") < -0.01).cast("bigint").alias("negative_open_orders"))
    one = gross.crossJoin(pay).crossJoin(neg).withColumn("net", F.col("captured") - F.col("refunds"))
    fail = ((F.col("gross") < -1) | (F.col("net") < -1) | ((F.col("net") - F.col("gross")) > 1)
            | (F.col("negative_open_orders") > 0))

    def money(c: str) -> Column:
        return F.round(F.col(c).cast("double") / 100.0, 2)

    return one.select(F.lit("order_payment_reconciliation").alias("name"), _status(fail).alias("status"),
                      money("gross").alias("gross_revenue"), money("captured").alias("captured_payments"),
                      money("refunds").alias("refunds"), money("net").alias("net_captured_payments"),
                      "negative_open_orders")


def check_payment_amounts(findings: DataFrame) -> DataFrame:
    total = F.col("negative_payment_facts") + F.col("negative_refund_facts")
    return findings.select(F.lit("serving_payment_amounts_valid").alias("name"), _status(total > 0).alias("status"),
                           total.cast("bigint").alias("total_invalid_facts"),
                           "negative_payment_facts", "negative_refund_facts")


def check_required_dimensions(findings: DataFrame) -> DataFrame:
    total = sum(F.col(c) for c in NULL_DIMENSIONS)
    return findings.select(F.lit("serving_required_dimensions_present").alias("name"),
                           _status(total > 0).alias("status"), total.cast("bigint").alias("total_invalid_facts"))


def check_enum_domains(findings: DataFrame) -> DataFrame:
    total = sum(F.col(c) for c in UNKNOWN_ENUMS)
    return findings.select(F.lit("serving_enum_values_known").alias("name"),
                           _status(total > 0).alias("status"), total.cast("bigint").alias("total_invalid_facts"))


def check_quarantine(outcomes: DataFrame | None, spark=None, dlq_max: int = 0, quarantine_max: int = 0) -> DataFrame:
    """Dead-lettered messages and validation/guard issues against their limits.

    Without outcome telemetry both counts are 0 and the check passes.
    """
    if outcomes is None:
        counts = spark.range(1).select(F.lit(0).cast("bigint").alias("dlq_records"),
                                       F.lit(0).cast("bigint").alias("quarantine_records"))
    else:
        dead = F.col("result") == "dead_lettered"
        counts = outcomes.agg(
            F.count_if(dead).cast("bigint").alias("dlq_records"),
            F.coalesce(F.sum(F.when(dead & F.col("stage").isin("validate", "guard"), F.size("issue_codes"))),
                       F.lit(0)).cast("bigint").alias("quarantine_records"))
    fail = (F.col("dlq_records") > dlq_max) | (F.col("quarantine_records") > quarantine_max)
    return counts.select(F.lit("dlq_quarantine_thresholds").alias("name"), _status(fail).alias("status"),
                         "dlq_records", "quarantine_records")


def check_freshness(result_sets: Sequence[DataFrame], as_of: Column, max_age: int = 86_400) -> DataFrame:
    """Age of the newest ``last_event_ts`` over the result sets, at ``as_of``."""
    stamps = None
    for df in result_sets:
        s = df.select("last_event_ts")
        stamps = s if stamps is None else stamps.unionByName(s)
    newest = stamps.agg(F.max("last_event_ts").alias("newest_event_ts"))
    age = F.greatest(F.lit(0), (F.unix_micros(as_of) - F.unix_micros(F.col("newest_event_ts"))) / 1_000_000) \
        .cast("bigint")
    return newest.select(
        F.lit("pipeline_event_freshness").alias("name"),
        F.when(F.col("newest_event_ts").isNull(), F.lit("warn"))
         .when(age > max_age, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
        "newest_event_ts",
        F.when(F.col("newest_event_ts").isNotNull(), age).alias("age_seconds"),
    )


def quality_report(checks: Sequence[DataFrame], warning_checks: Sequence[str] = ()) -> DataFrame:
    """The checks in order with downgraded warnings and the overall status."""
    rows = None
    for i, c in enumerate(checks):
        r = c.select(F.lit(i).alias("check_index"), "name", "status")
        rows = r if rows is None else rows.unionByName(r)
    downgrade = (F.col("status") == "fail") & F.col("name").isin(list(warning_checks) or [""])
    rows = rows.select("check_index", "name",
                       F.when(downgrade, F.lit("warn")).otherwise(F.col("status")).alias("status"),
                       downgrade.alias("configured_as_warning"))
    severity = rows.agg(F.max(F.when(F.col("status") == "fail", 2).when(F.col("status") == "warn", 1)
                              .otherwise(0)).alias("sev"))
    overall = F.when(F.col("sev") == 2, "fail").when(F.col("sev") == 1, "warn").otherwise("pass")
    return rows.crossJoin(severity.select(overall.alias("overall_status"))).orderBy("check_index")


# --- Published snapshots -----------------------------------------------------------------

_STATUSES = ("pass", "warn", "fail")


def _doc(payload: Column) -> Column:
    p = F.try_parse_json(payload)
    return F.when(J.is_object(p), p)


def snapshot_quality_gate(snapshots: DataFrame, as_of: Column, max_age: int = 300,
                          allow_warnings: bool = False) -> DataFrame:
    """Every reason to reject each published snapshot; trusted snapshots give no rows."""
    df = snapshots.select("snapshot_id", F.try_parse_json("payload").alias("p"))
    df = df.select("snapshot_id", F.when(J.is_object(F.col("p")), F.col("p")).alias("doc"),
                   (~J.is_object(F.col("p"))).alias("invalid"))
    g = J.get(F.col("doc"), "generatedAt")
    dq = J.get(F.col("doc"), "dataQuality")
    df = df.select("snapshot_id", "doc", "invalid",
                   F.when(J.kind(g) == "NUMBER", J.as_type(g, "double")).alias("gen"),
                   F.when(J.is_object(dq), dq).alias("dq"))
    overall_v = J.get(F.col("dq"), "overallStatus")
    overall = F.when(J.is_truthy(overall_v), J.text(overall_v)).otherwise(F.lit("unknown"))
    checks_v = J.get(F.col("dq"), "checks")
    df = df.select("*", overall.alias("overall"), checks_v.alias("checks_v"),
                   J.kind(checks_v).alias("checks_kind"))
    age = ((F.unix_micros(as_of) / 1_000_000) - F.col("gen")).cast("bigint")
    no_checks = (F.col("checks_kind") != "ARRAY") | F.col("checks_kind").isNull() | \
        (J.text(F.col("checks_v")) == "[]")

    def reason(cond: Column, name: str, order: int) -> Column:
        return F.when(cond, F.struct(F.lit(order).alias("o"), F.lit(name).alias("reason"),
                                     F.lit(None).cast("int").alias("check_index"),
                                     F.lit(None).cast("string").alias("check_name")))

    valid = ~F.col("invalid")
    has_dq = F.col("dq").isNotNull()
    warn_bad = F.lit(not allow_warnings)
    top = F.array_compact(F.array(
        reason(F.col("invalid"), "invalid_payload", 0),
        reason(valid & F.col("gen").isNull(), "missing_generated_at", 1),
        reason(valid & F.col("gen").isNotNull() & (age > max_age), "stale", 2),
        reason(valid & ~has_dq, "missing_report", 3),
        reason(valid & has_dq & (F.col("overall") == "fail"), "overall_fail", 4),
        reason(valid & has_dq & (F.col("overall") == "warn") & warn_bad, "overall_warn", 5),
        reason(valid & has_dq & ~F.col("overall").isin(*_STATUSES), "overall_invalid", 6),
        reason(valid & has_dq & no_checks, "no_checks", 7),
    ))
    top_rows = df.select("snapshot_id", F.explode(top).alias("r")).select(
        "snapshot_id", F.col("r.o").alias("o"), F.lit(-1).alias("i"), "r.reason", "r.check_index", "r.check_name")

    per_check = df.filter(valid & F.col("dq").isNotNull() & ~no_checks).select(
        "snapshot_id", F.posexplode(J.as_type(F.col("checks_v"), "array<variant>")).alias("i", "c"))
    name_v = J.get(F.col("c"), "name")
    status_v = J.get(F.col("c"), "status")
    is_obj = J.is_object(F.col("c"))
    status_t = F.when(J.kind(status_v) == "STRING", J.text(status_v))
    check_name = F.when(J.is_truthy(name_v), J.text(name_v)).otherwise(F.lit("unknown"))
    per_reason = (F.when(~is_obj, F.lit("check_not_object"))
                  .when(F.coalesce(status_t == "fail", F.lit(False)), F.lit("check_fail"))
                  .when(F.coalesce(status_t == "warn", F.lit(False)),
                        F.when(warn_bad, F.lit("check_warn")))
                  .when(~F.coalesce(status_t.isin(*_STATUSES), F.lit(False)), F.lit("check_invalid")))
    check_rows = per_check.select(
        "snapshot_id", F.lit(100).alias("o"), "i", per_reason.alias("reason"),
        F.col("i").cast("int").alias("check_index"),
        F.when(is_obj, check_name).otherwise(F.lit("unknown")).alias("check_name"),
    ).filter(F.col("reason").isNotNull())
    return top_rows.unionByName(check_rows).orderBy("snapshot_id", "o", "i") \
                   .select("snapshot_id", "reason", "check_index", "check_name")


def quality_metrics(snapshots: DataFrame) -> DataFrame:
    """Monitoring values of each parseable snapshot as a long table."""
    df = snapshots.select("snapshot_id", _doc(F.col("payload")).alias("doc")).filter(F.col("doc").isNotNull())
    g = J.get(F.col("doc"), "generatedAt")
    gen = df.select("snapshot_id", F.lit("snapshot_generated_at").alias("metric"),
                    F.lit(None).cast("string").alias("check"), F.lit(None).cast("string").alias("label"),
                    F.coalesce(F.when(J.kind(g) == "NUMBER", J.as_type(g, "double")), F.lit(0.0)).alias("value"))
    summary = df.select("snapshot_id", F.explode(
        F.coalesce(J.as_type(J.get(F.col("doc"), "summary"), "map<string,variant>"),
                   F.create_map().cast("map<string,variant>"))).alias("label", "v"))
    summary = summary.select("snapshot_id", F.lit("summary_value").alias("metric"),
                             F.lit(None).cast("string").alias("check"), "label",
                             F.coalesce(F.when(J.kind(F.col("v")) == "NUMBER", J.as_type(F.col("v"), "double")),
                                        F.lit(0.0)).alias("value"))
    dq = df.select("snapshot_id", J.get(F.col("doc"), "dataQuality").alias("dq")).filter(J.is_object(F.col("dq")))
    ov = J.get(F.col("dq"), "overallStatus")
    overall = F.when(J.is_truthy(ov), J.text(ov)).otherwise(F.lit("unknown"))
    one_hot = F.array(*[F.struct(F.lit(s).alias("label"), F.lit(s).alias("s")) for s in _STATUSES])
    overall_rows = dq.select("snapshot_id", overall.alias("overall"), F.explode(one_hot).alias("x")).select(
        "snapshot_id", F.lit("overall_status").alias("metric"), F.lit(None).cast("string").alias("check"),
        F.col("x.label").alias("label"),
        F.when(F.col("overall") == F.col("x.s"), 1.0).otherwise(0.0).alias("value"))
    checks = dq.select("snapshot_id", F.explode(J.as_type(J.get(F.col("dq"), "checks"), "array<variant>")).alias("c")) \
               .filter(J.is_object(F.col("c")))
    nv = J.get(F.col("c"), "name")
    sv = J.get(F.col("c"), "status")
    checks = checks.select(
        "snapshot_id", "c",
        F.when(J.is_truthy(nv), J.text(nv)).otherwise(F.lit("unknown")).alias("check"),
        F.when(J.is_truthy(sv), J.text(sv)).otherwise(F.lit("unknown")).alias("status"))
    passed = checks.select("snapshot_id", F.lit("check_passed").alias("metric"), "check",
                           F.col("status").alias("label"),
                           F.when(F.col("status") == "pass", 1.0).otherwise(0.0).alias("value"))
    status_rows = checks.select("snapshot_id", "check", "status", F.explode(one_hot).alias("x")).select(
        "snapshot_id", F.lit("check_status").alias("metric"), "check", F.col("x.label").alias("label"),
        F.when(F.col("status") == F.col("x.s"), 1.0).otherwise(0.0).alias("value"))
    details = checks.select("snapshot_id", "check", F.explode(
        F.coalesce(J.as_type(J.get(F.col("c"), "details"), "map<string,variant>"),
                   F.create_map().cast("map<string,variant>"))).alias("label", "v"))
    details = details.filter(J.kind(F.col("v")) == "NUMBER").select(
        "snapshot_id", F.lit("check_detail_value").alias("metric"), "check", "label",
        J.as_type(F.col("v"), "double").alias("value"))
    out = gen
    for part in (summary, overall_rows, passed, status_rows, details):
        out = out.unionByName(part)
    return out
