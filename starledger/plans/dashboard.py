"""Dashboard queries over the serving tables.

Money is kept in integer cents through every sum and comparison and divided by
100 once, as a double, at the end. Updates, snapshot re-reads and deletes each
add a fact row and are all counted here, as the serving tables record them; use
:func:`starledger.operators.repair.dedupe_fact_versions` first for current-state
answers. Aggregates run as partial (map-side) hash aggregates, and every join
joins two already aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger import spec


def _money(cents_col) -> F.Column:
    return (cents_col.cast("double") / F.lit(100.0))


def cents_sum(cents: F.Column) -> F.Column:
    """A sum that many large amounts can't overflow."""
    return F.sum(cents.cast("decimal(38,0)"))


def revenue_by_day(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 F.sum("quantity").cast("bigint").alias("units_ordered"),
                 cents_sum(F.col("gross_amount_cents")).alias("_gross_cents"),
                 F.max("event_ts").alias("last_event_ts"))
            .select("order_day", "order_lines", "units_ordered",
                    _money(F.col("_gross_cents")).alias("gross_revenue"), "last_event_ts")
            .orderBy(F.col("order_day").desc()))


def payment_health_by_day(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    signed = payments.select("payment_day", "payment_status", "amount_cents", "event_ts").unionByName(
        refunds.select(F.col("refund_day").alias("payment_day"),
                       F.lit("refunded").alias("payment_status"),
                       (-F.col("amount_cents")).alias("amount_cents"), "event_ts"))
    return (signed.groupBy("payment_day", "payment_status")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 cents_sum(F.col("amount_cents")).alias("_cents"),
                 F.max("event_ts").alias("last_event_ts"))
            .select("payment_day", "payment_status", "payment_count",
                    _money(F.col("_cents")).alias("amount"), "last_event_ts")
            .orderBy(F.col("payment_day").desc(), F.col("payment_status").asc()))


def support_risk_by_day(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("opened_day", "priority", "status")
            .agg(F.count(F.lit(1)).alias("ticket_count"), F.max("event_ts").alias("last_event_ts"))
            .orderBy(F.col("opened_day").desc(), F.col("ticket_count").desc()))


def support_risk_by_customer(cases: DataFrame) -> DataFrame:
    """Ticket counts per customer, day, priority and status.

    The hot customer is grouped with a map-side partial aggregate, so its rows
    never meet in one task before they are counted.
    """
    return (cases.groupBy("customer_id", "opened_day", "priority", "status")
            .agg(F.count(F.lit(1)).alias("ticket_count"))
            .orderBy(F.col("opened_day").desc(), F.col("ticket_count").desc()))


def order_to_cash_cents(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Order-to-cash in cents: both sides aggregated per (order, customer), joined on order."""
    orders = lines.groupBy("order_id", "customer_id").agg(
        F.min("order_day").alias("first_order_day"),
        cents_sum(F.col("gross_amount_cents")).alias("ordered_cents"),
        F.max("event_ts").alias("order_event_ts"))
    paid = payments.groupBy("order_id", "customer_id").agg(
        F.min("payment_day").alias("first_payment_day"),
        cents_sum(F.when(F.col("payment_status") == "captured", F.col("amount_cents")).otherwise(0)).alias("captured_cents"),
        cents_sum(F.when(F.col("payment_status") == "failed", F.col("amount_cents")).otherwise(0)).alias("failed_cents"),
        F.max("event_ts").alias("payment_event_ts"),
    ).withColumnRenamed("customer_id", "payment_customer_id")
    j = orders.join(paid, on="order_id", how="left")
    return j.select(
        "order_id",
        F.coalesce(F.col("customer_id"), F.col("payment_customer_id")).alias("customer_id"),
        "first_order_day", "first_payment_day",
        "ordered_cents", "captured_cents", "failed_cents",
        (F.col("ordered_cents") - F.coalesce(F.col("captured_cents"), F.lit(0))).alias("open_cents"),
        F.greatest("order_event_ts", "payment_event_ts").alias("last_event_ts"),
    )


def order_to_cash(lines: DataFrame, payments: DataFrame, ordered: bool = True) -> DataFrame:
    c = order_to_cash_cents(lines, payments)
    out = c.select(
        "order_id", "customer_id", "first_order_day", "first_payment_day",
        _money(F.col("ordered_cents")).alias("ordered_amount"),
        _money(F.col("captured_cents")).alias("captured_amount"),
        _money(F.col("failed_cents")).alias("failed_amount"),
        _money(F.col("open_cents")).alias("open_amount"),
        "last_event_ts",
    )
    if ordered:
        out = out.orderBy(F.col("open_amount").desc(), F.col("first_order_day").desc())
    return out


def top_open_orders(cash: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` orders by open amount; ties broken by day, order and customer id."""
    return cash.orderBy(F.col("open_amount").desc(), F.col("first_order_day").desc(),
                        F.col("order_id").asc_nulls_last(), F.col("customer_id").asc_nulls_last()).limit(n)


def inventory_movement_by_product(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Units in and out per product, aggregated before the join to the dimension.

    The dimension side holds one row per product; adaptive execution broadcasts
    it when its measured size is small and sort-merge joins it otherwise.
    """
    t = F.col("movement_type")
    per_product = movements.groupBy("product_id").agg(
        F.sum(F.when(t.isin(*spec.INBOUND_MOVEMENTS), F.col("quantity")).otherwise(0)).cast("bigint").alias("inbound_units"),
        F.sum(F.when(t.isin(*spec.OUTBOUND_MOVEMENTS), F.col("quantity")).otherwise(0)).cast("bigint").alias("outbound_units"),
    )
    dim = products.select("product_id", "sku", "product_name", "product_category")
    return (per_product.join(dim, on="product_id", how="left")
            .select("product_id", "sku", "product_name", "product_category", "inbound_units",
                    "outbound_units", (F.col("inbound_units") - F.col("outbound_units")).alias("net_units"))
            .orderBy(F.col("net_units").asc(), F.col("product_id").asc()))


def dashboard_summary(lines: DataFrame, payments: DataFrame, refunds: DataFrame, cases: DataFrame) -> DataFrame:
    """One row of headline numbers, each from exact cents (empty inputs give 0)."""
    revenue = lines.agg(F.coalesce(cents_sum(F.col("gross_amount_cents")), F.lit(0)).alias("gross_cents"),
                        F.count(F.lit(1)).alias("order_lines"))
    pay = payments.agg(F.coalesce(cents_sum(F.col("amount_cents")), F.lit(0)).alias("pay_cents"),
                       F.count(F.lit(1)).alias("pay_count"))
    ref = refunds.agg(F.coalesce(cents_sum(F.col("amount_cents")), F.lit(0)).alias("ref_cents"),
                      F.count(F.lit(1)).alias("ref_count"))
    support = cases.agg(F.count(F.lit(1)).alias("support_cases"))
    open_ = order_to_cash_cents(lines, payments).agg(F.coalesce(F.sum("open_cents"), F.lit(0)).alias("open_cents"))
    one = revenue.crossJoin(pay).crossJoin(ref).crossJoin(support).crossJoin(open_)
    return one.select(
        F.round(_money(F.col("gross_cents")), 2).alias("gross_revenue"),
        F.col("order_lines").cast("bigint").alias("order_lines"),
        F.round(_money(F.col("pay_cents") - F.col("ref_cents")), 2).alias("payment_amount"),
        (F.col("pay_count") + F.col("ref_count")).cast("bigint").alias("payment_count"),
        F.col("support_cases").cast("bigint").alias("support_cases"),
        F.round(_money(F.col("open_cents")), 2).alias("open_amount"),
    )
