"""Invoices against orders, payments and refunds.

Money stays in exact cents until it is divided by 100 once. Each side is reduced to one row per
order or per group before sides meet, so several invoices or payments never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger import spec
from starledger.functions import json as J
from starledger.functions.times import add_time
from starledger.plans.dashboard import cents_sum
from starledger.plans.insights import current_images

INVOICE_TOPIC = spec.CDC_TOPIC_PREFIX + "mysql.billing.invoices"
OPEN_STATUSES = ("issued", "overdue")
SIDES = ("ordered", "invoiced", "captured", "refunded")


def current_invoices(events: DataFrame, topic: str = INVOICE_TOPIC) -> DataFrame:
    """``invoice_id, order_id, customer_id, status, cents, issued_day``; an unreadable amount is 0."""
    image = F.col("image")
    rows = current_images(events, topic, ["invoice_id"]).select(
        *[J.text(J.get(image, c)).alias(c) for c in ("invoice_id", "order_id", "customer_id")],
        J.text(J.get(image, "invoice_status")).alias("status"),
        F.coalesce(J.whole_number(J.get(image, "amount_cents")), F.lit(0)).alias("cents"), J.get(image, "issued_at").alias("sent"))
    return add_time(rows, "sent", "issued").select("invoice_id", "order_id", "customer_id", "status", "cents", "issued_day")


def _amount(cents: Column) -> Column:
    return F.coalesce(cents, F.lit(0)).cast("double") / 100.0


def billing_reconciliation(lines: DataFrame, payments: DataFrame, refunds: DataFrame, invoices: DataFrame) -> DataFrame:
    """What was ordered, invoiced, captured and refunded for each order; the facts are current versions.

    A refund counts for the order of its payment. Rows without an order, and refunds without a
    known payment, share the row whose ``order_id`` is null.
    """
    def side(rows: DataFrame, name: str, cents: Column) -> DataFrame:
        return rows.select("order_id", F.lit(name).alias("side"), cents.cast("decimal(38,0)").alias("cents"))

    captured = F.when(F.col("payment_status") == "captured", F.col("amount_cents")).otherwise(0)
    owed = refunds.groupBy("payment_id").agg(cents_sum(F.col("amount_cents")).alias("cents")).join(
        payments.select("payment_id", "order_id"), "payment_id", "left")
    rows = side(lines, "ordered", F.col("gross_amount_cents")).union(side(invoices, "invoiced", F.col("cents"))).union(
        side(payments, "captured", captured)).union(side(owed, "refunded", F.col("cents")))
    sums = rows.groupBy("order_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("side") == name, F.col("cents"))), F.lit(0)).alias(name) for name in SIDES])
    return sums.select("order_id", *[_amount(F.col(name)).alias(f"{name}_amount") for name in SIDES],
                       _amount(F.col("invoiced") - F.col("ordered")).alias("invoice_difference"),
                       _amount(F.col("invoiced") - F.col("captured") + F.col("refunded")).alias("balance"))


def invoice_aging(invoices: DataFrame, cash_cents: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Open invoices per customer and age in days at ``as_of`` (by default the last issue date of all invoices).

    ``order_open_amount`` is what order-to-cash sees open on the same orders, each order once.
    """
    as_of = invoices.agg(F.max("issued_day")).scalar() if as_of is None else as_of
    age = F.datediff(as_of, F.col("issued_day"))
    bucket = (F.when(F.col("issued_day").isNull(), "unknown").when(age <= 30, "0-30").when(age <= 60, "31-60")
              .when(age <= 90, "61-90").otherwise("90+"))
    per_order = invoices.where(F.col("status").isin(*OPEN_STATUSES)).groupBy("customer_id", bucket.alias("age_bucket"), "order_id").agg(
        F.count("*").alias("invoices"), cents_sum(F.col("cents")).alias("cents"))
    cash = cash_cents.groupBy("order_id").agg(cents_sum(F.col("open_cents")).alias("open_cents"))
    return per_order.join(cash, "order_id", "left").groupBy("customer_id", "age_bucket").agg(
        F.sum("invoices").alias("open_invoices"), _amount(F.sum("cents")).alias("open_amount"),
        _amount(F.sum("open_cents")).alias("order_open_amount"))
