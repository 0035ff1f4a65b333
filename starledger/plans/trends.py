"""Stock and sales over time, from the current versions of the serving tables' facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger import spec
from starledger.plans.dashboard import cents_sum

CUBE = ("order_month", "country", "segment", "channel", "product_category")


def stock_ledger(movements: DataFrame) -> DataFrame:
    """Units in and out and the closing stock of each product and warehouse, for every day with a movement.

    Stock starts at 0. ``out_since`` is the first day of the run of days without stock that this day
    belongs to. Days are summed before they are put in order, so a busy product costs a row a day.
    """
    def units(kinds: tuple[str, ...]) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("movement_type").isin(*kinds), F.col("quantity"))), F.lit(0)).cast("bigint")

    pair = ["product_id", "warehouse_id"]
    days = movements.groupBy(*pair, F.to_date("movement_ts").alias("day")).agg(
        units(spec.INBOUND_MOVEMENTS).alias("inbound_units"), units(spec.OUTBOUND_MOVEMENTS).alias("outbound_units"))
    so_far = Window.partitionBy(*pair).orderBy("day")
    closed = days.withColumn("closing_units", F.sum(F.col("inbound_units") - F.col("outbound_units")).over(so_far))
    empty = F.col("closing_units") <= 0
    runs = closed.withColumn("run", F.count(F.when(~empty, 1)).over(so_far))
    since = F.min(F.when(empty, F.col("day"))).over(Window.partitionBy(*pair, "run"))
    return runs.withColumn("out_since", F.when(empty, since)).drop("run")


def sales_cube(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, orders, customers, units and revenue for every combination of the ``CUBE`` columns.

    ``grouped_by`` names the columns that a row is for; the others are null. Lines of one order that
    share all columns are summed first, so the cube multiplies orders and not lines.
    """
    placed = lines.join(customers.select("customer_id", "country", "segment"), "customer_id", "left").join(
        products.select("product_id", "product_category"), "product_id", "left")
    orders = placed.withColumn("order_month", F.trunc("order_day", "month")).groupBy(*CUBE, "order_id", "customer_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), cents_sum(F.col("gross_amount_cents")).alias("cents"))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return orders.cube(*CUBE).agg(
        names.alias("grouped_by"), F.sum("lines").alias("order_lines"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"), F.sum("units").cast("bigint").alias("units"),
        (F.sum("cents").cast("double") / 100.0).alias("revenue")).select(
        "grouped_by", *CUBE, "order_lines", "orders", "customers", "units", "revenue")
