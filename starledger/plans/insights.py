"""Business questions answered from the serving tables.

Revenue by period, products ordered faster than they are stocked, customers
with collection problems, SLA breaches, order-to-cash cycle time, a customer
health fact, calendar and supplier dimensions, masked publication of the
customer dimension, per-topic freshness and log-to-target reconciliation.
Every input is aggregated to one row per key before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger import spec
from starledger.functions import json as J
from starledger.functions.hashing import hmac_sha256_hex
from starledger.functions.times import add_time
from starledger.operators.upsert import latest_by_key
from starledger.plans.dashboard import cents_sum


def revenue_by_period(lines: DataFrame, as_of: Column) -> DataFrame:
    """Order lines, units and gross revenue for the day, ISO week and month of ``as_of`` (to date)."""
    d = as_of.cast("date")
    week_start = F.date_trunc("week", d).cast("date")
    month_start = F.trunc(d, "month")
    periods = [("day", d), ("week", week_start), ("month", month_start)]
    day = F.col("order_day")
    agg = lines.where(day.between(F.least(week_start, month_start), d)).agg(*[
        x for name, start in periods for x in (
            F.count_if((day >= start) & (day <= d)).alias(f"{name}_lines"),
            F.sum(F.when((day >= start) & (day <= d), F.col("quantity"))).alias(f"{name}_units"),
            cents_sum(F.when((day >= start) & (day <= d), F.col("gross_amount_cents"))).alias(f"{name}_cents"))
    ])
    rows = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start"),
                              F.col(f"{name}_lines").cast("bigint").alias("order_lines"),
                              F.coalesce(F.col(f"{name}_units"), F.lit(0)).cast("bigint").alias("units_ordered"),
                              (F.coalesce(F.col(f"{name}_cents"), F.lit(0)).cast("double") / 100.0)
                              .alias("gross_revenue"))
                     for name, start in periods])
    return agg.select(F.inline(rows))


def rising_orders_low_stock(current_lines: DataFrame, movement_net: DataFrame, products: DataFrame,
                            as_of: Column, days: int = 7, stock_threshold: int = 0) -> DataFrame:
    """Products ordered more in the last ``days`` than in the ``days`` before, with low net stock."""
    d = as_of.cast("date")
    day = F.col("order_day")
    recent = (day > F.date_sub(d, days)) & (day <= d)
    previous = (day > F.date_sub(d, 2 * days)) & (day <= F.date_sub(d, days))
    units = current_lines.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)).cast("bigint").alias("recent_units"),
        F.coalesce(F.sum(F.when(previous, F.col("quantity"))), F.lit(0)).cast("bigint").alias("previous_units"))
    rising = units.filter(F.col("recent_units") > F.col("previous_units"))
    net = movement_net.select("product_id", "net_units")
    names = products.select("product_id", "product_name")
    return (rising.join(net, "product_id", "left")
            .withColumn("net_units", F.coalesce(F.col("net_units"), F.lit(0)).cast("bigint"))
            .filter(F.col("net_units") <= stock_threshold)
            .join(names, "product_id", "left")
            .select("product_id", "product_name", "recent_units", "previous_units", "net_units"))


def customers_with_payment_problems(cash_cents: DataFrame, current_payments: DataFrame,
                                    customers: DataFrame) -> DataFrame:
    """Customers with unpaid order amounts or failed current payments."""
    open_ = cash_cents.filter(F.col("open_cents") > 0).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_orders"), cents_sum(F.col("open_cents")).alias("open_cents"))
    failed = current_payments.filter(F.col("payment_status") == "failed").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("failed_payments"), cents_sum(F.col("amount_cents")).alias("failed_cents"))
    names = customers.filter(~F.col("deleted")).select("customer_id", "hospital_name")
    j = open_.join(failed, "customer_id", "full").filter(F.col("customer_id").isNotNull())
    return j.join(names, "customer_id", "left").select(
        "customer_id", "hospital_name",
        F.coalesce(F.col("open_orders"), F.lit(0)).cast("bigint").alias("open_orders"),
        (F.coalesce(F.col("open_cents"), F.lit(0)).cast("double") / 100.0).alias("open_amount"),
        F.coalesce(F.col("failed_payments"), F.lit(0)).cast("bigint").alias("failed_payments"),
        (F.coalesce(F.col("failed_cents"), F.lit(0)).cast("double") / 100.0).alias("failed_amount"),
    )


def sla_breached_tickets(current_cases: DataFrame, as_of: Column) -> DataFrame:
    """Current tickets whose close (or ``as_of`` while open) came after the SLA due time."""
    end = F.coalesce(F.col("closed_at"), as_of)
    breached = current_cases.filter(F.col("sla_due_at").isNotNull() & (end > F.col("sla_due_at")))
    overdue = F.floor((F.unix_micros(end) - F.unix_micros(F.col("sla_due_at"))) / 1_000_000).cast("bigint")
    return breached.select("ticket_id", "customer_id", "priority", "status", "opened_day", "sla_due_at",
                           "closed_at", overdue.alias("overdue_seconds"))


def order_to_cash_cycle_time(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Days from each order's first line to its first captured payment."""
    first_line = lines.groupBy("order_id").agg(F.min("order_day").alias("first_order_day"))
    first_capture = payments.filter(F.col("payment_status") == "captured").groupBy("order_id") \
        .agg(F.min("payment_day").alias("first_capture_day"))
    return first_line.join(first_capture, "order_id", "left").select(
        "order_id", "first_order_day", "first_capture_day",
        F.datediff("first_capture_day", "first_order_day").cast("int").alias("cycle_days"))


def customer_health(current_lines: DataFrame, cash_cents: DataFrame, current_payments: DataFrame,
                    current_cases: DataFrame, customers: DataFrame, as_of: Column) -> DataFrame:
    """One row per customer seen anywhere: ordering, paying and support activity, and a health band.

    Orders and revenue come from current order lines; open and failed money from
    order-to-cash and current payments; support load from current tickets (open
    ones, and SLA breaches as of ``as_of``). The band is ``at_risk`` with any
    breach or failed payment, ``watch`` with open money or open tickets, else
    ``healthy``.
    """
    orders = current_lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        cents_sum(F.col("gross_amount_cents")).alias("ordered_cents"),
        F.max("order_day").alias("last_order_day"))
    cash = cash_cents.groupBy("customer_id").agg(
        cents_sum(F.greatest(F.col("open_cents"), F.lit(0))).alias("open_cents"),
        cents_sum(F.col("captured_cents")).alias("captured_cents"))
    pays = current_payments.groupBy("customer_id").agg(
        F.count_if(F.col("payment_status") == "failed").alias("failed_payments"))
    end = F.coalesce(F.col("closed_at"), as_of)
    support = current_cases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status") != "resolved").alias("open_tickets"),
        F.count_if(F.col("sla_due_at").isNotNull() & (end > F.col("sla_due_at"))).alias("sla_breaches"))
    j = orders.join(cash, "customer_id", "full").join(pays, "customer_id", "full") \
              .join(support, "customer_id", "full").filter(F.col("customer_id").isNotNull())
    j = j.join(customers.select("customer_id", "hospital_name", "segment", "deleted"), "customer_id", "left")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    def money(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double") / 100.0

    band = (F.when((n("sla_breaches") > 0) | (n("failed_payments") > 0), "at_risk")
            .when((F.coalesce(F.col("open_cents"), F.lit(0)) > 0) | (n("open_tickets") > 0), "watch").otherwise("healthy"))
    return j.select(
        "customer_id", "hospital_name", "segment", F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted"),
        n("orders").alias("orders"), money("ordered_cents").alias("ordered_amount"), "last_order_day",
        money("captured_cents").alias("captured_amount"), money("open_cents").alias("open_amount"),
        n("failed_payments").alias("failed_payments"), n("tickets").alias("tickets"),
        n("open_tickets").alias("open_tickets"), n("sla_breaches").alias("sla_breaches"),
        band.alias("health"))


def date_dimension(star: dict[str, DataFrame]) -> DataFrame:
    """Every calendar date from the first to the last business day of the fact tables."""
    days = None
    for table, col in ((spec.FACT_ORDER_LINE, F.col("order_day")), (spec.FACT_PAYMENT, F.col("payment_day")),
                       (spec.FACT_REFUND, F.col("refund_day")), (spec.FACT_SUPPORT, F.col("opened_day")),
                       (spec.FACT_INVENTORY, F.to_date(F.col("movement_ts")))):
        part = star[table].agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
        days = part if days is None else days.unionByName(part)
    span = days.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).filter(F.col("lo").isNotNull())
    dates = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return dates.select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"), F.weekofyear("date").alias("iso_week"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("iso_day_of_week"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"))


def supplier_dimension(events: DataFrame, topic: str = spec.CDC_TOPIC_PREFIX + "oracle.ERP_APP.SUPPLIERS") -> DataFrame:
    """Current supplier name and country; field names matched case-insensitively."""
    ev = events.filter((F.col("status") == "ok") & (F.col("topic") == topic))
    ev = ev.select("seq", "op", F.map_entries(J.as_type(F.col("image"), "map<string,variant>")).alias("entries"))

    def field(name: str) -> Column:
        # An image may spell a field in several ways; the lower-case spelling sorts last and wins.
        spelled = F.transform(F.filter("entries", lambda e: F.lower(e["key"]) == name),
                              lambda e: F.struct(e["key"], J.text(e["value"]).alias("value")))
        return F.array_max(spelled)["value"]

    rows = ev.select("seq", field("supplier_id").alias("supplier_id"), field("supplier_name").alias("supplier_name"),
                     field("country").alias("country"), (F.col("op") == "d").alias("deleted")) \
             .filter(F.col("supplier_id").isNotNull())
    return latest_by_key(rows, ["supplier_id"], "seq").select("supplier_id", "supplier_name", "country", "deleted")


def current_images(events: DataFrame, topic: str, key_fields: list[str]) -> DataFrame:
    """The latest message per key of a captured table, deletes dropped; ``image`` is a variant."""
    ev = events.filter((F.col("status") == "ok") & (F.col("topic") == topic))
    parts = [F.to_json(J.get(F.col("image"), k)) for k in key_fields]
    present = None
    for k in key_fields:
        p = J.get(F.col("image"), k).isNotNull()
        present = p if present is None else present & p
    rows = ev.filter(present).select(F.concat_ws("|", *parts).alias("key_value"), "seq", "op", "image",
                                     "source_position", "event_ts")
    return latest_by_key(rows, ["key_value"], "seq").filter(F.col("op") != "d")


def entity_current_state(events: DataFrame, topic: str, key_fields: list[str]) -> DataFrame:
    """Current state of any captured table, one row per key."""
    return current_images(events, topic, key_fields).select(
        "key_value", F.to_json("image").alias("image"), "op", "source_position", "event_ts")


def customer_history(changes: DataFrame) -> DataFrame:
    """Which name, segment, city and country a customer had from when to when.

    ``changes`` holds accepted customer rows with ``seq``. They count in the order of their event
    times, so a late one splits the period that it falls into; of several with one event time the
    last to arrive counts. Neighbours with equal values form one period, and a delete one of its own.
    """
    values = ["hospital_name", "segment", "city", "country", "deleted"]
    rows = latest_by_key(changes.select("customer_id", "event_ts", *values, "seq"), ["customer_id", "event_ts"], "seq")
    in_time = Window.partitionBy("customer_id").orderBy("event_ts")
    now = F.struct(*values)
    starts = rows.withColumn("before", F.lag(now).over(in_time)).where(~F.col("before").eqNullSafe(now))
    return starts.select("customer_id", F.col("event_ts").alias("valid_from"), F.lead("event_ts").over(in_time).alias("valid_to"), *values)


def customer_event_activity(events: DataFrame, topic: str = spec.CDC_TOPIC_PREFIX + "mongo.engagement.customer_events") -> DataFrame:
    """Engagement events per customer, week (from Monday, UTC) and type, each event counted once.

    An event without a readable time of its own takes that of its latest change.
    """
    rows = current_images(events, topic, ["event_id"]).select(
        J.get(F.col("image"), "event_ts").alias("sent"), "event_ts",
        *[J.text(J.get(F.col("image"), c)).alias(c) for c in ("customer_id", "event_type")])
    timed = add_time(rows, "sent", "own").withColumn("at", F.coalesce("own_instant", "event_ts"))
    return timed.groupBy("customer_id", F.date_trunc("week", "at").cast("date").alias("week_start"), "event_type").agg(
        F.count("*").alias("events"), F.max("at").alias("last_event_ts"))


def supplier_product_coverage(suppliers: DataFrame, products: DataFrame, movement_net: DataFrame) -> DataFrame:
    """Products and stock per supplier, with suppliers that have no product and products of unknown suppliers."""
    stocked = products.where(~F.col("deleted")).select("product_id", "supplier_id").join(
        movement_net.select("product_id", "net_units"), "product_id", "left")
    per = stocked.groupBy("supplier_id").agg(
        F.count("*").alias("products"), F.count_if(F.col("net_units") > 0).alias("products_in_stock"), F.sum("net_units").alias("net_units"))
    known = suppliers.where(~F.col("deleted")).select("supplier_id", "supplier_name", "country", F.lit(True).alias("known_supplier"))
    return known.join(per, "supplier_id", "full").select(
        "supplier_id", "supplier_name", "country", F.coalesce("known_supplier", F.lit(False)).alias("known_supplier"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("products", "products_in_stock", "net_units")])


def mask_personal_fields(customers: DataFrame, secret_key: str) -> DataFrame:
    """Customer dimension with keyed tokens for ids and names and cities removed."""
    return customers.select(hmac_sha256_hex(secret_key, F.col("customer_id")).alias("customer_token"),
                            "segment", "country", "event_ts", "deleted")


def source_freshness(events: DataFrame, as_of: Column, max_age: int = 86_400) -> DataFrame:
    newest = events.filter(F.col("status") == "ok").groupBy("topic").agg(F.max("event_ts").alias("newest_event_ts"))
    age = F.greatest(F.lit(0), F.floor((F.unix_micros(as_of) - F.unix_micros("newest_event_ts")) / 1_000_000)) \
        .cast("bigint")
    return newest.select("topic", "newest_event_ts", age.alias("age_seconds"), (age > max_age).alias("stale"))


def source_log_target_reconciliation(messages: DataFrame, outcomes: DataFrame,
                                     star: dict[str, DataFrame]) -> DataFrame:
    """Per topic: distinct log messages, outcomes by result, and rows present in the serving tables."""
    log = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("log_messages"))
    res = outcomes.groupBy("topic").agg(
        F.count_if(F.col("result") == "written").alias("written"),
        F.count_if(F.col("result") == "skipped").alias("skipped"),
        F.count_if(F.col("result") == "dead_lettered").alias("dead_lettered"))
    rows = None
    for df in star.values():
        part = df.groupBy(F.col("source_topic").alias("topic")).agg(F.count(F.lit(1)).alias("n"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.groupBy("topic").agg(F.sum("n").alias("target_rows"))
    j = res.join(log, "topic", "left").join(rows, "topic", "left")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select("topic", n("log_messages").alias("log_messages"), n("written").alias("written"),
                    n("skipped").alias("skipped"), n("dead_lettered").alias("dead_lettered"),
                    n("target_rows").alias("target_rows"),
                    (((n("written") + n("skipped") + n("dead_lettered")) == n("log_messages"))
                     & (n("target_rows") <= n("written"))).alias("balanced"))
