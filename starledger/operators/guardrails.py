"""Cross-source guardrails over payments, computed in parallel.

A single consumer judges a payment against the order totals it has seen so far.
Payments never change that state, so there is no recursion, and the whole log
can be judged at once:

* Per order item (window by ``order_item_id``), ``lag`` finds the item's previous
  version. Each order-line event emits ``+amount`` to its order and, when the
  item had a previous version, ``-previous amount`` to the order it was in.
* Payments are unioned into that delta stream with no delta. A running ``sum``
  per ``order_id`` in arrival order then gives, for every line event, its
  order's total right after it, and for every payment the total known on
  arrival (NULL when no earlier line named the order).

Both windows partition by item or order ids, which stay small however large the
data grows; the hot customer spreads over many orders. Customer knowledge is a
``min(seq)`` per customer, joined to the payments (adaptive execution splits a
hot customer's partition, or broadcasts the lookup once it is measured small).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger import spec
from starledger.operators.validation import issue

COORDS = ["topic", "partition", "offset"]
# Sums of cents; many large amounts in one order must not overflow.
MONEY = "decimal(38,0)"


@dataclass
class GuardSeed:
    """Guardrail state carried from earlier batches, reduced to the keys a batch touches.

    ``items``: ``(order_item_id, order_id, gross_amount_cents)`` -- each item's last
    accepted version; ``orders``: ``(order_id, order_total_cents)``; ``customers``:
    ``(customer_id)`` already known.
    """

    items: DataFrame
    orders: DataFrame
    customers: DataFrame


def _line_deltas(lines: DataFrame, seed: GuardSeed | None = None) -> DataFrame:
    w_item = Window.partitionBy("order_item_id").orderBy(F.col("seq").asc_nulls_first())
    events = lines.select(*COORDS, "seq", "order_id", "order_item_id", "gross_amount_cents",
                          F.lit(False).alias("_seed"))
    if seed is not None:
        seeds = seed.items.select(
            *[F.lit(None).cast(t).alias(c) for c, t in (("topic", "string"), ("partition", "int"),
                                                        ("offset", "bigint"))],
            F.lit(None).cast(lines.schema["seq"].dataType).alias("seq"),
            "order_id", "order_item_id", "gross_amount_cents", F.lit(True).alias("_seed"))
        events = events.unionByName(seeds)
    versions = events.select(
        *COORDS, "seq", "order_id", "order_item_id", "gross_amount_cents", "_seed",
        F.lag("order_id").over(w_item).alias("prev_order_id"),
        F.lag("gross_amount_cents").over(w_item).alias("prev_amount"),
    ).filter(~F.col("_seed")).drop("_seed")
    set_rows = versions.select(
        *COORDS, "seq", "order_id", "order_item_id",
        F.col("gross_amount_cents").cast(MONEY).alias("delta"),
        F.lit("set").alias("kind"),
        F.when(F.col("prev_order_id") != F.col("order_id"), F.col("prev_order_id")).alias("left_order_id"),
    )
    leave_rows = versions.filter(F.col("prev_order_id").isNotNull()).select(
        *COORDS, "seq",
        F.col("prev_order_id").alias("order_id"), "order_item_id",
        (-F.col("prev_amount").cast(MONEY)).cast(MONEY).alias("delta"),
        F.lit("leave").alias("kind"),
        F.lit(None).cast("string").alias("left_order_id"),
    )
    return set_rows.unionByName(leave_rows)


def order_running_totals(lines: DataFrame, payments: DataFrame | None = None,
                         seed: GuardSeed | None = None) -> DataFrame:
    """Runs the per-order running sum over line deltas (and payments, when given).

    ``lines``: accepted order-line events with ``seq``, coordinates, ``order_id``,
    ``order_item_id`` and ``gross_amount_cents``. ``payments``: any columns plus
    ``seq`` and ``order_id``. Returns the delta rows with ``running_total`` and
    ``lines_before`` and, for payment rows (``kind = 'payment'``), the payment's
    own columns.
    """
    deltas = _line_deltas(lines, seed)
    if seed is not None:
        deltas = deltas.unionByName(seed.orders.select(
            F.lit(None).cast(deltas.schema["seq"].dataType).alias("seq"), "order_id",
            F.col("order_total_cents").cast(MONEY).alias("delta"), F.lit("base").alias("kind")),
            allowMissingColumns=True)
    if payments is not None:
        deltas = deltas.unionByName(
            payments.withColumn("delta", F.lit(None).cast(MONEY)).withColumn("kind", F.lit("payment")),
            allowMissingColumns=True,
        )
    w_order = Window.partitionBy("order_id").orderBy(F.col("seq").asc_nulls_first())
    is_line = (F.col("kind") != "payment").cast("int")
    return deltas.withColumn("running_total", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w_order)) \
                 .withColumn("lines_before", F.sum(is_line).over(w_order))


def running_order_totals(lines: DataFrame) -> DataFrame:
    """Order total after each accepted order-line event.

    One row per event (a total beyond 64 bits is NULL): ``order_total_cents`` is its order's total right after it;
    ``previous_order_id`` / ``previous_order_total_cents`` name the order the item
    left and that order's new total (NULL when the item did not move).
    """
    totals = order_running_totals(lines)
    return totals.groupBy(*COORDS).agg(
        F.max(F.when(F.col("kind") == "set", F.col("order_id"))).alias("order_id"),
        F.max("order_item_id").alias("order_item_id"),
        F.max(F.when(F.col("kind") == "set", F.col("running_total"))).alias("order_total_cents"),
        F.max(F.when(F.col("kind") == "set", F.col("left_order_id"))).alias("previous_order_id"),
        F.max(F.when(F.col("kind") == "leave", F.col("running_total"))).alias("_leave_total"),
    ).select(
        *COORDS, "order_id", "order_item_id",
        F.col("order_total_cents").try_cast("bigint").alias("order_total_cents"),
        "previous_order_id",
        F.when(F.col("previous_order_id").isNotNull(), F.col("_leave_total")).try_cast("bigint")
        .alias("previous_order_total_cents"),
    )


def known_customers(customers: DataFrame, lines: DataFrame, seed: GuardSeed | None = None) -> DataFrame:
    """``(customer_id, first_seq)``: when each customer first became known.

    Known from an accepted, non-deleted customer row or from any accepted order
    line, and never forgotten. Aggregated map-side, so a hot customer costs one row.
    """
    ids = customers.filter(~F.col("deleted")).select("customer_id", "seq").unionByName(
        lines.filter(F.col("customer_id").isNotNull()).select("customer_id", "seq"))
    ids = ids.withColumn("seeded", F.lit(False))
    if seed is not None:
        ids = ids.unionByName(seed.customers.select(
            "customer_id", F.lit(None).cast(ids.schema["seq"].dataType).alias("seq"), F.lit(True).alias("seeded")))
    return ids.groupBy("customer_id").agg(F.min("seq").alias("first_seq"), F.max("seeded").alias("seeded"))


def judge_payments(payments: DataFrame, lines: DataFrame, customers: DataFrame | None,
                   options: spec.IngestOptions, with_customers: bool | None = None,
                   seed: GuardSeed | None = None) -> DataFrame:
    """Adds guard verdicts to payments (rows that passed validation).

    Added columns: ``known_order_total_cents``, ``order_known``, ``exceeds``,
    ``customer_known`` (when computed) and ``guard_issues``.
    """
    with_customers = options.strict_references if with_customers is None else with_customers
    judged = order_running_totals(lines, payments, seed).filter(F.col("kind") == "payment")
    prior_total = F.col("running_total").cast(MONEY)
    known = F.col("lines_before") > 0
    judged = judged.withColumn("order_known", known) \
                   .withColumn("known_order_total_cents", F.when(known, prior_total)) \
                   .withColumn("exceeds", F.coalesce(
                       (F.col("payment_status") == "captured") & known &
                       (F.col("amount_cents") > F.col("known_order_total_cents") + F.lit(options.overpayment_margin_cents)),
                       F.lit(False)))
    judged = judged.drop("delta", "kind", "running_total", "lines_before", "order_item_id", "left_order_id")
    for c in ("gross_amount_cents", "order_total_cents"):
        if c in judged.columns:
            judged = judged.drop(c)
    if with_customers:
        first = known_customers(customers, lines, seed)
        known_c = F.coalesce(F.col("seeded"), F.lit(False)) | F.coalesce(F.col("first_seq") < F.col("seq"), F.lit(False))
        judged = judged.join(first, on="customer_id", how="left") \
                       .withColumn("customer_known", known_c).drop("first_seq", "seeded")
    table = spec.FACT_PAYMENT
    checks: list[tuple[Column, Column]] = []
    if options.strict_references:
        checks.append((~F.col("order_known"),
                       issue("unknown_order_reference", table, "order_id", "no earlier order line names this order")))
        checks.append((~F.col("customer_known"),
                       issue("unknown_customer_reference", table, "customer_id", "no earlier event names this customer")))
    checks.append((F.col("exceeds"),
                   issue("payment_amount_exceeds_order_total", table, "amount_cents",
                         "more than the order was known to cost on arrival")))
    return judged.withColumn("guard_issues",
                             F.array_compact(F.array(*[F.when(c, i) for c, i in checks])))
