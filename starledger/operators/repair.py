"""Repair, purge and backfill of serving and source-state tables.

Purges never edit a table in place: they write the remaining rows to a new
location, which readers then switch to. Backfills join a child's current state
to its parent's current state once, on the parent key, after both sides are
reduced to one row per id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger import spec
from starledger.functions import json as J
from starledger.operators.upsert import latest_by_key

MIN_PREFIX = 6


def dedupe_fact_versions(facts: DataFrame, business_id: str, order: str = "seq") -> DataFrame:
    """Current version per business id; ids whose latest version is a delete are dropped.

    ``facts`` carries an arrival-order column ``order``. Aggregated by id with a
    map-side partial step, then filtered.
    """
    latest = latest_by_key(facts, [business_id], order)
    return latest.filter(F.col("op").isNull() | (F.col("op") != "d"))


def check_prefixes(prefixes: Mapping[str, str]) -> dict[str, str]:
    """Validates a purge scope: literal id prefixes of at least six characters."""
    out = {t: p for t, p in prefixes.items() if p is not None}
    for table, prefix in out.items():
        if table not in spec.BUSINESS_IDS:
            raise ValueError(f"{table} is not a fact table")
        if len(prefix) < MIN_PREFIX:
            raise ValueError(f"prefix {prefix!r} for {table} is shorter than {MIN_PREFIX} characters")
    return out


def purge_match(table: str, prefixes: Mapping[str, str], positions: Sequence[str] = ()) -> Column:
    """Rows of ``table`` that a purge scope removes (NULL ids never match)."""
    cond = F.lit(False)
    prefix = prefixes.get(table)
    if prefix is not None:
        cond = cond | F.coalesce(F.col(spec.BUSINESS_IDS[table]).startswith(F.lit(prefix)), F.lit(False))
    if positions:
        cond = cond | F.coalesce(F.col("source_position").isin(list(positions)), F.lit(False))
    return cond


def purge_facts(facts: Mapping[str, DataFrame], prefixes: Mapping[str, str] | None = None,
                positions: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The fact tables without the purged rows (dimensions are not touched)."""
    prefixes = check_prefixes(prefixes or {})
    if not prefixes and not positions:
        raise ValueError("a purge needs at least one id prefix or log position")
    return {t: df.filter(~purge_match(t, prefixes, positions)) for t, df in facts.items()}


def fact_keys(facts: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, fact_id)`` of every row of the given fact tables."""
    out = None
    for t, df in facts.items():
        part = df.select(F.lit(t).alias("table_name"), "fact_id")
        out = part if out is None else out.unionByName(part)
    return out


def count_matches(facts: Mapping[str, DataFrame], prefixes: Mapping[str, str],
                  positions: Sequence[str]) -> DataFrame:
    """One row, ``matched``: fact rows in the purge scope over all fact tables."""
    counts = None
    for t, df in facts.items():
        n = df.agg(F.count_if(purge_match(t, prefixes, positions)).alias("n"))
        counts = n if counts is None else counts.unionByName(n)
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("matched"))


# --- Source current state and backfills ---------------------------------------------------

def current_images(events: DataFrame, source_tables: Sequence[str], id_field: str,
                   topics: Sequence[str] | None = None) -> DataFrame:
    """Current row image per id from decoded events of some source tables.

    The id is read from the event's image (``before`` for deletes); the latest
    arrival per id wins and ids whose latest message is a delete are left out.
    Returns ``id``, ``image`` (variant), ``op``, ``seq``, ``source_position``, ``event_ts``.
    """
    ev = events.filter((F.col("status") == "ok") & F.col("source_table").isin(list(source_tables)))
    if topics is not None:
        ev = ev.filter(F.col("topic").isin(list(topics)))
    ev = ev.select(J.text(J.get(F.col("image"), id_field)).alias("id"), "image", "op", "seq",
                   "source_position", "event_ts").filter(F.col("id").isNotNull())
    current = latest_by_key(ev, ["id"], "seq")
    return current.filter(F.col("op") != "d")


def backfill_order_context(events: DataFrame) -> DataFrame:
    """Fills an order item's missing order context from its order, all four fields together."""
    context = ("customer_id", "channel", "order_status", "ordered_at")
    items = current_images(events, ["order_items"], "order_item_id")
    items = items.select(F.col("id").alias("order_item_id"),
                         *[J.text(J.get(F.col("image"), c)).alias(c) for c in
                           ("order_id", "customer_id", "product_id", "channel", "order_status", "ordered_at")])
    orders = current_images(events, ["orders"], "order_id").select(
        F.col("id").alias("o_order_id"), *[J.text(J.get(F.col("image"), c)).alias(f"o_{c}") for c in context])
    j = items.join(orders, items["order_id"] == orders["o_order_id"], "left")
    any_null = None
    for c in context:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    fill = any_null & F.col("o_order_id").isNotNull()
    return j.select(
        "order_item_id", "order_id",
        *[F.when(fill, F.col(f"o_{c}")).otherwise(F.col(c)).alias(c) if c in context else F.col(c)
          for c in ("customer_id", "product_id", "channel", "order_status", "ordered_at")],
        fill.alias("backfilled"),
    )


def backfill_payment_context(events: DataFrame) -> DataFrame:
    """Fills a payment's missing order or customer id from its invoice; present values stay."""
    pays = current_images(events, ["payments"], "payment_id").select(
        F.col("id").alias("payment_id"),
        *[J.text(J.get(F.col("image"), c)).alias(c) for c in ("invoice_id", "order_id", "customer_id")])
    inv = current_images(events, ["invoices"], "invoice_id").select(
        F.col("id").alias("i_invoice_id"),
        *[J.text(J.get(F.col("image"), c)).alias(f"i_{c}") for c in ("order_id", "customer_id")])
    j = pays.join(inv, pays["invoice_id"] == inv["i_invoice_id"], "left")
    order_id = F.coalesce(F.col("order_id"), F.col("i_order_id"))
    customer_id = F.coalesce(F.col("customer_id"), F.col("i_customer_id"))
    changed = ((F.col("order_id").isNull() & F.col("i_order_id").isNotNull())
               | (F.col("customer_id").isNull() & F.col("i_customer_id").isNotNull()))
    return j.select("payment_id", "invoice_id", order_id.alias("order_id"), customer_id.alias("customer_id"),
                    F.coalesce(changed, F.lit(False)).alias("backfilled"))
