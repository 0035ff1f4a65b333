"""Upserts on plain Parquet: resolve the latest row per primary key.

Serving tables are append-only sets of batches. A dimension keeps the last
arrival per key (nulls in the winner overwrite, deletes stay as flagged rows);
a fact table keeps one row per full primary key, so a redelivered event
overwrites itself while a new log position adds a row. Both are the same
operation: ``groupBy(key).agg(max_by(row, order))`` -- a sort aggregate with a
map-side partial step, so even a hot key costs one row per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, taken whole.

    ``order`` may be one column or several (compared left to right).
    """
    return _one_by_key(df, key, order, F.max_by)


def earliest_by_key(df: DataFrame, key: Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per ``key``, taken whole."""
    return _one_by_key(df, key, order, F.min_by)


def _one_by_key(df: DataFrame, key: Sequence[str], order: str | Sequence[str], pick: Callable[..., Column]) -> DataFrame:
    order_cols = [order] if isinstance(order, str) else list(order)
    order_expr = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*[F.col(c) for c in order_cols])
    value_cols = [c for c in df.columns if c not in key]
    winner = pick(F.struct(*[F.col(c) for c in value_cols]), order_expr).alias("_w")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in value_cols]) \
             .select(*df.columns)


def upsert_dimension(current: DataFrame, changes: DataFrame, key: str | Sequence[str] = "customer_id",
                     order: str = "seq") -> DataFrame:
    """Merges dimension changes into the current dimension: last arrival wins per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return latest_by_key(current.unionByName(changes.select(*current.columns)), keys, order)


def upsert_facts(current: DataFrame, changes: DataFrame, key: Sequence[str] = ("order_day", "fact_id"),
                 order: str = "seq") -> DataFrame:
    """Merges fact rows: one row per full primary key, the latest arrival winning."""
    return latest_by_key(current.unionByName(changes.select(*current.columns)), list(key), order)
