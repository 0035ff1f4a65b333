"""Projection of decoded change events onto the serving tables.

Each source table has one declarative mapping. A mapped event either yields a
typed star row or a *mapping error* -- a hard field whose key is absent, a
whole-number field that is null, unreadable or out of range, an unreadable
time, or a row image that isn't an object. Other fields default to null and are
left to validation.

The engine reads each field of the image once into a column and builds every
derived value from those columns in staged projections, so plans stay small and
all work stays in whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger import spec
from starledger.functions import json as J
from starledger.functions import times as T
from starledger.functions.hashing import fact_id


@dataclass(frozen=True)
class TimeField:
    """A time read from the first truthy of ``sources`` (one source: that field)."""

    name: str
    sources: tuple[str, ...]


@dataclass(frozen=True)
class Mapping:
    hard: tuple[str, ...]
    numbers: tuple[tuple[str, str], ...] = ()
    times: tuple[TimeField, ...] = ()
    texts: tuple[str, ...] = ()
    id_field: str | None = None
    id_prefix: str | None = None


def _fcol(name: str) -> str:
    return f"_f_{name}"


MAPPINGS: dict[str, Mapping] = {
    spec.DIM_CUSTOMER: Mapping(
        hard=("customer_id",),
        texts=("customer_id", "hospital_name", "segment", "city", "country"),
    ),
    spec.DIM_PRODUCT: Mapping(
        hard=("product_id",),
        texts=("product_id", "sku", "product_name", "product_category", "supplier_id"),
    ),
    spec.FACT_ORDER_LINE: Mapping(
        hard=("quantity", "unit_price_cents", "order_item_id", "order_id", "product_id"),
        numbers=(("quantity", "int"), ("unit_price_cents", "bigint")),
        times=(TimeField("ordered", ("ordered_at",)),),
        texts=("order_id", "order_item_id", "customer_id", "product_id", "channel", "order_status"),
        id_field="order_item_id", id_prefix="order_line",
    ),
    spec.FACT_PAYMENT: Mapping(
        hard=("payment_id", "invoice_id", "amount_cents"),
        numbers=(("amount_cents", "bigint"),),
        times=(TimeField("paid", ("paid_at", "updated_at")),),
        texts=("payment_id", "invoice_id", "order_id", "customer_id", "payment_status", "payment_method"),
        id_field="payment_id", id_prefix="payment",
    ),
    spec.FACT_REFUND: Mapping(
        hard=("refund_id", "payment_id", "amount_cents"),
        numbers=(("amount_cents", "bigint"),),
        times=(TimeField("refunded", ("refunded_at", "updated_at")),),
        texts=("refund_id", "payment_id", "refund_reason"),
        id_field="refund_id", id_prefix="refund",
    ),
    spec.FACT_INVENTORY: Mapping(
        hard=("movement_id", "product_id", "warehouse_id", "quantity"),
        numbers=(("quantity", "int"),),
        times=(TimeField("moved", ("movement_ts",)),),
        texts=("product_id", "movement_id", "warehouse_id", "movement_type"),
        id_field="movement_id", id_prefix="inventory",
    ),
    spec.FACT_SUPPORT: Mapping(
        hard=("ticket_id", "customer_id"),
        times=(TimeField("opened", ("opened_at",)), TimeField("due", ("sla_due_at",)),
               TimeField("closed", ("closed_at",))),
        texts=("customer_id", "ticket_id", "priority", "status"),
        id_field="ticket_id", id_prefix="support",
    ),
}


def _table_values(table: str) -> dict[str, Column]:
    """Expressions of the table's computed columns over the staged helper columns."""
    event_day = F.to_date(F.col("event_ts"))
    v: dict[str, Column] = {}
    if table == spec.FACT_ORDER_LINE:
        v["order_day"] = F.coalesce(F.col("ordered_day"), event_day)
        v["gross_amount_cents"] = F.try_multiply(F.col("_n_quantity").cast("bigint"),
                                                 F.col("_n_unit_price_cents"))
    elif table == spec.FACT_PAYMENT:
        v["payment_day"] = F.coalesce(F.col("paid_day"), event_day)
    elif table == spec.FACT_REFUND:
        v["refund_day"] = F.coalesce(F.col("refunded_day"), event_day)
    elif table == spec.FACT_INVENTORY:
        v["movement_ts"] = F.coalesce(F.col("moved_instant"), F.col("event_ts"))
    elif table == spec.FACT_SUPPORT:
        v["opened_day"] = F.coalesce(F.col("opened_day"), event_day)
        v["sla_due_at"] = F.col("due_instant")
        v["closed_at"] = F.col("closed_instant")
    if table in spec.DIMENSIONS:
        v["deleted"] = F.col("op") == "d"
    v["source_topic"] = F.col("topic")
    return v


def map_table(events: DataFrame, table: str, keep: list[str]) -> DataFrame:
    """Maps the ok events routed to ``table``.

    Returns ``keep`` columns, ``map_error`` (NULL when mapping succeeded) and the
    table's columns, typed as the table declares (NULL where mapping failed).
    """
    m = MAPPINGS[table]
    df = events.filter((F.col("status") == "ok") & (F.col("target_table") == table)).select(*keep, "image")

    fields = sorted(set(m.hard) | {n for n, _ in m.numbers} | set(m.texts)
                    | {s for t in m.times for s in t.sources})
    df = df.withColumn("_img", J.members(F.col("image"), dict.fromkeys(fields, "variant")))
    df = df.select("*", F.col("_img").isNotNull().alias("_img_obj"), *[F.col(f"_img.{f}").alias(_fcol(f)) for f in fields])

    # Time fields: pick the first truthy source, then parse it.
    for t in m.times:
        src = F.col(_fcol(t.sources[-1]))
        for s in reversed(t.sources[:-1]):
            src = F.when(J.is_truthy(F.col(_fcol(s))), F.col(_fcol(s))).otherwise(src)
        df = df.select("*", src.alias(f"_t_{t.name}"))
        df = T.add_time(df, f"_t_{t.name}", t.name)

    df = df.select("*", *[J.whole_number(F.col(_fcol(n)), typ).alias(f"_n_{n}") for n, typ in m.numbers],
                   *[J.text(F.col(_fcol(n))).alias(f"_s_{n}") for n in m.texts])

    values = _table_values(table)
    df = df.select("*", *[e.alias(f"_v_{k}") for k, e in values.items()])

    checks: list[tuple[Column, str]] = [(~F.col("_img_obj"), "row image is not a JSON object")]
    checks += [(F.col(_fcol(h)).isNull(), f"row image has no {h} field") for h in m.hard]
    checks += [(F.col(f"_n_{n}").isNull(), f"{n} is not a whole number in range") for n, _ in m.numbers]
    checks += [(F.col(f"{t.name}_state") == "bad",
                f"{' / '.join(t.sources)} is not an ISO-8601 time or $date value") for t in m.times]
    if table == spec.FACT_ORDER_LINE:
        checks.append((F.col("_v_gross_amount_cents").isNull(), "gross amount is out of range"))
    error = None
    for cond, msg in checks:
        c = F.coalesce(cond, F.lit(False))
        error = F.when(c, F.lit(msg)) if error is None else error.when(c, F.lit(msg))
    df = df.withColumn("map_error", error)

    out = [F.col(c) for c in keep] + [F.col("map_error")]
    ok = F.col("map_error").isNull()
    for name, typ in ((f.name, f.type) for f in spec.FIELDS[table]):
        if name in keep:
            continue
        if name == "fact_id":
            expr = fact_id(m.id_prefix, F.col(f"_s_{m.id_field}"), F.col("source_position"))
        elif f"_v_{name}" in df.columns:
            expr = F.col(f"_v_{name}")
        elif f"_n_{name}" in df.columns:
            expr = F.col(f"_n_{name}")
        else:
            expr = F.col(f"_s_{name}")
        if name not in ("source_topic", "deleted"):
            expr = F.when(ok, expr.cast(typ))
        out.append(expr.alias(name))
    return df.select(*out)
