"""Builds small change logs for tests from plain Python envelopes.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.change_log import CHANGE_LOG_SCHEMA

TOPICS = {
    "customers": "cdc.prod.acmemed.postgres.public.customers",
    "products": "cdc.prod.acmemed.postgres.public.products",
    "order_items": "cdc.prod.acmemed.postgres.public.order_items",
    "payments": "cdc.prod.acmemed.mysql.billing.payments",
    "refunds": "cdc.prod.acmemed.mysql.billing.refunds",
    "stock_movements": "cdc.prod.acmemed.postgres.public.stock_movements",
    "support_tickets": "cdc.prod.acmemed.mongo.engagement.support_tickets",
    "orders": "cdc.prod.acmemed.postgres.public.orders",
    "invoices": "cdc.prod.acmemed.mysql.billing.invoices",
}
TS_MS = 1710000000000  # 2024-03-09 16:00:00 UTC


def envelope(table: str, after=None, before=None, op: str = "c", ts_ms=TS_MS, wrapped: bool = True,
             **source) -> dict:
    src = {"db": "db", "table": table}
    if table == "support_tickets":
        src = {"db": "engagement", "collection": table}
    src.update(source)
    env = {"before": before, "after": after, "source": src, "op": op, "ts_ms": ts_ms}
    return {"schema": None, "payload": env} if wrapped else env


class LogBuilder:
    """Appends messages with increasing offsets and broker times."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self._offsets: dict[str, int] = {}
        self._t = dt.datetime(2024, 3, 9, 16, 0, 0)

    def add(self, table_or_topic: str, value, key: str | None = "{}", partition: int = 0) -> tuple[str, int, int]:
        topic = TOPICS.get(table_or_topic, table_or_topic)
        offset = self._offsets.get(topic, 0)
        self._offsets[topic] = offset + 1
        self._t += dt.timedelta(seconds=1)
        if value is None:
            raw = None
        elif isinstance(value, (bytes, bytearray)):
            raw = bytes(value)
        elif isinstance(value, str):
            raw = value.encode("utf-8")
        else:
            raw = json.dumps(value).encode("utf-8")
        self.rows.append((topic, partition, offset, key.encode() if key else None, raw, self._t, 0))
        return topic, partition, offset

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, CHANGE_LOG_SCHEMA)


def order_item(item_id: str, order_id: str, quantity=3, price=2500, customer="cust-1", product="prod-1",
               **extra) -> dict:
    row = {"order_item_id": item_id, "order_id": order_id, "customer_id": customer, "product_id": product,
           "channel": "portal", "order_status": "confirmed", "ordered_at": "2024-03-09T10:00:00Z",
           "quantity": quantity, "unit_price_cents": price}
    row.update(extra)
    return row


def payment(payment_id: str, order_id: str, amount=1000, status="captured", customer="cust-1", **extra) -> dict:
    row = {"payment_id": payment_id, "invoice_id": "inv-" + payment_id, "order_id": order_id,
           "customer_id": customer, "payment_status": status, "payment_method": "card", "amount_cents": amount,
           "paid_at": "2024-03-09T12:00:00Z" if status == "captured" else None,
           "updated_at": "2024-03-09T12:00:00Z"}
    row.update(extra)
    return row
