"""The default star-schema specification: target tables, keys, rules and settings.

Everything operators need to know about the seven serving tables lives here, as
plain data, so that a deployment with other tables or rules passes its own spec.
"""

from __future__ import annotations

from dataclasses import dataclass

# Topics of the production change stream; heartbeats and legacy topics lie outside it.
CDC_TOPIC_PREFIX = "cdc.prod.acmemed."

# Enum domains of the serving tables (exact, case-sensitive values).
ORDER_STATUSES = ("confirmed", "allocated", "shipped", "backordered")
ORDER_CHANNELS = ("portal", "edi", "sales_rep")
PAYMENT_STATUSES = ("captured", "failed", "pending")
PAYMENT_METHODS = ("card", "wire", "insurance")
REFUND_REASONS = ("duplicate_charge", "returned_goods", "contract_adjustment")
MOVEMENT_TYPES = ("receipt", "shipment", "adjustment_in", "adjustment_out")
SUPPORT_PRIORITIES = ("low", "medium", "high", "critical")
SUPPORT_STATUSES = ("open", "waiting_customer", "resolved")

# Inventory movement direction.
INBOUND_MOVEMENTS = ("receipt", "adjustment_in")
OUTBOUND_MOVEMENTS = ("shipment", "adjustment_out")

LINEAGE = ("source_topic", "source_position", "event_ts")

DIM_CUSTOMER = "dim_customer_by_id"
DIM_PRODUCT = "dim_product_by_id"
FACT_ORDER_LINE = "fact_order_line_by_day"
FACT_PAYMENT = "fact_payment_by_day"
FACT_REFUND = "fact_refund_by_day"
FACT_INVENTORY = "fact_inventory_movement_by_product"
FACT_SUPPORT = "fact_support_case_by_customer"

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)
FACTS = (FACT_ORDER_LINE, FACT_PAYMENT, FACT_REFUND, FACT_INVENTORY, FACT_SUPPORT)
STAR_TABLES = DIMENSIONS + FACTS

# Source table name (lower-cased) -> serving table it feeds.
ROUTES = {
    "customers": DIM_CUSTOMER,
    "products": DIM_PRODUCT,
    "order_items": FACT_ORDER_LINE,
    "payments": FACT_PAYMENT,
    "refunds": FACT_REFUND,
    "stock_movements": FACT_INVENTORY,
    "support_tickets": FACT_SUPPORT,
}


@dataclass(frozen=True)
class Field:
    """One column of a serving table and what its values must satisfy.

    ``filled`` says when a value is needed: ``key`` and ``always`` in every row,
    ``active`` unless the row is marked deleted, empty never. ``least`` is the
    smallest number allowed.
    """

    name: str
    type: str = "string"
    filled: str = ""
    least: int | None = None


def _texts(filled: str, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "string", filled) for name in names)


_ORIGIN = (*_texts("always", "source_topic", "source_position"), Field("event_ts", "timestamp", "always"))
_DELETED = (Field("deleted", "boolean"),)
_OP = (Field("op"),)

# Every serving table's columns, in output order.
FIELDS: dict[str, tuple[Field, ...]] = {
    DIM_CUSTOMER: (*_texts("key", "customer_id"), *_texts("active", "hospital_name", "segment", "city", "country"),
                   *_ORIGIN, *_DELETED),
    DIM_PRODUCT: (*_texts("key", "product_id"), *_texts("active", "sku", "product_name", "product_category", "supplier_id"),
                  *_ORIGIN, *_DELETED),
    FACT_ORDER_LINE: (Field("order_day", "date", "key"), *_texts("key", "fact_id"),
                      *_texts("always", "order_id", "order_item_id", "customer_id", "product_id", "channel"),
                      Field("quantity", "int", "always", least=1), Field("unit_price_cents", "bigint", "always", least=0),
                      Field("gross_amount_cents", "bigint", "always", least=0), *_texts("always", "order_status"),
                      *_ORIGIN, *_OP),
    FACT_PAYMENT: (Field("payment_day", "date", "key"), *_texts("key", "fact_id"),
                   *_texts("always", "payment_id", "invoice_id", "order_id", "customer_id", "payment_status", "payment_method"),
                   Field("amount_cents", "bigint", "always", least=0), *_ORIGIN, *_OP),
    FACT_REFUND: (Field("refund_day", "date", "key"), *_texts("key", "fact_id"),
                  *_texts("always", "refund_id", "payment_id", "refund_reason"),
                  Field("amount_cents", "bigint", "always", least=0), *_ORIGIN, *_OP),
    FACT_INVENTORY: (*_texts("key", "product_id"), Field("movement_ts", "timestamp", "key"), *_texts("key", "fact_id"),
                     *_texts("always", "movement_id", "warehouse_id", "movement_type"),
                     Field("quantity", "int", "always", least=1), *_ORIGIN, *_OP),
    FACT_SUPPORT: (*_texts("key", "customer_id"), Field("opened_day", "date", "key"), *_texts("key", "fact_id"),
                   *_texts("always", "ticket_id", "priority", "status"), Field("sla_due_at", "timestamp"),
                   Field("closed_at", "timestamp"), *_ORIGIN, *_OP),
}

# Columns that hold one of a few values, in the order they are checked.
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    FACT_ORDER_LINE: {"order_status": ORDER_STATUSES, "channel": ORDER_CHANNELS},
    FACT_PAYMENT: {"payment_status": PAYMENT_STATUSES, "payment_method": PAYMENT_METHODS},
    FACT_REFUND: {"refund_reason": REFUND_REASONS},
    FACT_INVENTORY: {"movement_type": MOVEMENT_TYPES},
    FACT_SUPPORT: {"priority": SUPPORT_PRIORITIES, "status": SUPPORT_STATUSES},
}

# Business id of each fact table (what a resnapshot repeats and a purge matches on).
BUSINESS_IDS = {
    FACT_ORDER_LINE: "order_item_id",
    FACT_PAYMENT: "payment_id",
    FACT_REFUND: "refund_id",
    FACT_INVENTORY: "movement_id",
    FACT_SUPPORT: "ticket_id",
}

def key_columns(table: str) -> list[str]:
    """The primary key of a serving table."""
    return [f.name for f in FIELDS[table] if f.filled == "key"]


def column_names(table: str) -> list[str]:
    return [f.name for f in FIELDS[table]]


def ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.type}" for f in FIELDS[table])


@dataclass(frozen=True)
class IngestOptions:
    """Settings of one ingest.

    A captured payment may exceed its order's known total by
    ``overpayment_margin_cents``. With ``strict_references`` a payment also needs
    an order and a customer seen before it.
    """

    topic_prefix: str = CDC_TOPIC_PREFIX
    include_payloads: bool = False
    payment_cap_cents: int = 10_000_000
    overpayment_margin_cents: int = 0
    strict_references: bool = False
