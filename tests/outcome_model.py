"""What the ingest should decide about each message, worked out in two passes over a small log.

First every message is judged alone, against a table of field rules. Then each payment is
judged against the order lines that arrived before it: an order is worth the sum of the items
whose latest earlier version names it.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field


@dataclass
class Rule:
    """What a field of a row image must satisfy.

    It may have to be ``sent``, and ``filled`` always or while the row is active. A number fits
    into ``bits`` and is no smaller than ``least``. A ``time`` may be given ``instead`` by another field.
    """

    name: str
    sent: bool = False
    filled: str = ""
    time: bool = False
    instead: list[str] = field(default_factory=list)
    bits: int = 0
    least: int = 0
    choices: list[str] = field(default_factory=list)


RULES = {
    "customers": ("dim_customer_by_id", [
        Rule("customer_id", sent=True, filled="always"),
        Rule("hospital_name", filled="active"),
        Rule("segment", filled="active"),
        Rule("city", filled="active"),
        Rule("country", filled="active"),
    ]),
    "products": ("dim_product_by_id", [
        Rule("product_id", sent=True, filled="always"),
        Rule("sku", filled="active"),
        Rule("product_name", filled="active"),
        Rule("product_category", filled="active"),
        Rule("supplier_id", filled="active"),
    ]),
    "order_items": ("fact_order_line_by_day", [
        Rule("order_id", sent=True, filled="always"),
        Rule("order_item_id", sent=True, filled="always"),
        Rule("customer_id", filled="always"),
        Rule("product_id", sent=True, filled="always"),
        Rule("channel", filled="always", choices=["portal", "edi", "sales_rep"]),
        Rule("quantity", sent=True, bits=31, least=1),
        Rule("unit_price_cents", sent=True, bits=63, least=0),
        Rule("order_status", filled="always", choices=["confirmed", "allocated", "shipped", "backordered"]),
        Rule("ordered_at", time=True),
    ]),
    "payments": ("fact_payment_by_day", [
        Rule("payment_id", sent=True, filled="always"),
        Rule("invoice_id", sent=True, filled="always"),
        Rule("order_id", filled="always"),
        Rule("customer_id", filled="always"),
        Rule("payment_status", filled="always", choices=["captured", "failed", "pending"]),
        Rule("payment_method", filled="always", choices=["card", "wire", "insurance"]),
        Rule("amount_cents", sent=True, bits=63, least=0),
        Rule("paid_at", time=True, instead=["updated_at"]),
    ]),
    "refunds": ("fact_refund_by_day", [
        Rule("refund_id", sent=True, filled="always"),
        Rule("payment_id", sent=True, filled="always"),
        Rule("refund_reason", filled="always", choices=["duplicate_charge", "returned_goods", "contract_adjustment"]),
        Rule("amount_cents", sent=True, bits=63, least=0),
        Rule("refunded_at", time=True, instead=["updated_at"]),
    ]),
    "stock_movements": ("fact_inventory_movement_by_product", [
        Rule("product_id", sent=True, filled="always"),
        Rule("movement_id", sent=True, filled="always"),
        Rule("warehouse_id", sent=True, filled="always"),
        Rule("movement_type", filled="always", choices=["receipt", "shipment", "adjustment_in", "adjustment_out"]),
        Rule("quantity", sent=True, bits=31, least=1),
        Rule("movement_ts", time=True),
    ]),
    "support_tickets": ("fact_support_case_by_customer", [
        Rule("customer_id", sent=True, filled="always"),
        Rule("ticket_id", sent=True, filled="always"),
        Rule("priority", filled="always", choices=["low", "medium", "high", "critical"]),
        Rule("status", filled="always", choices=["open", "waiting_customer", "resolved"]),
        Rule("opened_at", time=True),
        Rule("sla_due_at", time=True),
        Rule("closed_at", time=True),
    ]),
}
CODES = ("required_field_missing", "non_positive_number", "negative_number", "unknown_enum_value",
         "payment_amount_exceeds_configured_max")
TIME = re.compile(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)?)?", re.ASCII)


class Unreadable(Exception):
    """A value that can't be read; its argument names the stage that finds it."""


@dataclass
class Verdict:
    result: str
    stage: str | None = None
    table: str | None = None
    codes: list[str] = field(default_factory=list)
    row: dict = field(default_factory=dict)


def strict_json(text: str | bytes):
    def refuse(word: str):
        raise ValueError(word)

    try:
        return json.loads(text.decode() if isinstance(text, bytes) else text, parse_constant=refuse)
    except ValueError:
        raise Unreadable("decode") from None


def shown(value) -> str | None:
    """A JSON value as a text column holds it."""
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), sort_keys=True)


def is_blank(value) -> bool:
    return value is None or value.strip().lower() in {"", "none", "null"}


def number(value, bits: int) -> int:
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+\s*", value) or isinstance(value, (int, float)):
        if -(2**bits) <= int(value) < 2**bits:
            return int(value)
    raise Unreadable("map")


def check_time(value) -> None:
    """Accepts nothing, extended ISO text, and a document store's date in the years 1 to 9999."""
    if isinstance(value, dict) and "$date" in value:
        value = value["$date"]
        if isinstance(value, (int, float)):
            return check_epoch(value, "map")
    if value is None:
        return None
    try:
        if TIME.fullmatch(value):
            dt.datetime.fromisoformat(value)
            return None
    except (TypeError, ValueError):
        pass
    raise Unreadable("map")


def check_epoch(millis, stage: str) -> None:
    try:
        dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(millis))
    except OverflowError:
        raise Unreadable(stage) from None


def row_change(value: bytes | None) -> tuple[str, str, object] | None:
    """Captured table, operation and row image; None if the message carries no row."""
    if value is None:
        return None
    envelope = strict_json(value)
    if isinstance(envelope, dict) and "payload" in envelope:
        envelope = envelope["payload"]
        if envelope is None:
            return None
    if not isinstance(envelope, dict):
        raise Unreadable("decode")
    source = envelope["source"] if isinstance(envelope.get("source"), dict) else {}
    name = source.get("table") or source.get("collection")
    if not name:
        raise Unreadable("decode")
    images = {side: strict_json(envelope[side]) if isinstance(envelope.get(side), str) else envelope.get(side)
              for side in ("before", "after")}
    op = shown(envelope.get("op") or "u")
    image = images["before" if op == "d" else "after"]
    if image is None:
        return None
    if str(name).lower() in RULES:
        check_epoch(envelope.get("ts_ms") or source.get("ts_ms") or 0, "decode")
    return str(name).lower(), op, image


def judge_alone(value: bytes | None) -> Verdict:
    table = None
    try:
        change = row_change(value)
        if change is None or change[0] not in RULES:
            return Verdict("skipped")
        name, op, image = change
        table, rules = RULES[name]
        if not isinstance(image, dict):
            raise Unreadable("map")
        row, found = {}, []
        deleted = op == "d" and table.startswith("dim_")
        for rule in rules:
            if rule.sent and rule.name not in image:
                raise Unreadable("map")
            given = image.get(rule.name) or next((image.get(o) for o in rule.instead), image.get(rule.name))
            if rule.time:
                check_time(given)
            elif rule.bits:
                row[rule.name] = number(given, rule.bits)
                if row[rule.name] < rule.least:
                    found.append(CODES[1] if rule.least == 1 else CODES[2])
            else:
                row[rule.name] = shown(given)
                if is_blank(row[rule.name]):
                    found += [CODES[0]] * (rule.filled == "always" or rule.filled == "active" and not deleted)
                elif rule.choices and row[rule.name] not in rule.choices:
                    found.append(CODES[3])
        if name == "order_items":
            row["worth"] = number(row["quantity"] * row["unit_price_cents"], 63)
            # The line's amount is checked as well as its price.
            found += [CODES[2]] * (row["worth"] < 0)
        if name == "payments" and row["amount_cents"] > 10_000_000:
            found.append(CODES[4])
    except Unreadable as fault:
        return Verdict("dead_lettered", fault.args[0], table)
    row["deleted"] = deleted
    if found:
        return Verdict("dead_lettered", "validate", table, sorted(found, key=CODES.index), row)
    return Verdict("written", None, table, [], row)


def outcomes(messages, strict: bool = False, prefix: str = "cdc.prod.acmemed.") -> dict[tuple, tuple]:
    """``{(topic, partition, offset): (result, stage, table, codes)}`` for messages given as dicts."""
    log = {(m["timestamp"], m["topic"], m["partition"], m["offset"]): m["value"]
           for m in messages if m["topic"].startswith(prefix)}
    judged = [(at[1:], judge_alone(log[at])) for at in sorted(log)]
    versions, items_of, customer_since = defaultdict(list), defaultdict(set), {}
    for n, (_, v) in enumerate(judged):
        if v.result == "written" and v.table in ("fact_order_line_by_day", "dim_customer_by_id") and not v.row["deleted"]:
            customer_since.setdefault(v.row["customer_id"], n)
        if v.result == "written" and v.table == "fact_order_line_by_day":
            versions[v.row["order_item_id"]].append((n, v.row["order_id"], v.row["worth"]))
            items_of[v.row["order_id"]].add(v.row["order_item_id"])
    for n, (_, v) in enumerate(judged):
        if v.result != "written" or v.table != "fact_payment_by_day":
            continue
        order, known, total = v.row["order_id"], False, 0
        for item in items_of[order]:
            earlier = versions[item][: bisect_left(versions[item], (n,))]
            known |= any(named == order for _, named, _ in earlier)
            total += earlier[-1][2] if earlier and earlier[-1][1] == order else 0
        codes = ["unknown_order_reference"] * (strict and not known)
        codes += ["unknown_customer_reference"] * (strict and customer_since.get(v.row["customer_id"], n) >= n)
        codes += ["payment_amount_exceeds_order_total"] * (
            known and v.row["payment_status"] == "captured" and v.row["amount_cents"] > total)
        if codes:
            v.result, v.stage, v.codes = "dead_lettered", "guard", codes
    return {at: (v.result, v.stage, v.table, v.codes) for at, v in judged}
