"""The published copy of the change log against a plain Python version. All rows are made up."""

from __future__ import annotations

import hashlib
import hmac
import json

import pytest

from starledger.plans.publish import publish_changes
from starledger.sources.change_log import distinct_messages
from tests.cdc_builder import LogBuilder, envelope, payment

SECRET = "made-up-secret"
PERSON = {"customer_id": "cu-7", "Hospital_Name": "Käthe \"Nord\"", "CITY": None, "segment": "clinic", "nested": {"city": "Ulm"}}


def token(value) -> str:
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    return hmac.new(SECRET.encode(), text.encode(), hashlib.sha256).hexdigest()


def masked(row: dict) -> dict:
    return {k: token(v) if k.lower() in ("customer_id", "hospital_name", "city") and v is not None else v for k, v in row.items()}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    log, want = LogBuilder(), {}

    def add(value, expected, key='{"id": 1}', expected_key=None):
        at = log.add("customers", value, key)
        want[at] = (expected, expected_key or (key and json.loads(key)))

    for wrapped in (True, False):
        add(envelope("customers", PERSON, before=PERSON, wrapped=wrapped),
            envelope("customers", masked(PERSON), before=masked(PERSON), wrapped=wrapped))
        add(envelope("customers", json.dumps(PERSON), wrapped=wrapped), envelope("customers", masked(PERSON), wrapped=wrapped))
    add(envelope("payments", {"customer_id": 41, "amount_cents": 12345678901234567890, "rate": 0.125}),
        envelope("payments", {"customer_id": token(41), "amount_cents": 12345678901234567890, "rate": 0.125}))
    add({"payload": None, "city": "Bonn"}, {"payload": None, "city": "Bonn"}, '{"customer_id": "cu-7"}', {"customer_id": token("cu-7")})
    add(None, None, '{"payload": {"customer_id": "cu-7", "n": 2}}', {"payload": {"customer_id": token("cu-7"), "n": 2}})
    add([1, "cu-7"], [1, "cu-7"], None)
    add(envelope("customers", [PERSON], before=7), envelope("customers", [PERSON], before=7), '"plain"')
    unreadable = [log.add("customers", v, k) for v, k in [
        ('{"payload": {', "{}"), (b"\xff\xfe", "{}"), ("", "{}"), ({"a": 1}, "cu-7"), ('{"a": 1} cu-7', "{}"),
        (envelope("customers", "cu-7 in Ulm"), "{}"), (envelope("customers", "{} cu-7"), "{}"), (envelope("customers", PERSON, before="{", wrapped=False), "{}")]]
    log.rows.append(log.rows[0])
    folder = str(tmp_path_factory.mktemp("published") / "copy")
    rows = publish_changes(distinct_messages(log.frame(spark)), folder, SECRET).collect()
    assert len(rows) == len(want) + len(unreadable)
    return {(r.topic, r.partition, r.offset): r for r in rows}, want, unreadable


def readable(value):
    """A message with images sent as text read as objects."""
    value = value and json.loads(value)
    holder = value.get("payload") or value if isinstance(value, dict) else {}
    for side in ("before", "after"):
        if isinstance(holder.get(side), str):
            holder[side] = json.loads(holder[side])
    return value


def test_only_personal_fields_become_tokens(published):
    rows, want, _ = published
    for at, (value, key) in want.items():
        assert (readable(rows[at].value), rows[at].key and json.loads(rows[at].key), rows[at].withheld) == (value, key, False), at


def test_images_sent_as_text_stay_text(published):
    rows, _, _ = published
    assert [type(json.loads(r.value)["payload"]["after"]) for at, r in sorted(rows.items())[:2]] == [dict, str]


def test_unreadable_messages_are_withheld(published):
    rows, _, unreadable = published
    assert {(rows[at].key, rows[at].value, rows[at].withheld) for at in unreadable} == {(None, None, True)}


def test_tokens_join_with_ids_masked_elsewhere(published, spark):
    from starledger.plans.insights import mask_personal_fields

    rows, _, _ = published
    customer = spark.createDataFrame([("cu-7", "clinic", "DE", None, False)],
                                     "customer_id string, segment string, country string, event_ts timestamp, deleted boolean")
    assert json.loads(min(rows.items())[1].value)["payload"]["after"]["customer_id"] == mask_personal_fields(
        customer, SECRET).first().customer_token
