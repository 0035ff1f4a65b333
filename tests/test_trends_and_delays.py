"""Stock, sales, delivery delays and lost changes on made-up rows with hand-worked answers."""

from __future__ import annotations

import datetime as dt
import json
from itertools import combinations

import pytest

from starledger.operators.audit import lost_change_audit
from starledger.plans import monitoring, trends
from starledger.sources.change_log import distinct_messages
from tests.cdc_builder import LogBuilder, envelope

HUGE = 9_000_000_000_000_000_000


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_closing_stock_and_days_without_stock(spark):
    at = [dt.datetime(2026, 3, d, 23, 30) for d in range(1, 9)]
    moves = [("p", "w", at[0], "receipt", 5), ("p", "w", at[0], "shipment", 2), ("p", "w", at[2], "shipment", 3), ("p", "w", at[3], "adjustment_out", 1),
             ("p", "w", at[5], "adjustment_in", 4), ("p", "w", at[6], "shipment", 9), ("p", "W", at[1], "shipment", 2**31 - 1), ("p", "W", at[1], "shipment", 2**31 - 1)]
    got = trends.stock_ledger(spark.createDataFrame(moves, "product_id string, warehouse_id string, movement_ts timestamp, movement_type string, quantity int"))
    day = [t.date() for t in at]
    assert _rows(got) == sorted([
        ("p", "w", day[0], 5, 2, 3, None), ("p", "w", day[2], 0, 3, 0, day[2]), ("p", "w", day[3], 0, 1, -1, day[2]), ("p", "w", day[5], 4, 0, 3, None),
        ("p", "w", day[6], 0, 9, -6, day[6]), ("p", "W", day[1], 0, 2**32 - 2, 2 - 2**32, day[1])], key=repr)


def test_sales_cube_equals_grouping_by_hand(spark):
    day = dt.date(2026, 3, 9)
    lines = [("o1", "c1", "p1", "edi", day, 2, HUGE), ("o1", "c1", "p2", "edi", day, 1, HUGE), ("o1", "c1", "p1", "edi", day.replace(day=1), 5, 1),
             ("o2", None, "gone", None, day.replace(month=4), 1, 50), (None, "c2", "p1", "Edi", day, 3, 7)]
    customers = [("c1", "DE", None), ("c2", "DE", "clinic")]
    products = [("p1", "gloves"), ("p2", None)]
    got = trends.sales_cube(
        spark.createDataFrame(lines, "order_id string, customer_id string, product_id string, channel string, order_day date, quantity int, gross_amount_cents bigint"),
        spark.createDataFrame(customers, "customer_id string, country string, segment string"),
        spark.createDataFrame(products, "product_id string, product_category string"))
    where, what, want = {c: r for c, *r in customers}, dict(products), []
    for n in range(6):
        for kept in combinations(range(5), n):
            groups = {}
            for line in lines:
                full = (line[4].replace(day=1), *where.get(line[1], (None, None)), line[3], what.get(line[2]))
                groups.setdefault(tuple(full[i] if i in kept else None for i in range(5)), []).append(line)
            want += [(",".join(trends.CUBE[i] for i in kept), *key, len(g), len({x[0] for x in g} - {None}), len({x[1] for x in g} - {None}),
                      sum(x[5] for x in g), sum(x[6] for x in g) / 100) for key, g in groups.items()]
    assert _rows(got) == sorted(want, key=repr)


@pytest.mark.parametrize("piece", [2, 4096])
def test_a_message_is_read_at_the_first_commit_beyond_it(spark, monkeypatch, piece):
    monkeypatch.setattr(monitoring, "OFFSET_RANGE", piece)
    start = dt.datetime(2026, 3, 9, 12)
    sent = [("t", 0, i, start + dt.timedelta(seconds=i)) for i in range(7)] + [("t", 1, 0, start - dt.timedelta(days=1)), ("other", 0, 0, start)]

    def commit(offset, seconds, group="g", partition=0):
        return group, "t", partition, offset, start + dt.timedelta(seconds=seconds), "m"

    # The group reads offsets 0 to 3 at 10.5 s, falls back, and reads 4 at 20 s; 5 and 6 are never read.
    commits = [commit(4, 10.5), commit(4, 10.5), commit(1, 12), commit(3, 13), commit(5, 20), commit(5, 30), commit(10**15, -5, "early"), commit(0, 1, "late")]
    got = monitoring.delivery_delay(
        spark.createDataFrame(sent, "topic string, partition int, offset bigint, timestamp timestamp"),
        spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, member_id string"))
    day, before = start.date(), start.date() - dt.timedelta(days=1)
    assert _rows(got) == sorted([
        ("g", "t", day, 7, 2, 9500, 16000, 16000), ("g", "t", before, 1, 1, None, None, None), ("early", "t", day, 7, 0, 0, 0, 0),
        ("early", "t", before, 1, 1, None, None, None), ("late", "t", day, 7, 7, None, None, None), ("late", "t", before, 1, 1, None, None, None)], key=repr)


def test_lost_changes(spark):
    b = LogBuilder()

    def change(key, op, before, after):
        return b.add("orders", envelope("orders", after, before, op=op), key=key)[2]

    one, two = {"order_id": "1", "n": 1}, {"n": 2, "order_id": "1"}
    created = change("a", "c", None, one)
    change("a", "u", json.dumps({"n": 1, "order_id": "1"}, indent=2), two)
    lost = change("a", "u", one, one)
    again = change("a", "c", None, two)
    reread = change("a", "r", None, one)
    change("a", "u", None, two)
    gone = change("a", "d", None, None)
    changed = change("a", "u", one, two)
    change("b", "r", None, one)
    deleted = change("b", "d", one, None)
    back = change("b", "r", None, one)
    unseen = change("c", "d", one, None)
    change("c", "c", None, one)
    change(None, "u", one, two)
    b.add("orders", None, key="b")
    got = {r.offset: (r.op, r.finding, r.previous_offset) for r in lost_change_audit(distinct_messages(b.frame(spark))).collect()}
    assert created not in got and got == {
        lost: ("u", "missing_change", lost - 1), again: ("c", "missing_delete", lost), reread: ("r", "missing_change", again),
        changed: ("u", "missing_row", gone), back: ("r", "missing_row", deleted), unseen: ("d", "missing_row", None)}
