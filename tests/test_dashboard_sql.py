"""Dashboard and insight queries against the same questions asked in plain SQL (DuckDB)."""

from __future__ import annotations

import math

import duckdb
import pytest

from starledger import jobs, spec


@pytest.fixture(scope="module")
def star_db(spark, sf001):
    b = jobs.build(spark, sf001)
    con = duckdb.connect()
    for t in spec.STAR_TABLES:
        pdf = b.star(t, with_seq=True).toPandas()
        pdf["seq_ts"] = [s["ts"] for s in pdf["seq"]]
        pdf["seq_topic"] = [s["topic"] for s in pdf["seq"]]
        pdf["seq_partition"] = [s["partition"] for s in pdf["seq"]]
        pdf["seq_offset"] = [s["offset"] for s in pdf["seq"]]
        con.register(t + "_df", pdf.drop(columns=["seq"]))
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM {t}_df")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _check(spark_df, con, sql):
    got = _rows(tuple(r) for r in spark_df.collect())
    want = _rows(con.execute(sql).fetchall())
    assert got == want


QUERIES = {
    "revenue_by_day": """
        SELECT order_day, count(*), CAST(sum(quantity) AS BIGINT), sum(gross_amount_cents) / 100.0, max(event_ts)
        FROM fact_order_line_by_day GROUP BY order_day""",
    "payment_health_by_day": """
        WITH u AS (SELECT payment_day AS d, payment_status AS s, amount_cents AS a, event_ts FROM fact_payment_by_day
                   UNION ALL SELECT refund_day, 'refunded', -amount_cents, event_ts FROM fact_refund_by_day)
        SELECT d, s, count(*), sum(a) / 100.0, max(event_ts) FROM u GROUP BY d, s""",
    "support_risk_by_day": """
        SELECT opened_day, priority, status, count(*), max(event_ts) FROM fact_support_case_by_customer
        GROUP BY ALL""",
    "support_risk_by_customer": """
        SELECT customer_id, opened_day, priority, status, count(*) FROM fact_support_case_by_customer GROUP BY ALL""",
    "inventory_movement_by_product": """
        WITH m AS (SELECT product_id,
                     CAST(sum(CASE WHEN movement_type IN ('receipt', 'adjustment_in') THEN quantity ELSE 0 END) AS BIGINT) i,
                     CAST(sum(CASE WHEN movement_type IN ('shipment', 'adjustment_out') THEN quantity ELSE 0 END) AS BIGINT) o
                   FROM fact_inventory_movement_by_product GROUP BY product_id)
        SELECT m.product_id, d.sku, d.product_name, d.product_category, m.i, m.o, m.i - m.o
        FROM m LEFT JOIN dim_product_by_id d ON d.product_id = m.product_id""",
    "order_to_cash_cycle_time": """
        WITH l AS (SELECT order_id, min(order_day) d FROM fact_order_line_by_day GROUP BY order_id),
             c AS (SELECT order_id, min(payment_day) d FROM fact_payment_by_day
                   WHERE payment_status = 'captured' GROUP BY order_id)
        SELECT l.order_id, l.d, c.d, CAST(c.d - l.d AS INTEGER) FROM l LEFT JOIN c ON c.order_id = l.order_id""",
    "dedupe_fact_versions": """
        SELECT * EXCLUDE (seq_ts, seq_topic, seq_partition, seq_offset) FROM (
          SELECT *, row_number() OVER (PARTITION BY order_item_id
                                       ORDER BY seq_ts DESC, seq_topic DESC, seq_partition DESC, seq_offset DESC) rn
          FROM fact_order_line_by_day) WHERE rn = 1 AND op <> 'd'""",
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, star_db, name):
    sql = QUERIES[name]
    if name == "dedupe_fact_versions":
        sql = sql.replace("SELECT * EXCLUDE (seq_ts, seq_topic, seq_partition, seq_offset) FROM (",
                          "SELECT " + ", ".join(spec.column_names(spec.FACT_ORDER_LINE)) + " FROM (")
    _check(getattr(jobs, name)(spark, sf001), star_db, sql)


def test_dashboard_summary_matches_sql(spark, sf001, star_db):
    sql = """
      SELECT round(coalesce((SELECT sum(gross_amount_cents) FROM fact_order_line_by_day), 0) / 100.0, 2),
             (SELECT count(*) FROM fact_order_line_by_day),
             round((coalesce((SELECT sum(amount_cents) FROM fact_payment_by_day), 0)
                    - coalesce((SELECT sum(amount_cents) FROM fact_refund_by_day), 0)) / 100.0, 2),
             (SELECT count(*) FROM fact_payment_by_day) + (SELECT count(*) FROM fact_refund_by_day),
             (SELECT count(*) FROM fact_support_case_by_customer),
             round((SELECT sum(o.c - coalesce(p.cap, 0)) FROM
                      (SELECT order_id, customer_id, sum(gross_amount_cents) c FROM fact_order_line_by_day
                       GROUP BY ALL) o
                      LEFT JOIN (SELECT order_id, customer_id,
                                        sum(CASE WHEN payment_status = 'captured' THEN amount_cents ELSE 0 END) cap
                                 FROM fact_payment_by_day GROUP BY ALL) p ON o.order_id = p.order_id) / 100.0, 2)"""
    _check(jobs.dashboard_summary(spark, sf001), star_db, sql)


def test_top_open_orders_is_the_head_of_order_to_cash(spark, sf001):
    top = jobs.top_open_orders(spark, sf001).collect()
    everything = sorted(jobs.order_to_cash(spark, sf001).collect(),
                        key=lambda r: (-r.open_amount, -r.first_order_day.toordinal(), r.order_id, r.customer_id))
    assert len(top) == 20
    assert [tuple(r) for r in top] == [tuple(r) for r in everything[:20]]


def test_revenue_by_period_laws(spark, sf001):
    rows = {r.period: r for r in jobs.revenue_by_period(spark, sf001).collect()}
    assert set(rows) == {"day", "week", "month"}
    assert rows["day"].order_lines <= rows["week"].order_lines
    if rows["week"].period_start >= rows["month"].period_start:
        assert rows["week"].order_lines <= rows["month"].order_lines
    assert rows["week"].period_start.weekday() == 0 and rows["month"].period_start.day == 1


def test_date_dimension_covers_every_day(spark, sf001):
    rows = jobs.date_dimension(spark, sf001).orderBy("date").collect()
    days = [r.date for r in rows]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    for r in rows:
        assert r.iso_day_of_week == r.date.isoweekday()
        assert r.iso_week == r.date.isocalendar()[1]
        assert r.is_weekend == (r.date.isoweekday() >= 6)
