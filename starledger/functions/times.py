"""Timestamp and business-day parsing for change-event fields.

Source systems send times as extended ISO-8601 text (``2026-05-07T23:30:00-05:00``,
``...Z``, with or without fractions, or with no offset at all), or, from the
document store, as ``{"$date": <epoch millis>}`` / ``{"$date": "<ISO text>"}``.

Two readings are needed:

* the *instant* (a UTC timestamp), for ordering and ages;
* the *business day*, which is the calendar date written in the text, i.e. the
  date in the value's own offset -- a late-evening order in New York stays on its
  own day. Epoch millis carry no offset and are dated in UTC.

Anything else -- compact forms (``20260507T103000``), bare epoch numbers, words,
empty text -- is unreadable, and the caller decides whether that is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import json as J

# Extended ISO-8601: a date, optionally a time (minutes, seconds and a fraction
# being optional), and an offset that is only allowed after a time.
EXTENDED_ISO = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


# The years 1 to 9999 in epoch milliseconds, the range of dates every reader can hold.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def epoch_instant(ms: Column) -> Column:
    """UTC instant of epoch milliseconds; NULL outside the years 1 to 9999."""
    return F.when(ms.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(ms))


def iso_instant(t: Column) -> Column:
    """UTC instant of extended ISO text; NULL when the text isn't one or isn't a real time."""
    return F.when(t.rlike(EXTENDED_ISO), F.try_to_timestamp(t))


def iso_day(t: Column) -> Column:
    """The calendar date as written in extended ISO text (its own offset)."""
    return F.when(
        t.rlike(EXTENDED_ISO) & F.try_to_timestamp(t).isNotNull(),
        F.try_to_date(F.substring(t, 1, 10)),
    )


def add_time(df: DataFrame, src: str, prefix: str) -> DataFrame:
    """Adds ``{prefix}_state``, ``{prefix}_instant`` and ``{prefix}_day`` for variant column ``src``.

    state is ``null`` for an absent or null value (and for ``{"$date": null}``),
    ``ok`` for a readable value and ``bad`` otherwise. Built as staged projections
    over columns so the plan stays small however many time fields a table has.
    """
    v = F.col(src)
    k, d, t, dk, ds, ms, iso = (f"_{prefix}_{x}" for x in ("k", "d", "t", "dk", "ds", "ms", "iso"))
    df = df.select("*", J.kind(v).alias(k), J.text(v).alias(t))
    df = df.withColumn(d, F.when(F.col(k) == "OBJECT", J.get(v, "$date")))
    df = df.select("*", J.kind(F.col(d)).alias(dk), J.text(F.col(d)).alias(ds),
                   J.as_type(F.col(d), "bigint").alias(ms))
    is_obj_date = (F.col(k) == "OBJECT") & F.col(d).isNotNull()
    iso_text = F.when(F.col(k) == "STRING", F.col(t)).when(is_obj_date & (F.col(dk) == "STRING"), F.col(ds))
    df = df.select("*", iso_text.alias(iso))
    iso_ts = iso_instant(F.col(iso))
    numeric = is_obj_date & F.col(dk).isin("NUMBER", "BOOLEAN") & F.col(ms).between(FIRST_MILLIS, LAST_MILLIS)
    state = (
        F.when(F.col(k).isNull() | (F.col(k) == "NULL"), F.lit("null"))
        .when(is_obj_date & (F.col(dk) == "NULL"), F.lit("null"))
        .when(F.col(iso).isNotNull() & iso_ts.isNotNull(), F.lit("ok"))
        .when(numeric, F.lit("ok"))
        .otherwise(F.lit("bad"))
    )
    df = df.select("*", state.alias(f"{prefix}_state"))
    ok = F.col(f"{prefix}_state") == "ok"
    millis_ts = epoch_instant(F.col(ms))
    instant = F.when(ok, F.when(F.col(iso).isNotNull(), iso_ts).otherwise(millis_ts))
    day = F.when(ok, F.when(F.col(iso).isNotNull(), F.try_to_date(F.substring(F.col(iso), 1, 10)))
                 .otherwise(F.to_date(millis_ts)))
    df = df.select("*", instant.alias(f"{prefix}_instant"), day.alias(f"{prefix}_day"))
    return df.drop(k, d, t, dk, ds, ms, iso)
