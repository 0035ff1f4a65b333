"""Decoding change messages into typed change events.

One narrow projection over the whole log: each message's value is parsed once
into a variant, the envelope is unwrapped, and the routing fields, log position,
event time and row image are read from it. Nothing leaves the JVM.

Outcome of decoding a message, checked in this order:

1. null value (a tombstone): ``skipped``;
2. value that isn't a UTF-8 JSON object: ``error``;
3. a ``payload`` key unwraps the envelope; ``payload: null`` is ``skipped``;
4. no non-empty ``source.table`` / ``source.collection``: ``error``;
5. ``before`` or ``after`` sent as text that isn't JSON: ``error`` (checked even
   for the image that isn't used);
6. the row image (``before`` for deletes, else ``after``) is null: ``skipped``;
7. an event time outside the years 1 to 9999: ``error`` if a serving table takes
   the row, else the event has no time;
8. otherwise ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger import spec
from starledger.functions import json as J
from starledger.functions.times import epoch_instant

# Parts of the log position, in the order they are rendered, with their source keys.
POSITION_PARTS = (("lsn", "lsn"), ("scn", "scn"), ("file", "file"), ("pos", "pos"),
                  ("rs", "rs_id"), ("ord", "ord"))


def document(v: Column) -> tuple[Column, Column]:
    """(document, unreadable) for a before/after value: objects stay, JSON text is parsed.

    Objects -- the common case -- are recognised by the cheap object probe; only
    other values have their type read.
    """
    obj = J.is_object(v)
    k = F.when(obj, F.lit("OBJECT")).otherwise(J.kind(v))
    parsed = F.try_parse_json(J.text(v))
    doc = F.when(obj, v).when(k == "STRING", parsed).when(k.isNotNull() & (k != "NULL"), v)
    bad = F.coalesce(~obj & (k == "STRING") & parsed.isNull(), F.lit(False))
    return doc, bad


def route(source_table: Column, routes: dict[str, str] | None = None) -> Column:
    """Serving table fed by a (lower-cased) source table; NULL for tables nobody maps."""
    routes = routes or spec.ROUTES
    lookup = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    return F.element_at(lookup, source_table)


def decode_events(messages: DataFrame, routes: dict[str, str] | None = None, both_images: bool = False) -> DataFrame:
    """Adds the decoded fields to each message.

    Added columns: ``status`` (ok, skipped, error), ``error`` (text for errors),
    ``source_table``, ``database``, ``op``, ``source_position``, ``event_ts``,
    ``image`` (variant), ``target_table``, ``capture_ms``, ``source_ms`` and
    ``numeric_times`` (both were sent as numbers).
    With ``both_images`` the variants ``before`` and ``after`` are added too.
    Decoded fields are kept for every status so that later stages can explain
    themselves; :func:`decode_changes` nulls them for non-ok rows.
    """
    text = F.col("value").cast("string")
    # Each sub-document is extracted once into a column before it is inspected:
    # expressions inside conditional branches escape common-subexpression
    # elimination, so reading a nested value inline would repeat the extraction.
    df = messages.withColumn("_root", F.when(F.is_valid_utf8(text), F.try_parse_json(text)))
    envelope = dict.fromkeys(("source", "op", "before", "after", "ts_ms"), "variant")
    df = df.withColumn("_outer", J.members(F.col("_root"), {"payload": "variant"} | envelope))
    df = df.select("*", F.col("_outer").isNotNull().alias("_root_ok"), F.col("_outer.payload").alias("_payload"))
    df = df.withColumn("_inner", F.when(F.col("_payload").isNotNull(), J.members(F.col("_payload"), envelope)))
    wrapped = F.col("_payload").isNotNull()

    def sent(name: str) -> Column:
        return F.when(wrapped, F.col(f"_inner.{name}")).otherwise(F.col(f"_outer.{name}"))

    df = df.select("*", F.coalesce(F.is_variant_null(F.col("_payload")), F.lit(False)).alias("_payload_null"),
                   F.when(wrapped, F.col("_inner").isNotNull()).otherwise(F.col("_root_ok")).alias("_env_ok"),
                   sent("source").alias("_source_v"), sent("op").alias("_op_v"), sent("before").alias("_before_v"),
                   sent("after").alias("_after_v"), sent("ts_ms").alias("_capture_v"))
    origin = dict.fromkeys(("txId", "tx_id", "db", "database", "ts_ms"), "variant")
    origin |= dict.fromkeys(("table", "collection", *[key for _, key in POSITION_PARTS]), "string")
    df = df.withColumn("_source", J.members(F.col("_source_v"), origin))
    df = df.select("*", F.col("_source.txId").alias("_tx_v"), F.col("_source.tx_id").alias("_tx_id_v"),
                   F.col("_source.db").alias("_db_v"), F.col("_source.database").alias("_database_v"),
                   F.col("_source.table").alias("_table_s"), F.col("_source.collection").alias("_collection_s"),
                   F.col("_source.ts_ms").alias("_source_ms_v"),
                   *[F.col(f"_source.{key}").alias(f"_pos_{name}") for name, key in POSITION_PARTS])

    df = df.select("*", J.as_type(F.col("_capture_v"), "bigint").alias("capture_ms"),
                   J.as_type(F.col("_source_ms_v"), "bigint").alias("source_ms"),
                   F.coalesce((J.kind(F.col("_capture_v")) == "NUMBER") & (J.kind(F.col("_source_ms_v")) == "NUMBER"),
                              F.lit(False)).alias("numeric_times"))

    def nonempty(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    table = F.lower(F.coalesce(nonempty("_table_s"), nonempty("_collection_s")))
    database = J.text(F.when(J.is_truthy(F.col("_db_v")), F.col("_db_v")).otherwise(F.col("_database_v")))
    op = F.coalesce(J.text(F.when(J.is_truthy(F.col("_op_v")), F.col("_op_v"))), F.lit("u"))
    tx = F.when(J.is_truthy(F.col("_tx_v")), F.col("_tx_v")).otherwise(F.col("_tx_id_v"))
    parts = [F.concat(F.lit(f"{name}:"), F.col(f"_pos_{name}")) for name, _ in POSITION_PARTS]
    parts.append(F.concat(F.lit("tx:"), J.text(tx)))
    joined = F.concat_ws("|", *parts)
    before, before_bad = document(F.col("_before_v"))
    after, after_bad = document(F.col("_after_v"))

    df = df.select(
        "*",
        table.alias("source_table"),
        database.alias("database"),
        op.alias("op"),
        F.when(joined == "", F.lit("unknown")).otherwise(joined).alias("source_position"),
        before.alias("_before"), before_bad.alias("_before_bad"),
        after.alias("_after"), after_bad.alias("_after_bad"),
    )
    event_ms = F.coalesce(F.when(F.col("capture_ms") != 0, F.col("capture_ms")), F.col("source_ms"))
    image = F.when(F.col("op") == "d", F.col("_before")).otherwise(F.col("_after"))
    df = df.withColumn("event_ts", F.when(event_ms.isNull(), F.col("timestamp")).otherwise(epoch_instant(event_ms))) \
           .withColumn("image", F.when(~F.coalesce(F.is_variant_null(image), F.lit(True)), image))

    error = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(~F.col("_root_ok"), F.lit("value is not a UTF-8 JSON object"))
        .when(F.col("_payload_null"), F.lit(None))
        .when(~F.col("_env_ok"), F.lit("envelope payload is not a JSON object"))
        .when(F.col("source_table").isNull(), F.lit("the source block names neither a table nor a collection"))
        .when(F.col("_before_bad"), F.lit("before image is text that is not valid JSON"))
        .when(F.col("_after_bad"), F.lit("after image is text that is not valid JSON"))
    )
    status = (
        F.when(F.col("value").isNull(), F.lit("skipped"))
        .when(~F.col("_root_ok"), F.lit("error"))
        .when(F.col("_payload_null"), F.lit("skipped"))
        .when(error.isNotNull(), F.lit("error"))
        .when(F.col("image").isNull(), F.lit("skipped"))
        .otherwise(F.lit("ok"))
    )
    # A time that no date can hold makes the message an error, but only if a serving table takes its row.
    unreadable = (status == "ok") & route(F.col("source_table"), routes).isNotNull() & event_ms.isNotNull() & epoch_instant(event_ms).isNull()
    error = F.when(unreadable, F.lit("event time lies outside the years 1 to 9999")).otherwise(error)
    status = F.when(unreadable, F.lit("error")).otherwise(status)
    df = df.withColumn("status", status).withColumn("error", error)
    df = df.withColumn("target_table", F.when(F.col("status") == "ok", route(F.col("source_table"), routes)))
    if both_images:
        df = df.withColumns({"before": F.col("_before"), "after": F.col("_after")})
    return df.drop(*[c for c in df.columns if c.startswith("_")])


DECODE_COLUMNS = ["topic", "partition", "offset", "status", "source_table", "database", "op",
                  "source_position", "event_ts", "image", "target_table"]


def decode_changes(events: DataFrame) -> DataFrame:
    """The decoded-event table: one typed row per message, later fields null unless ok."""
    ok = F.col("status") == "ok"
    cols = [F.col(c) for c in ("topic", "partition", "offset", "status")]
    for c in ("source_table", "database", "op", "source_position", "event_ts"):
        cols.append(F.when(ok, F.col(c)).alias(c))
    cols.append(F.when(ok, F.to_json(F.col("image"))).alias("image"))
    cols.append(F.when(ok, F.col("target_table")).alias("target_table"))
    return events.select(*cols)
