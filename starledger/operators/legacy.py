"""The older notebook jobs: flattened change streams, a fan-in product history and
user enrichment against a static lookup, in batch or as Structured Streaming queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import json as J
from starledger.operators.decode import document
from starledger.operators.upsert import latest_by_key
from starledger.functions.times import epoch_instant

LEGACY_PRODUCT_TOPICS = (
    "legacy.hospital.public.his_drugs",
    "legacy.hospital.public.his_devices",
    "legacy.hospital.public.his_medicals",
    "legacy.hospital.public.his_other",
)
LEGACY_USER_TOPIC = "legacy.hospital.public.users"
MAX_LOOKUP_ROWS = 100_000

# Gender codes of the legacy user table; anything else is Unknown.
GENRE_NAMES = {"F": "Female", "M": "Male"}


def envelopes(messages: DataFrame, wrapped_only: bool = False) -> DataFrame:
    """Messages whose value parses as a JSON object, with the envelope unwrapped.

    Adds ``env`` (the envelope), ``before_doc`` and ``after_doc`` (images parsed
    from JSON text when sent as text), ``ts_ms`` and ``op``. Tombstones and
    unparsable values give no row; with ``wrapped_only``, only envelopes wrapped
    in a ``payload`` object are kept.
    """
    text = F.col("value").cast("string")
    df = messages.filter(F.col("value").isNotNull()).withColumn(
        "_root", F.try_parse_json(F.when(F.is_valid_utf8(text), text)))
    df = df.filter(J.is_object(F.col("_root")))
    payload = J.get(F.col("_root"), "payload")
    if wrapped_only:
        df = df.filter(J.is_object(payload)).withColumn("env", payload)
    else:
        df = df.withColumn("env", F.when(payload.isNotNull(), payload).otherwise(F.col("_root"))) \
               .filter(J.is_object(F.col("env")))
    env = F.col("env")
    return df.select(
        "*",
        document(J.get(env, "before"))[0].alias("before_doc"),
        document(J.get(env, "after"))[0].alias("after_doc"),
        J.as_type(J.get(env, "ts_ms"), "bigint").alias("_ts_ms"),
        J.text(J.get(env, "op")).alias("op"),
    ).drop("_root")


def flatten_changes(messages: DataFrame, topic: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Typed after-image columns plus capture time and operation, one row per message.

    Deletes read ``after`` too, so they give all-null fields (the key is lost).
    """
    df = envelopes(messages.filter(F.col("topic") == topic))
    after = F.col("after_doc")
    cols = [J.get_as(after, name, typ).alias(name) for name, typ in fields]
    return df.select(*cols, epoch_instant(F.col("_ts_ms")).alias("ts_ms"), "op")


def legacy_product_history(messages: DataFrame, topics: Sequence[str] = LEGACY_PRODUCT_TOPICS) -> DataFrame:
    """Four product streams with different columns fanned into one history keyed by (product, time)."""
    rows = legacy_product_changes(messages.filter(F.col("topic").isin(list(topics))))
    return latest_by_key(rows, ["product_id", "ts_ms"], "seq").drop("seq")


def legacy_product_changes(messages: DataFrame) -> DataFrame:
    """History rows of legacy product messages, before the key is resolved (stream-safe)."""
    df = envelopes(messages, wrapped_only=True)
    df = df.filter(J.kind(J.get(F.col("env"), "ts_ms")) == "NUMBER")
    after = F.col("after_doc")
    key_doc = F.when(after.isNotNull(), after).otherwise(F.col("before_doc"))
    return df.select(
        J.text(J.get(key_doc, "product_id")).alias("product_id"),
        epoch_instant(F.col("_ts_ms")).alias("ts_ms"),
        *[J.text(J.get(after, c)).alias(c) for c in ("description", "dci_code", "dci_description")],
        "op",
        F.struct(F.col("timestamp").alias("ts"), "topic", "partition", "offset").alias("seq"),
    )


def recode_values(c: Column, mapping: dict[str, str], default: str) -> Column:
    """Maps codes through a fixed table; anything else (including null) gives ``default``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), F.lit(default))


def legacy_user_enrichment(messages: DataFrame, regions: DataFrame) -> DataFrame:
    """Flattened user changes with a recoded gender and the region name from a static lookup.

    The region lookup is a fixed configuration table; it is broadcast once its
    row count is checked, and works as a stream-static join as well.
    """
    df = envelopes(messages.filter(F.col("topic") == LEGACY_USER_TOPIC), wrapped_only=True)
    after = F.col("after_doc")
    users = df.select(
        J.text(J.get(after, "user_id")).alias("user_id"),
        J.text(J.get(after, "user_name")).alias("username"),
        recode_values(F.when(J.kind(J.get(after, "genre")) == "STRING", J.text(J.get(after, "genre"))),
                      GENRE_NAMES, "Unknown").alias("genre"),
        J.get_as(after, "region_id", "int").alias("region_id"),
        epoch_instant(F.col("_ts_ms")).alias("ts_ms"),
        "op",
    )
    lookup = regions.select("region_id", F.col("region_name").alias("region"))
    if lookup.count() <= MAX_LOOKUP_ROWS:
        lookup = F.broadcast(lookup)
    return users.join(lookup, "region_id", "left").select("user_id", "username", "genre", "region", "ts_ms", "op")
