"""A copy of the change log for test systems and other teams, in which customers can't be recognised.

Chosen fields are replaced by keyed tokens wherever a message may carry them: in its key and in both
row images, which some sources send as JSON text. Equal values get equal tokens in every topic, so
the copy's records still join. A message that can't be read is withheld, as it may hold anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import json as J
from starledger.functions.hashing import hmac_sha256_hex
from starledger.sources.change_log import COORDINATES

PERSONAL_FIELDS = ("customer_id", "hospital_name", "city")

# Where a message's value may hold row images.
IMAGES = (("value", "before"), ("value", "after"), ("payload", "before"), ("payload", "after"))


def with_members(v: Column, change: Callable[[Column, Column], Column]) -> Column:
    """A JSON object whose members are ``change(name, value)``; any other value as it is."""
    members = F.try_variant_get(v, "$", "map<string,variant>")
    return F.when(J.is_object(v), F.to_variant_object(F.transform_values(members, change))).otherwise(v)


def pseudonymise_changes(messages: DataFrame, secret_key: str, fields: Sequence[str] = PERSONAL_FIELDS) -> DataFrame:
    """``topic, partition, offset, key, value, timestamp, withheld`` for every message.

    Members named like one of ``fields``, in any case, hold a token unless they are null. ``key`` and
    ``value`` are JSON text. They are null and ``withheld`` is true where the key, the value or an
    image sent as text isn't JSON.
    """
    names = [f.lower() for f in fields]

    def token(name: Column, v: Column) -> Column:
        personal = F.lower(name).isin(names) & ~J.is_json_null(v)
        return F.when(personal, hmac_sha256_hex(secret_key, J.text(v)).cast("variant")).otherwise(v)

    def key_token(name: Column, v: Column) -> Column:
        return F.when(name == "payload", with_members(v, token)).otherwise(token(name, v))

    def parsed(c: str) -> Column:
        text = F.col(c).cast("string")
        return F.when(F.is_valid_utf8(text), J.parse_whole(text))

    def opened(v: Column) -> Column:
        """A key or image as it was sent, whether that is text, and the JSON value it holds."""
        as_text = ~J.is_object(v) & F.coalesce(J.kind(v) == "STRING", F.lit(False))
        return F.struct(v.alias("sent"), as_text.alias("as_text"), F.when(as_text, J.parse_whole(J.text(v))).otherwise(v).alias("held"))

    def hidden(place: Column, number: Column) -> Column:
        """What a place holds with tokens, as text if it was sent as text."""
        safe = F.when(number == len(IMAGES), with_members(place["held"], key_token)).otherwise(with_members(place["held"], token))
        return F.coalesce(F.when(place["as_text"], F.to_json(safe).cast("variant")).otherwise(safe), place["sent"])

    def rebuilt(holder: str) -> Column:
        def change(name: Column, v: Column) -> Column:
            for i, image in enumerate(IMAGES):
                if image[0] == holder:
                    v = F.when(name == image[1], F.get("hidden", F.lit(i))).otherwise(v)
            return F.when(name == "payload", F.col("payload")).otherwise(v) if holder == "value" else v

        return with_members(F.col(holder), change)

    df = messages.select(*COORDINATES, "timestamp", F.col("key").isNotNull().alias("has_key"), F.col("value").isNotNull().alias("has_value"),
                         parsed("key").alias("key"), parsed("value").alias("value"))
    df = df.withColumn("payload", J.get(F.col("value"), "payload"))
    # The places are handled inside array functions, which keeps the generated code small.
    places = F.array(*[J.get(F.col(holder), side) for holder, side in IMAGES], F.col("key"))
    df = df.withColumn("places", F.transform(places, opened)).withColumn("hidden", F.transform("places", hidden))
    unreadable = F.exists(F.slice("places", 1, len(IMAGES)), lambda p: p["as_text"] & p["held"].isNull())
    withheld = (F.col("has_key") & F.col("key").isNull()) | (F.col("has_value") & (F.col("value").isNull() | unreadable))
    df = df.withColumn("withheld", withheld).withColumn("payload", rebuilt("payload"))
    texts = {"key": F.get("hidden", F.lit(len(IMAGES))), "value": rebuilt("value")}
    return df.select(*COORDINATES, *[F.when(~F.col("withheld"), F.to_json(v)).alias(c) for c, v in texts.items()], "timestamp", "withheld")


def publish_changes(messages: DataFrame, path: str, secret_key: str, fields: Sequence[str] = PERSONAL_FIELDS) -> DataFrame:
    """Writes the pseudonymised copy of distinct ``messages`` to the new folder ``path`` and returns it."""
    copy = pseudonymise_changes(messages, secret_key, fields)
    copy.write.parquet(path)
    return messages.sparkSession.read.schema(copy.schema).parquet(path)
