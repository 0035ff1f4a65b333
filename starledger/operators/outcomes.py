"""Accounting for every message, and dead-letter records for the rejected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOME_COLUMNS = ["topic", "partition", "offset", "result", "stage", "target_table", "issue_codes"]


def issue_codes(issues: Column) -> Column:
    return F.transform(issues, lambda i: i["validation_error_code"])


def error_summary(issues: Column) -> Column:
    """First three issues as ``code table.field: message`` joined by '; ', then '; +N more'."""
    shown = F.transform(
        F.slice(issues, 1, 3),
        lambda i: F.concat(i["validation_error_code"], F.lit(" "), i["table"], F.lit("."), i["field"],
                           F.lit(": "), i["message"]),
    )
    more = F.size(issues) - 3
    return F.concat(F.array_join(shown, "; "),
                    F.when(more > 0, F.concat(F.lit("; +"), more.cast("string"), F.lit(" more")))
                    .otherwise(F.lit("")))


def dead_letter_records(outcomes: DataFrame, include_payloads: bool = False) -> DataFrame:
    """One record per dead-lettered message.

    Key and value are redacted to ``[redacted]`` by default (null stays null).
    Validation and guard failures carry their first issue and the full list in
    ``metadata``; decode and mapping failures carry a short error text only.
    """
    rejected = outcomes.filter(F.col("result") == "dead_lettered")

    def payload(c: str) -> Column:
        raw = F.col(c)
        if include_payloads:
            return F.make_valid_utf8(raw.cast("string"))
        return F.when(raw.isNotNull(), F.lit("[redacted]"))

    has_issues = F.col("stage").isin("validate", "guard")
    first = F.col("issues")[0]
    metadata = F.when(has_issues, F.struct(
        first["validation_error_code"].alias("validation_error_code"),
        first["table"].alias("table"),
        first["field"].alias("field"),
        F.col("issues").alias("issues"),
    ))
    return rejected.select(
        "topic", "partition", "offset",
        payload("key").alias("key"),
        payload("value").alias("value"),
        "stage",
        F.when(has_issues, error_summary(F.col("issues"))).otherwise(F.col("error")).alias("error"),
        metadata.alias("metadata"),
        F.current_timestamp().alias("failed_at"),
    )


def dead_letter_json(records: DataFrame, include_payloads: bool = False) -> DataFrame:
    """Dead letters as publishable documents: ``key`` (only with payloads) and JSON ``value``."""
    doc = F.to_json(F.struct(*[F.col(c) for c in records.columns]))
    key = F.col("key") if include_payloads else F.lit(None).cast("string")
    return records.select(key.alias("key"), doc.alias("value"))


def publish_dead_letters(records: DataFrame, options: dict[str, str], include_payloads: bool = False) -> None:
    """Publishes dead-letter documents to a Kafka topic (requires the Spark Kafka connector).

    ``options`` carry ``kafka.bootstrap.servers`` and ``topic``. Without payloads
    the messages carry no key, so nothing of the rejected message leaves redacted.
    """
    docs = dead_letter_json(records, include_payloads)
    docs.write.format("kafka").options(**options).save()
