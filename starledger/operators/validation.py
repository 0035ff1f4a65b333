"""Row validation of mapped star rows.

Every rule a row breaks becomes one issue ``(validation_error_code, table, field,
message)``; issues are collected in a fixed order -- required fields (keys,
lineage, the table's list, dimension attributes only while the row is active),
positive numbers, non-negative numbers, enum domains, then the payment cap -- into
one ``ArrayType`` column with ``array_compact(array(when(...), ...))``. Any issue
rejects the row. It is one narrow projection: no shuffle, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger import spec
from starledger.functions.text import is_blank

ISSUE_TYPE = ("struct<validation_error_code:string,table:string,field:string,message:string>")


def issue(code: str, table: str | Column, field: str, message: str | Column) -> Column:
    return F.struct(
        F.lit(code).alias("validation_error_code"),
        (F.lit(table) if isinstance(table, str) else table).alias("table"),
        F.lit(field).alias("field"),
        (F.lit(message) if isinstance(message, str) else message).alias("message"),
    )


def _blank(field: spec.Field) -> Column:
    return is_blank(F.col(field.name)) if field.type == "string" else F.col(field.name).isNull()


def issue_checks(table: str, options: spec.IngestOptions) -> list[tuple[Column, Column]]:
    """(condition, issue) pairs for one table, in reporting order."""
    fields = spec.FIELDS[table]
    origin = [f for f in fields if f.name in spec.LINEAGE]
    key, always, active = ([f for f in fields if f.filled == when and f not in origin] for when in ("key", "always", "active"))
    alive = ~F.coalesce(F.col("deleted"), F.lit(False)) if active else F.lit(True)

    def found(condition: Column, code: str, name: str, message: str) -> tuple[Column, Column]:
        return condition, issue(code, table, name, message)

    checks = [found(_blank(f), "required_field_missing", f.name, "a value is needed here") for f in key + origin + always]
    checks += [found(alive & _blank(f), "required_field_missing", f.name, "a value is needed here") for f in active]
    for least, code in ((1, "non_positive_number"), (0, "negative_number")):
        checks += [found(F.col(f.name) < least, code, f.name, f"smallest value allowed: {least}")
                   for f in fields if f.least == least]
    for name, domain in spec.DOMAINS.get(table, {}).items():
        checks.append(found(~is_blank(F.col(name)) & ~F.col(name).isin(*domain), "unknown_enum_value", name,
                            f"not one of {', '.join(domain)}"))
    if table == spec.FACT_PAYMENT:
        checks.append(found(F.col("amount_cents") > options.payment_cap_cents, "payment_amount_exceeds_configured_max",
                            "amount_cents", f"above the cap of {options.payment_cap_cents} cents per payment"))
    return checks


def issues_column(table: str, options: spec.IngestOptions) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(found, F.lit(False)), what)
                                     for found, what in issue_checks(table, options)]))


def validate_rows(mapped: DataFrame, table: str, options: spec.IngestOptions) -> DataFrame:
    """Adds ``issues`` to mapped rows of ``table``; empty for rows that failed mapping."""
    empty = F.array().cast(f"array<{ISSUE_TYPE}>")
    return mapped.withColumn(
        "issues",
        F.when(F.col("map_error").isNull(), issues_column(table, options)).otherwise(empty),
    )


def row_validation_issues(validated: DataFrame) -> DataFrame:
    """One row per issue: coordinates, ``issue_index`` from 0, code, target table and field."""
    return validated.select(
        "topic", "partition", "offset", "target_table",
        F.posexplode("issues").alias("issue_index", "issue"),
    ).select(
        "topic", "partition", "offset",
        F.col("issue_index").cast("int").alias("issue_index"),
        F.col("issue.validation_error_code").alias("code"),
        "target_table",
        F.col("issue.field").alias("field"),
    )
