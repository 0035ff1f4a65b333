"""Audits of source data and serving tables against their contracts.

The source databases enforce NOT NULL, CHECK, UNIQUE and foreign keys, the
document store a JSON schema, and a linter checks the data contracts. Here the
same rules are checked against the data itself, as Spark jobs: events are
matched to their contract by collection (the topic's last two dot-separated
parts) with a join against the contract table, which is a small fixed
configuration table and is broadcast only after its size is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger import spec
from starledger.functions import json as J
from starledger.operators.decode import decode_events, document
from starledger.operators.repair import current_images
from starledger.session import work_path

MAX_BROADCAST_CONTRACTS = 10_000
NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def collection(topic: Column) -> Column:
    """The topic's last two dot-separated parts, e.g. ``billing.payments``."""
    return F.concat_ws(".", F.slice(F.split(topic, r"\."), -2, 2))


def _contracts(contracts: DataFrame, kind: str = "source") -> DataFrame:
    c = contracts.filter(F.col("contract_kind") == kind)
    n = c.count()
    if n > MAX_BROADCAST_CONTRACTS:
        return c
    return F.broadcast(c)


def _number(v: Column) -> Column:
    """A JSON number, or a digit string, as a double; NULL otherwise."""
    k = J.kind(v)
    t = J.text(v)
    return (F.when(k == "NUMBER", J.as_type(v, "double"))
            .when((k == "STRING") & t.rlike(NUMBER_TEXT), F.trim(t).try_cast("double")))


def _after_images(events: DataFrame, ops: tuple[str, ...]) -> DataFrame:
    return events.filter((F.col("status") == "ok") & F.col("op").isin(*ops)) \
                 .withColumn("data_collection", collection(F.col("topic")))


def audit_constraints(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Violations of each source contract's not-null, sign, maximum and enum rules."""
    images = _after_images(events, ("c", "r", "u")).select("data_collection", "image")
    # Each image is opened once here, not once for every rule it meets in the join.
    opened = images.select("data_collection", J.as_type(F.col("image"), "map<string,variant>").alias("members"))
    c = _contracts(contracts)
    required = c.select("data_collection", F.explode("required_fields").alias("field"),
                        F.lit("required").alias("rule"), F.lit(None).cast("string").alias("argument"))
    quality = c.select("data_collection", F.explode("quality_rules").alias("q")).select(
        "data_collection", F.col("q.field").alias("field"), F.col("q.rule").alias("rule"),
        F.col("q.argument").alias("argument"))
    rules = required.unionByName(quality)
    checked = images.groupBy("data_collection").agg(F.count(F.lit(1)).alias("checked"))
    joined = opened.join(F.broadcast(rules), "data_collection")
    joined = joined.withColumn("_v", F.element_at("members", F.col("field")))
    nullish = J.is_nullish(F.col("_v"))
    num = _number(F.col("_v"))
    text = J.text(F.col("_v"))
    violated = (
        F.when(F.col("rule") == "required", nullish)
        .when(F.col("rule") == "positive", ~nullish & ~F.coalesce(num > 0, F.lit(False)))
        .when(F.col("rule") == "non_negative", ~nullish & ~F.coalesce(num >= 0, F.lit(False)))
        .when(F.col("rule") == "max", F.coalesce(num > F.col("argument").try_cast("double"), F.lit(False)))
        .when(F.col("rule") == "enum", ~nullish & ~F.coalesce(
            F.array_contains(F.split(F.col("argument"), ","), text), F.lit(False)))
        .otherwise(F.lit(False))
    )
    counts = joined.groupBy("data_collection", "field", "rule").agg(F.count_if(violated).alias("violations"))
    return (rules.join(checked, "data_collection", "left")
            .join(counts, ["data_collection", "field", "rule"], "left")
            .select("data_collection", "field", "rule",
                    F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked"),
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
            .dropDuplicates(["data_collection", "field", "rule"]))


def _key_value(image: Column, key_fields: Column) -> Column:
    """Key fields read by exact name from the image, as JSON texts joined with ``|``.

    NULL when any key field is absent.
    """
    fields = J.as_type(image, "map<string,variant>")
    parts = F.transform(key_fields, lambda f: F.to_json(F.element_at(fields, f)))
    return F.when(F.forall(parts, lambda p: p.isNotNull()), F.array_join(parts, "|"))


def audit_unique_keys(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Source keys created by more than one message."""
    creates = _after_images(events, ("c",)).select("data_collection", "image") \
        .join(_contracts(contracts).select("data_collection", "key_fields"), "data_collection")
    keyed = creates.select("data_collection", _key_value(F.col("image"), F.col("key_fields")).alias("key_value")) \
                   .filter(F.col("key_value").isNotNull())
    return keyed.groupBy("data_collection", "key_value").agg(F.count(F.lit(1)).alias("creates")) \
                .filter(F.col("creates") > 1)


FOREIGN_KEYS = (
    # relation, child source tables, child id, reference field, parent source tables, parent id
    ("order_customer", ("orders",), "order_id", "customer_id", ("customers",), "customer_id"),
    ("item_order", ("order_items",), "order_item_id", "order_id", ("orders",), "order_id"),
    ("item_customer", ("order_items",), "order_item_id", "customer_id", ("customers",), "customer_id"),
    ("movement_product", ("stock_movements",), "movement_id", "product_id", ("products",), "product_id"),
)


def audit_foreign_keys(events: DataFrame) -> DataFrame:
    """Children whose non-null reference has no current parent with exactly that id.

    Both sides are reduced to their current state first; the parent side then
    holds one row per id, so the anti join's build side stays bounded by the
    number of parents while a hot reference is split by adaptive skew handling.
    """
    out = None
    for relation, child_tables, child_id, ref, parent_tables, parent_id in FOREIGN_KEYS:
        child = current_images(events, child_tables, child_id).select(
            F.col("id").alias("child_id"), J.text(J.get(F.col("image"), ref)).alias("ref")) \
            .filter(F.col("ref").isNotNull())
        parent = current_images(events, parent_tables, parent_id).select(F.col("id").alias("ref"))
        orphans = child.join(parent, "ref", "left_anti").select(
            F.lit(relation).alias("relation"), "child_id", F.col("ref").alias("missing_parent_id"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


def audit_ticket_documents(events: DataFrame) -> DataFrame:
    """Support ticket documents against the document store's schema."""
    docs = events.filter((F.col("status") == "ok") & (F.col("source_table") == "support_tickets")
                         & F.col("op").isin("c", "r", "u"))
    img = F.col("image")

    def f(name: str) -> Column:
        return J.get(img, name)

    def date_obj(v: Column) -> Column:
        return (J.kind(v) == "OBJECT") & (J.kind(J.get(v, "$date")) == "NUMBER")

    findings = []
    for name in ("ticket_id", "customer_id", "priority", "status", "opened_at"):
        findings.append((f(name).isNull(), name, "missing"))
    for name in ("ticket_id", "customer_id"):
        v = f(name)
        findings.append((v.isNotNull() & (J.kind(v) != "STRING"), name, "not_string"))
        findings.append(((J.kind(v) == "STRING") & (F.length(J.text(v)) == 0), name, "empty"))
    for name, domain in (("priority", spec.SUPPORT_PRIORITIES), ("status", spec.SUPPORT_STATUSES)):
        v = f(name)
        findings.append((v.isNotNull() & ~F.coalesce((J.kind(v) == "STRING") & J.text(v).isin(*domain),
                                                     F.lit(False)), name, "enum"))
    findings.append((f("opened_at").isNotNull() & ~F.coalesce(date_obj(f("opened_at")), F.lit(False)),
                     "opened_at", "not_date"))
    for name in ("sla_due_at", "closed_at"):
        v = f(name)
        findings.append((~J.is_nullish(v) & ~F.coalesce(date_obj(v), F.lit(False)), name, "not_date"))
    arr = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(fld).alias("field"), F.lit(issue).alias("issue")))
        for cond, fld, issue in findings]))
    return docs.select("topic", "partition", "offset", F.explode(arr).alias("x")) \
               .select("topic", "partition", "offset", "x.field", "x.issue")


ENVELOPE_FIELDS = ("before", "after", "op", "source", "ts_ms")


def audit_event_contracts(messages: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each change event against its source contract: envelope, source, key and after fields,
    allowed operations and topic prefix."""
    text = F.col("value").cast("string")
    root = F.try_parse_json(F.when(F.is_valid_utf8(text), text))
    ev = messages.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", root.alias("_root"))
    payload = J.get(F.col("_root"), "payload")
    ev = ev.filter(J.is_object(F.col("_root"))).select(
        "*", F.when(payload.isNotNull(), payload).otherwise(F.col("_root")).alias("envelope"))
    ev = ev.filter(J.is_object(F.col("envelope")))
    ev = ev.select("*", document(J.get(F.col("envelope"), "before"))[0].alias("before_doc"),
                   document(J.get(F.col("envelope"), "after"))[0].alias("after_doc"))
    ev = ev.withColumn("data_collection", collection(F.col("topic")))
    ev = ev.join(_contracts(contracts).select("data_collection", "topic_prefixes", "key_fields",
                                              "required_fields", "allowed_ops"), "data_collection")
    env = F.col("envelope")
    source = J.get(env, "source")
    op_v = J.get(env, "op")
    op = J.text(op_v)
    findings = [F.when(J.get(env, name).isNull(), F.struct(F.lit("missing_envelope_field").alias("finding"),
                                                           F.lit(name).alias("field")))
                for name in ENVELOPE_FIELDS]
    findings.append(F.when(J.get(source, "db").isNull(),
                           F.struct(F.lit("missing_source_field").alias("finding"), F.lit("db").alias("field"))))
    findings.append(F.when(J.get(source, "table").isNull() & J.get(source, "collection").isNull(),
                           F.struct(F.lit("missing_source_field").alias("finding"), F.lit("table").alias("field"))))
    findings.append(F.when(op_v.isNotNull() & ~F.coalesce(F.array_contains("allowed_ops", op), F.lit(False)),
                           F.struct(F.lit("bad_op").alias("finding"), F.lit("op").alias("field"))))
    good_prefix = F.exists("topic_prefixes", lambda p: F.col("topic").startswith(F.concat(p, F.lit("."))))
    findings.append(F.when(~good_prefix, F.struct(F.lit("bad_topic_prefix").alias("finding"),
                                                  F.lit("topic").alias("field"))))
    base = ev.select("topic", "partition", "offset", "key_fields", "required_fields",
                     F.array_compact(F.array(*findings)).alias("found"),
                     op.alias("op_text"), F.col("before_doc"), F.col("after_doc"))

    def absent_from(doc: Column, fields: str, finding: str) -> Column:
        return F.transform(
            F.filter(fields, lambda fld: F.element_at(J.as_type(doc, "map<string,variant>"), fld).isNull()),
            lambda fld: F.struct(F.lit(finding).alias("finding"), fld.alias("field")))

    live = F.col("op_text").isin("c", "r", "u")
    keys_doc = F.when(live, F.col("after_doc")).when(F.col("op_text") == "d", F.col("before_doc"))
    key_missing = F.when(live | (F.col("op_text") == "d"),
                         F.when(J.is_object(keys_doc), absent_from(keys_doc, "key_fields", "missing_key_field"))
                         .otherwise(F.transform("key_fields", lambda fld: F.struct(
                             F.lit("missing_key_field").alias("finding"), fld.alias("field")))))
    after_missing = F.when(live, F.when(J.is_object(F.col("after_doc")),
                                        absent_from(F.col("after_doc"), "required_fields", "missing_after_field"))
                           .otherwise(F.transform("required_fields", lambda fld: F.struct(
                               F.lit("missing_after_field").alias("finding"), fld.alias("field")))))
    empty = F.array().cast("array<struct<finding:string,field:string>>")
    all_found = F.concat(F.col("found"), F.coalesce(key_missing, empty), F.coalesce(after_missing, empty))
    return base.select("topic", "partition", "offset", F.explode(F.array_distinct(all_found)).alias("x")) \
               .select("topic", "partition", "offset", "x.finding", "x.field")


# Collections seen in the log without a source contract, and contracts never seen.
CONTRACT_COVERAGE_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM change_log
  WHERE value IS NOT NULL AND NOT starts_with(topic, '__')
), seen AS (
  SELECT array_to_string(string_split(topic, '.')[-2:], '.') AS data_collection, count(*) AS messages
  FROM msgs GROUP BY 1
), kept AS (
  SELECT * FROM seen WHERE string_split(data_collection, '.')[2] <> 'debezium_signal'
), src AS (
  SELECT DISTINCT data_collection FROM source_contracts WHERE contract_kind = 'source'
)
SELECT k.data_collection, 'error' AS severity, CAST(k.messages AS BIGINT) AS messages
FROM kept k WHERE k.data_collection NOT IN (SELECT data_collection FROM src)
UNION ALL
SELECT s.data_collection, 'warning' AS severity, CAST(0 AS BIGINT) AS messages
FROM src s WHERE s.data_collection NOT IN (SELECT data_collection FROM kept)
"""


def audit_contract_coverage(messages: DataFrame, contracts: DataFrame) -> DataFrame:
    """Collections seen without a contract (error) and contracts never seen (warning)."""
    seen = messages.filter(F.col("value").isNotNull() & ~F.col("topic").startswith("__")) \
        .select(collection(F.col("topic")).alias("data_collection"), "topic", "partition", "offset") \
        .filter(F.split(F.col("data_collection"), r"\.")[1] != "debezium_signal") \
        .groupBy("data_collection").agg(F.count(F.lit(1)).alias("messages"))
    src = contracts.filter(F.col("contract_kind") == "source").select("data_collection").distinct()
    j = seen.join(src.withColumn("has_contract", F.lit(True)), "data_collection", "full")
    return j.select(
        "data_collection",
        F.when(F.col("has_contract").isNull(), F.lit("error")).when(F.col("messages").isNull(), F.lit("warning"))
         .alias("severity"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
    ).filter(F.col("severity").isNotNull())


def audit_target_contracts(star: dict[str, DataFrame], contracts: DataFrame) -> DataFrame:
    """Each target contract against the serving table it names: columns present, keys non-null and unique.

    Every contract gives one row. Keys are counted once for each distinct key that
    contracts give a built table; without target contracts the result is empty.
    """
    spark = contracts.sparkSession

    def listed(name: str) -> Column:
        return F.coalesce(F.col(name), F.array().cast("array<string>"))

    targets = contracts.filter(F.col("contract_kind") == "target").select(
        F.col("data_collection").alias("table_name"), listed("required_fields").alias("fields"),
        listed("key_fields").alias("keys"))
    built = spark.createDataFrame([(t, df.columns) for t, df in star.items()], "built string, columns array<string>")
    found = targets.join(built, F.col("table_name") == F.col("built"), "left") \
        .withColumn("columns", listed("columns")).withColumn("present", F.array_intersect("keys", "columns"))
    counts = spark.createDataFrame([], "built string, present array<string>, null_key_rows bigint, duplicate_key_rows bigint")
    checked = found.filter(F.col("built").isNotNull() & (F.size("present") > 0)).select("built", "present").distinct()
    for table, keys in checked.collect():
        per_key = star[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        any_null = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
        counts = counts.unionByName(per_key.agg(
            F.sum(F.when(any_null, F.col("n"))).alias("null_key_rows"),
            F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("duplicate_key_rows"),
        ).select(F.lit(table).alias("built"), F.array(*map(F.lit, keys)).alias("present"), "null_key_rows",
                 "duplicate_key_rows"))
    out = found.join(counts, ["built", "present"], "left").select(
        "table_name", F.array_except(F.concat("fields", "keys"), F.col("columns")).alias("missing_columns"),
        F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce("duplicate_key_rows", F.lit(0)).cast("bigint").alias("duplicate_key_rows"))
    fail = (F.size("missing_columns") > 0) | (F.col("null_key_rows") > 0) | (F.col("duplicate_key_rows") > 0)
    return out.withColumn("status", F.when(fail, "fail").otherwise("pass"))


def schema_drift_audit(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every field of each topic's row images with each JSON type it had, how often and from when to when.

    A changed type shows as a second row, a new field as a late ``first_seen``. ``in_contract``
    tells whether the source contract of the topic's table names the field.
    """
    fields = events.where(F.col("status") == "ok").select(
        "topic", "timestamp", F.explode(F.map_entries(J.as_type(F.col("image"), "map<string,variant>"))).alias("e"))
    seen = fields.groupBy("topic", F.col("e.key").alias("field"), F.lower(J.kind(F.col("e.value"))).alias("json_type")).agg(
        F.count("*").alias("images"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    named = contracts.where(F.col("contract_kind") == "source").select(
        "data_collection", F.explode(F.concat("key_fields", "required_fields")).alias("field")).distinct().withColumn(
        "in_contract", F.lit(True))
    return seen.withColumn("data_collection", F.substring_index("topic", ".", -2)).join(
        named, ["data_collection", "field"], "left").select(
        "topic", "field", F.coalesce("json_type", F.lit("null")).alias("json_type"), "images", "first_seen", "last_seen",
        F.coalesce("in_contract", F.lit(False)).alias("in_contract"))


def lost_change_audit(messages: DataFrame) -> DataFrame:
    """Changes that don't follow from the last known state of their source row.

    A row is what its topic and key name; messages without a key are left out. ``missing_row``: a
    change of a row that was never created or is deleted. ``missing_delete``: a row is created again.
    ``missing_change``: the row looked different before this message than after the previous one.
    Rows are followed by digests of their images, so no image is shuffled.
    """
    def digest(image: str) -> Column:
        return F.when(~F.coalesce(F.is_variant_null(image), F.lit(True)), F.sha2(F.to_json(image), 256))

    # Written before it is filtered: the filter would repeat most of the decoding in one oversized expression.
    path = work_path(messages.sparkSession, "row-states")
    decoded = decode_events(messages.where("key is not null"), both_images=True).select(
        "topic", "partition", "offset", "seq", "key", "op", "status", digest("before").alias("before"), digest("after").alias("after"))
    decoded.write.parquet(path)
    changes = messages.sparkSession.read.schema(decoded.schema).parquet(path).where("status = 'ok' or (status = 'skipped' and op = 'd')")
    previous = F.lag(F.struct("partition", "offset", F.when(F.col("op") != "d", F.col("after")).alias("state"))).over(
        Window.partitionBy("topic", "key").orderBy("seq"))
    state, op = F.col("previous.state"), F.col("op")
    found = (F.when(state.isNull() & F.when(op == "r", F.col("previous").isNotNull()).otherwise(op != "c"), "missing_row")
             .when(state.isNotNull() & (op == "c"), "missing_delete")
             .when(state != F.when(op == "r", F.col("after")).otherwise(F.col("before")), "missing_change"))
    return changes.withColumn("previous", previous).withColumn("finding", found).where("finding is not null").select(
        "topic", "partition", "offset", "op", "finding", F.col("previous.partition").alias("previous_partition"),
        F.col("previous.offset").alias("previous_offset"))
