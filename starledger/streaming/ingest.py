"""Continuous ingest of the change log with Structured Streaming.

``readStream`` over the change log feeds ``foreachBatch``. Each micro-batch runs
the batch pipeline on its own messages and writes everything under its batch id
(serving tables, outcomes, dead letters and guardrail state) in place of what that
id held, so a micro-batch that is replayed after a crash -- Spark re-runs the last
uncommitted batch id with the same data -- rewrites exactly its own output and
nothing is duplicated. The checkpoint commits progress only after those writes.

Guardrail state (each order item's last accepted version, order totals and known
customers) is kept in keyed tables. A batch seeds its guardrails from the state
before its own id, so a replayed batch gets the same verdicts, and reads only the
buckets of the keys it touches, in a handful of files however many batches came
before. How far each partition of the log was read is state too: only messages
behind that mark can be redelivered copies, and only those are looked up.

No row is ever dropped for arriving late: nothing here uses a watermark; a late
event lands in its own business day like any other.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import session, spec
from starledger.operators import guardrails as G
from starledger.operators.upsert import latest_by_key
from starledger.plans.ingest import OUTCOME_DDL, CdcPipeline, IngestResult, write_outcomes
from starledger.sources.change_log import COORDINATES, distinct_messages, first_messages, read_change_log, select_topics
from starledger.sources.keyed import KeyedTable
from starledger.sources.star import _hadoop_fs

# Each state table's columns, key and the column that tells which row is the latest.
STATE_TABLES = {
    "items": ("order_item_id string, order_id string, gross_amount_cents bigint, batch int", ["order_item_id"], "batch"),
    "orders": ("order_id string, order_total_cents decimal(38,0), batch int", ["order_id"], "batch"),
    "customers": ("customer_id string, batch int", ["customer_id"], "batch"),
    "positions": ("topic string, partition int, last_offset bigint", ["topic", "partition"], "last_offset"),
}


class StreamingIngest:
    """The ``foreachBatch`` sink of the streaming ingest, writing under ``out_root``."""

    def __init__(self, out_root: str, options: spec.IngestOptions | None = None) -> None:
        self.out_root = out_root.rstrip("/")
        self.options = options or spec.IngestOptions()

    def state(self, spark: SparkSession, name: str) -> KeyedTable:
        schema, key, order = STATE_TABLES[name]
        return KeyedTable(spark, f"{self.out_root}/_state/{name}", schema, key, order)

    def _unseen(self, spark: SparkSession, messages: DataFrame, batch_id: int) -> DataFrame:
        """Drops messages an earlier batch already processed (redeliveries across batches)."""
        read = self.state(spark, "positions").rows(before=batch_id)
        behind = messages.select(*COORDINATES).join(read, ["topic", "partition"]).where("offset <= last_offset")
        # One row per partition of the log that sent an old offset.
        spans = behind.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
        if not spans:
            return messages
        done = spark.read.schema(OUTCOME_DDL).parquet(f"{self.out_root}/outcomes").where(F.col("batch_id") < batch_id)
        inside = [(F.col("topic") == s.topic) & (F.col("partition") == s.partition) & F.col("offset").between(s.first, s.last)
                  for s in spans]
        return messages.join(done.where(reduce(or_, inside)).select(*COORDINATES), COORDINATES, "left_anti")

    def seed(self, spark: SparkSession, pipeline: CdcPipeline, batch_id: int) -> G.GuardSeed:
        lines = pipeline.accepted_lines
        pays = pipeline.validated[spec.FACT_PAYMENT]
        items = self.state(spark, "items").rows(batch_id, lines.select("order_item_id"))
        touched = lines.select("order_id").unionByName(items.select("order_id")).unionByName(pays.select("order_id"))
        orders = self.state(spark, "orders").rows(batch_id, touched)
        customers = self.state(spark, "customers").rows(batch_id, pays.select("customer_id"))
        return G.GuardSeed(items.drop("batch"), orders.drop("batch"), customers.drop("batch"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        session.prepare(spark)
        messages = distinct_messages(select_topics(batch, topic_prefix=self.options.topic_prefix))
        messages = self._unseen(spark, messages, batch_id)
        work = f"{self.out_root}/_work/{uuid.uuid4().hex}"
        probe = CdcPipeline(None, self.options, work_dir=work, messages=messages)
        seed = self.seed(spark, probe, batch_id)
        pipeline = CdcPipeline(None, self.options, work_dir=work, messages=messages, seed=seed)
        result = IngestResult(spark, self.out_root, pipeline)
        for table in spec.STAR_TABLES:
            result.store.write_batch(table, pipeline.star(table, with_seq=True), batch_id)
        write_outcomes(pipeline, result, batch_id)
        self._update_state(pipeline, seed, batch_id)
        # This run made these work tables, and nothing reads them once it is committed.
        fs, path = _hadoop_fs(spark, work)
        fs.delete(path, True)

    def _update_state(self, pipeline: CdcPipeline, seed: G.GuardSeed, batch_id: int) -> None:
        lines = pipeline.accepted_lines
        items = latest_by_key(lines.select("order_item_id", "order_id", "gross_amount_cents", "seq"), ["order_item_id"], "seq")
        totals = G.order_running_totals(lines, None, seed).filter(F.col("kind") != "base")
        orders = totals.groupBy("order_id").agg(
            F.max_by("running_total", "seq").cast(G.MONEY).alias("order_total_cents"))
        known = G.known_customers(pipeline.accepted_customers, lines).select("customer_id")
        positions = pipeline.messages.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))
        for name, rows in (("items", items), ("orders", orders), ("customers", known), ("positions", positions)):
            self.state(pipeline.spark, name).upsert(rows.withColumn("batch", F.lit(batch_id)), batch_id)

    def result(self, spark: SparkSession) -> IngestResult:
        return IngestResult(spark, self.out_root)


def start_stream_ingest(spark: SparkSession, log_path: str, out_root: str, checkpoint: str,
                        options: spec.IngestOptions | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Starts the streaming ingest over a folder of change-log Parquet files.

    With ``available_now`` the query processes everything present and stops by
    itself; otherwise it keeps running on new files.
    """
    session.prepare(spark)
    sink = StreamingIngest(out_root, options)
    stream = read_change_log(spark, log_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), sink


def run_stream_ingest(spark: SparkSession, log_path: str, out_root: str, checkpoint: str,
                      options: spec.IngestOptions | None = None,
                      max_files_per_trigger: int | None = None) -> IngestResult:
    """Runs the streaming ingest until the available input is processed."""
    query, sink = start_stream_ingest(spark, log_path, out_root, checkpoint, options, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sink.result(spark)


def bounded_ingest(spark: SparkSession, log_path: str, out_root: str, max_messages: int | None = None,
                   options: spec.IngestOptions | None = None) -> IngestResult:
    """Processes at most ``max_messages`` messages (all available when None), then stops.

    The first ``max_messages`` distinct messages in arrival order are taken
    exactly, and run as one batch with empty
    guardrail state; no later message influences any verdict.
    """
    from starledger.plans.ingest import run_batch_ingest

    session.prepare(spark)
    options = options or spec.IngestOptions()
    log = read_change_log(spark, log_path)
    messages = distinct_messages(select_topics(log, topic_prefix=options.topic_prefix))
    if max_messages is not None:
        messages = first_messages(messages, max_messages)
    return run_batch_ingest(None, out_root, options, batch_id=0, messages=messages)
