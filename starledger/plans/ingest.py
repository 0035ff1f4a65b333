"""The batch change-data-capture pipeline, as one lazily built plan.

``log -> distinct messages -> decode -> map -> validate -> guard`` gives one
outcome per message (written, skipped or dead-lettered) and the rows of the
seven serving tables. Every stage is a DataFrame; nothing is collected.

Shuffles, in order: the coordinates alone (copies count once), the order-item and
order windows of the guardrails (payments and order lines only), and the
primary keys of the serving tables. Decoding, mapping and validation are narrow.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import session, spec
from starledger.operators import decode as D
from starledger.operators import guardrails as G
from starledger.operators import mapping as M
from starledger.operators import outcomes as O
from starledger.operators import validation as V
from starledger.operators.upsert import latest_by_key
from starledger.sources.change_log import COORDINATES, SEQ_TYPE, distinct_messages, first_messages, select_topics
from starledger.sources.star import StarStore, list_batches, path_exists

MESSAGE_COLUMNS = ["topic", "partition", "offset", "seq", "timestamp", "key", "value",
                   "op", "source_position", "event_ts", "target_table"]

OUTCOME_DDL = (f"topic string, partition int, offset bigint, seq {SEQ_TYPE}, timestamp timestamp, result string, "
               f"stage string, target_table string, issues array<{V.ISSUE_TYPE}>, issue_codes array<string>, "
               f"batch_id int")
DEAD_LETTER_DDL = (f"topic string, partition int, offset bigint, key string, value string, stage string, "
                   f"error string, metadata struct<validation_error_code:string,table:string,field:string,"
                   f"issues:array<{V.ISSUE_TYPE}>>, failed_at timestamp, batch_id int")


def _empty_issues():
    return F.array().cast(f"array<{V.ISSUE_TYPE}>")


class CdcPipeline:
    """Lazy DataFrames of one batch run over a change log.

    ``log`` is the raw change log (any topics); ``options`` fix the topic prefix
    and the guardrail settings. Frames are built on first use.
    """

    def __init__(self, log: DataFrame | None, options: spec.IngestOptions | None = None,
                 work_dir: str | None = None, messages: DataFrame | None = None,
                 seed: G.GuardSeed | None = None) -> None:
        self.options = options or spec.IngestOptions()
        self.seed = seed
        self.log = log
        if messages is not None:
            self.messages = messages
        self.spark: SparkSession = (log if messages is None else messages).sparkSession
        self.work_dir = work_dir or session.work_path(self.spark, "ingest")

    @cached_property
    def messages(self) -> DataFrame:
        return distinct_messages(select_topics(self.log, topic_prefix=self.options.topic_prefix))

    @cached_property
    def events(self) -> DataFrame:
        """Decoded events, written once to a work table partitioned by target table.

        Decoding parses every message; the seven mappings, the outcomes and the
        dead letters all read its result. Writing it once cuts the lineage and
        lets each branch read only its own partition and columns.
        """
        path = f"{self.work_dir}/events"
        staged = self._read_staged(path)
        if staged is not None:
            return staged
        decoded = D.decode_events(self.messages)
        if not self.options.include_payloads:
            # Redacted dead letters only need to know whether a key or value was sent.
            marker = F.lit(b"").cast("binary")
            decoded = decoded.withColumn("key", F.when(F.col("key").isNotNull(), marker)) \
                             .withColumn("value", F.when(F.col("value").isNotNull(), marker))
        decoded.write.mode("overwrite").partitionBy("target_table").parquet(path)
        return self.spark.read.schema(decoded.schema).parquet(path)

    def until(self, last: Column, work_dir: str | None = None) -> CdcPipeline:
        """The run over the messages up to the broker time ``last``.

        What is derived from each message alone, its decoded event and its mapped row, is shared
        with this run; guardrails and serving tables are worked out anew.
        """
        early = F.col("timestamp") <= last
        part = CdcPipeline(self.log.where(early), self.options, work_dir)
        part.events, part.rows = self.events.where(early), self.rows.where(early)
        return part

    def _read_staged(self, path: str) -> DataFrame | None:
        """A finished work table, read by its own schema; None when it must be (re)built.

        A finished table without data files (an empty batch) is rebuilt, which is cheap.
        """
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        try:
            return self.spark.read.parquet(path)
        except Exception:
            return None

    @cached_property
    def rows(self) -> DataFrame:
        """Mapped and validated rows of all seven tables, written once as a work table.

        One wide row per routed message (``map_error``, ``issues`` and the union of
        the tables' columns), partitioned by target table. Later stages filter on
        plain columns of this table instead of re-deriving them.
        """
        path = f"{self.work_dir}/rows"
        staged = self._read_staged(path)
        if staged is not None:
            return staged
        parts = [V.validate_rows(M.map_table(self.events, t, MESSAGE_COLUMNS), t, self.options)
                 for t in spec.STAR_TABLES]
        wide = parts[0]
        for p in parts[1:]:
            wide = wide.unionByName(p, allowMissingColumns=True)
        wide.write.mode("overwrite").partitionBy("target_table").parquet(path)
        return self.spark.read.schema(wide.schema).parquet(path)

    @cached_property
    def validated(self) -> dict[str, DataFrame]:
        """Mapped and validated rows per serving table (``map_error``, ``issues``)."""
        out = {}
        for table in spec.STAR_TABLES:
            cols = MESSAGE_COLUMNS + ["map_error", "issues"] + [
                c for c in spec.column_names(table) if c not in MESSAGE_COLUMNS]
            out[table] = self.rows.filter(F.col("target_table") == table).select(*cols)
        return out

    def _clean(self, table: str) -> DataFrame:
        df = self.validated[table]
        return df.filter(F.col("map_error").isNull() & (F.size("issues") == 0))

    @cached_property
    def accepted_lines(self) -> DataFrame:
        return self._clean(spec.FACT_ORDER_LINE)

    @cached_property
    def accepted_customers(self) -> DataFrame:
        return self._clean(spec.DIM_CUSTOMER)

    def judged_payments(self, with_customers: bool | None = None) -> DataFrame:
        return G.judge_payments(self._clean(spec.FACT_PAYMENT), self.accepted_lines,
                                self.accepted_customers, self.options, with_customers, self.seed)

    @cached_property
    def payments(self) -> DataFrame:
        """Payment rows with their final verdict columns (``guard_issues``), written once as a work table."""
        v = self.validated[spec.FACT_PAYMENT]
        rejected = v.filter(F.col("map_error").isNotNull() | (F.size("issues") > 0)) \
                    .withColumn("guard_issues", _empty_issues())
        judged = self.judged_payments().select(*rejected.columns)
        return self._stage("payments", rejected.unionByName(judged))

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.work_dir}/{name}"
        staged = self._read_staged(path)
        if staged is not None:
            return staged
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def table_rows(self, table: str) -> DataFrame:
        """All mapped rows of a table with ``stage`` and final ``issues``."""
        if table == spec.FACT_PAYMENT:
            df = self.payments
            guard = F.col("guard_issues")
        else:
            df = self.validated[table]
            guard = _empty_issues()
        stage = (F.when(F.col("map_error").isNotNull(), F.lit("map"))
                 .when(F.size("issues") > 0, F.lit("validate"))
                 .when(F.size(guard) > 0, F.lit("guard")))
        issues = F.when(F.size("issues") > 0, F.col("issues")).otherwise(guard)
        return df.withColumn("stage", stage).withColumn("issues", issues) \
                 .withColumn("result", F.when(F.col("stage").isNull(), F.lit("written"))
                             .otherwise(F.lit("dead_lettered")))

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per distinct message: result, stage, target table, issues, error text."""
        cols = ["topic", "partition", "offset", "seq", "timestamp", "key", "value",
                "result", "stage", "target_table", "issues", "error"]
        ev = self.events
        unrouted = ev.filter((F.col("status") != "ok") | F.col("target_table").isNull()).select(
            "topic", "partition", "offset", "seq", "timestamp", "key", "value",
            F.when(F.col("status") == "error", "dead_lettered").otherwise("skipped").alias("result"),
            F.when(F.col("status") == "error", "decode").alias("stage"),
            F.lit(None).cast("string").alias("target_table"),
            _empty_issues().alias("issues"),
            F.col("error"),
        )
        parts = [unrouted]
        for table in spec.STAR_TABLES:
            rows = self.table_rows(table).withColumn("error", F.col("map_error"))
            parts.append(rows.select(*cols))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self._stage("outcomes", out.withColumn("issue_codes", O.issue_codes(F.col("issues"))))

    def message_outcomes(self) -> DataFrame:
        return self.outcomes.select(*O.OUTCOME_COLUMNS)

    def batch_outcomes(self) -> DataFrame:
        return self.outcomes.select("topic", "partition", "offset", "result", "target_table", "issue_codes")

    def written(self, table: str) -> DataFrame:
        """Star rows of written messages, with ``seq``, before key resolution."""
        rows = self.table_rows(table).filter(F.col("result") == "written")
        return rows.select(*spec.column_names(table), "seq")

    def star(self, table: str, with_seq: bool = False) -> DataFrame:
        """The serving table: one row per primary key, the latest arrival winning."""
        key = spec.key_columns(table)
        resolved = latest_by_key(self.written(table), key, "seq")
        cols = spec.column_names(table) + (["seq"] if with_seq else [])
        return resolved.select(*cols)

    def dead_letters(self) -> DataFrame:
        return O.dead_letter_records(self.outcomes, self.options.include_payloads)

    def validation_issues(self) -> DataFrame:
        parts = [self.validated[t] for t in spec.STAR_TABLES]
        cols = ["topic", "partition", "offset", "target_table", "issues", "map_error"]
        out = parts[0].select(*cols)
        for p in parts[1:]:
            out = out.unionByName(p.select(*cols))
        return V.row_validation_issues(out.filter(F.col("map_error").isNull()))


class IngestResult:
    """Where one batch ingest run left its tables."""

    def __init__(self, spark: SparkSession, root: str, pipeline: CdcPipeline | None = None,
                 base: IngestResult | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.store = StarStore(spark, f"{self.root}/star", base.store if base is not None else None)
        self.pipeline = pipeline

    @property
    def outcomes_path(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def dead_letters_path(self) -> str:
        return f"{self.root}/dead_letters"

    def star(self, table: str, with_seq: bool = False) -> DataFrame:
        return self.store.read(table, with_seq=with_seq)

    def stars(self) -> dict[str, DataFrame]:
        return {t: self.star(t) for t in spec.STAR_TABLES}

    def outcomes(self, batch_id: int | None = None) -> DataFrame:
        """Outcomes: coordinates, seq, timestamp, result, stage, target_table, issues, issue_codes.

        A message that a rerun or a replay processed again has one current outcome,
        that of its highest batch. With ``batch_id`` the outcomes are those of that run.
        """
        return self._current(self._stored("outcomes", OUTCOME_DDL), batch_id)

    def dead_letters(self, batch_id: int | None = None) -> DataFrame:
        """Dead-letter records of messages whose current outcome is one, or of one run."""
        return self._current(self._stored("dead_letters/records", DEAD_LETTER_DDL), batch_id)

    def _stored(self, name: str, schema: str) -> DataFrame:
        """All rows of the runs here and of those below."""
        own = None
        if path_exists(self.spark, f"{self.root}/{name}"):
            own = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        if self.base is None:
            return self.spark.createDataFrame([], schema) if own is None else own
        below = self.base._stored(name, schema)
        return below if own is None else below.unionByName(own)

    def _current(self, rows: DataFrame, batch_id: int | None) -> DataFrame:
        if batch_id is not None:
            return rows.filter(F.col("batch_id") == batch_id)
        if self.base is None and len(list_batches(self.spark, self.outcomes_path)) < 2:
            return rows
        latest = self._stored("outcomes", OUTCOME_DDL).groupBy(*COORDINATES).agg(
            F.max("batch_id").alias("batch_id"))
        return rows.join(latest, [*COORDINATES, "batch_id"], "left_semi")


def run_batch_ingest(log: DataFrame | None, out_root: str, options: spec.IngestOptions | None = None,
                     batch_id: int | None = None, messages: DataFrame | None = None,
                     base: IngestResult | None = None, work_dir: str | None = None,
                     pipeline: CdcPipeline | None = None) -> IngestResult:
    """Runs the whole batch pipeline and writes its tables under ``out_root``.

    Writes the seven serving tables (one new batch), the outcome table (one row
    per distinct message), the dead-letter records (Parquet) and their published
    JSON documents. Running again on the same input, with the same batch id or a
    new one, leaves the current tables and outcomes as they were. Work tables go to a
    new folder for each run; pass ``work_dir`` to go on with those of an unfinished one, or a
    ``pipeline`` that shares them with another run.
    """
    spark = pipeline.spark if pipeline else (log if log is not None else messages).sparkSession
    out_root = out_root.rstrip("/")
    result = IngestResult(spark, out_root, base=base)
    if batch_id is None:
        batch_id = result.store.next_batch_id()
    pipeline = pipeline or CdcPipeline(log, options, work_dir=work_dir or f"{out_root}/_work/{uuid.uuid4().hex}",
                                       messages=messages)
    result.pipeline = pipeline
    for table in spec.STAR_TABLES:
        result.store.write_batch(table, pipeline.star(table, with_seq=True), batch_id)
    write_outcomes(pipeline, result, batch_id)
    return result


def replay_topics(log: DataFrame, out_root: str, topics: list[str], max_messages: int | None = None,
                  options: spec.IngestOptions | None = None, base: IngestResult | None = None) -> DataFrame:
    """Reprocesses chosen topics from the earliest offset into existing serving tables.

    Topics are selected before anything is decoded; guardrail state starts empty.
    The replay is written as a new, higher batch, so its rows replace rows of the
    same primary key. With ``base``, the existing tables are another build's and
    the replay is layered over them in ``out_root``, leaving the base untouched.
    Returns the replayed messages' outcomes.
    """
    if not topics:
        raise ValueError("a replay needs at least one topic")
    messages = distinct_messages(select_topics(log, topics=topics))
    if max_messages is not None:
        messages = first_messages(messages, max_messages)
    result = IngestResult(log.sparkSession, out_root, base=base)
    batch_id = result.store.next_batch_id()
    run_batch_ingest(None, out_root, options, batch_id=batch_id, messages=messages, base=base)
    return result.outcomes(batch_id).select("topic", "partition", "offset", "result", "target_table", "issue_codes")


def write_outcomes(pipeline: CdcPipeline, result: IngestResult, batch_id: int) -> None:
    outcomes = pipeline.outcomes.select(
        "topic", "partition", "offset", "seq", "timestamp", "result", "stage", "target_table", "issues", "issue_codes")
    # A batch's folder is replaced whole, so a rerun on less input leaves nothing of the earlier one.
    for rows, path in ((outcomes, result.outcomes_path), (pipeline.dead_letters(), f"{result.dead_letters_path}/records")):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{path}/batch_id={batch_id}"))
    published = O.dead_letter_json(result.dead_letters(batch_id).drop("batch_id"),
                                   pipeline.options.include_payloads)
    published.select("value").write.mode("overwrite").text(f"{result.dead_letters_path}/published/batch_id={batch_id}")
