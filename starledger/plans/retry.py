"""A second judgement of dead letters, once the whole log is known."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger import session, spec
from starledger.operators import guardrails as G
from starledger.plans.ingest import CdcPipeline, IngestResult, write_outcomes
from starledger.sources.change_log import COORDINATES, messages_at


def final_state(pipeline: CdcPipeline) -> G.GuardSeed:
    """Order totals and known customers after the last message of a run."""
    lines = pipeline.accepted_lines
    orders = G.order_running_totals(lines).groupBy("order_id").agg(
        F.max_by("running_total", "seq").cast(G.MONEY).alias("order_total_cents"))
    items = lines.where("false").select("order_item_id", "order_id", "gross_amount_cents")
    return G.GuardSeed(items, orders, G.known_customers(pipeline.accepted_customers, lines).select("customer_id"))


class RetryPipeline(CdcPipeline):
    """Judges every message against the given state alone, so none of them changes another's verdict."""

    def judged_payments(self, with_customers: bool | None = None) -> DataFrame:
        return G.judge_payments(self._clean(spec.FACT_PAYMENT), self.accepted_lines.where("false"),
                                self.accepted_customers.where("false"), self.options, with_customers, self.seed)

    @cached_property
    def recovered(self) -> DataFrame:
        return self.outcomes.where(F.col("result") == "written").select(*COORDINATES)


class _Recovered:
    """What a retry writes: the outcomes of the messages that passed. The others stay as they are."""

    def __init__(self, pipeline: RetryPipeline) -> None:
        self.options = pipeline.options
        self.outcomes = pipeline.outcomes.where(F.col("result") == "written")
        self.dead_letters = lambda: pipeline.dead_letters().where("false")


def retry_dead_letters(first: IngestResult, result: IngestResult, options: spec.IngestOptions | None = None) -> DataFrame:
    """Judges the dead letters of ``result`` again and adds the payments that now pass to its tables.

    ``first`` is the run over the whole log, whose messages and final state count; ``result`` may
    be the same, or tables layered over it. Returns a verdict for every message that was a dead
    letter, with the stage at which it failed before.
    """
    spark = first.spark
    before = result.outcomes().where(F.col("result") == "dead_lettered").select(*COORDINATES, F.col("stage").alias("previous_stage"))
    messages = messages_at(first.pipeline.messages, before)
    pipeline = RetryPipeline(None, options, work_dir=session.work_path(spark, "retry"), messages=messages, seed=final_state(first.pipeline))
    # Staged before anything is written: the verdicts depend on the outcomes that the retry replaces.
    verdicts = before.join(pipeline.outcomes.select(*COORDINATES, "result", "stage", "issue_codes"), COORDINATES)
    path = session.work_path(spark, "retry-verdicts")
    verdicts.write.parquet(path)
    if pipeline.recovered.limit(1).count():
        batch_id = result.store.next_batch_id()
        result.store.write_batch(spec.FACT_PAYMENT, pipeline.star(spec.FACT_PAYMENT, with_seq=True), batch_id)
        write_outcomes(_Recovered(pipeline), result, batch_id)
    return spark.read.schema(verdicts.schema).parquet(path)
