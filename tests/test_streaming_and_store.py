"""Streaming equals batch, restarts change nothing, and the store's upsert and replay laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from starledger import jobs, spec
from starledger.operators.upsert import latest_by_key, upsert_dimension, upsert_facts
from starledger.plans.ingest import IngestResult, replay_topics, run_batch_ingest
from starledger.sources.change_log import CHANGE_LOG_SCHEMA, distinct_messages, read_change_log, select_topics
from starledger.sources.star import read_star_current
from starledger.streaming.ingest import StreamingIngest, bounded_ingest, run_stream_ingest
from tests.cdc_builder import LogBuilder, envelope, order_item, payment


def _outcome_rows(df):
    return sorted(tuple(r) for r in df.select("topic", "partition", "offset", "result", "target_table",
                                              "issue_codes").collect())


def _star_rows(result, table):
    return sorted(tuple(r) for r in result.star(table).collect())


def _split_log_files(spark, log, out_dir, files):
    ranked = log.repartitionByRange(files, "timestamp", "topic", "partition", "offset") \
                .withColumn("_slice", F.spark_partition_id())
    ranked.write.mode("overwrite").partitionBy("_slice").parquet(f"{out_dir}/sliced")
    for i in range(files):
        spark.read.schema(CHANGE_LOG_SCHEMA).parquet(f"{out_dir}/sliced/_slice={i}").coalesce(1) \
             .write.mode("append").parquet(f"{out_dir}/log")
    return f"{out_dir}/log"


def test_stream_in_micro_batches_equals_batch(spark, sf001, tmp_root):
    batch = jobs.build(spark, sf001)
    log = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(f"{sf001}/change_log.parquet")
    log_dir = _split_log_files(spark, log, tmp_root, 3)
    result = run_stream_ingest(spark, log_dir, f"{tmp_root}/out", f"{tmp_root}/cp", max_files_per_trigger=1)
    assert _outcome_rows(result.outcomes()) == _outcome_rows(batch.outcomes())
    for t in spec.STAR_TABLES:
        assert _star_rows(result, t) == _star_rows(batch, t), t


def test_replayed_micro_batch_changes_nothing(spark, tmp_root):
    """A micro-batch run twice (a crash after its writes, before its checkpoint) leaves the same tables."""
    b = LogBuilder()
    b.add("order_items", envelope("order_items", order_item("i-1", "o-1", quantity=1, price=1000), lsn=1))
    first = b.frame(spark)
    b.add("payments", envelope("payments", payment("p-1", "o-1", amount=1500), pos=1))
    b.add("payments", envelope("payments", payment("p-2", "o-1", amount=900), pos=2))
    # The second batch also brings back the message of the first.
    second = b.frame(spark)
    sink = StreamingIngest(f"{tmp_root}/out")
    sink.process(first, 0)
    sink.process(second, 1)
    before = _outcome_rows(sink.result(spark).outcomes())
    sink.process(second, 1)
    after = _outcome_rows(sink.result(spark).outcomes())
    assert before == after
    verdicts = {r[2]: r[3] for r in after if r[0].endswith("payments")}
    assert verdicts == {0: "dead_lettered", 1: "written"}
    assert sink.result(spark).star(spec.FACT_PAYMENT).count() == 1


def test_guardrail_state_crosses_micro_batches(spark, tmp_root):
    b = LogBuilder()
    b.add("order_items", envelope("order_items", order_item("i-1", "A", quantity=1, price=500), lsn=1))
    b.add("customers", envelope("customers", {"customer_id": "c-9", "hospital_name": "H", "segment": "s",
                                              "city": "x", "country": "XX"}, lsn=2))
    one = b.frame(spark)
    b.add("order_items", envelope("order_items", order_item("i-1", "B", quantity=1, price=500), op="u", lsn=3))
    k = b.add("payments", envelope("payments", payment("p-1", "A", amount=1, customer="c-9"), pos=1))
    two = b.frame(spark).subtract(one)
    sink = StreamingIngest(f"{tmp_root}/out", spec.IngestOptions(strict_references=True))
    sink.process(one, 0)
    sink.process(two, 1)
    out = {(r.topic, r.partition, r.offset): r for r in sink.result(spark).outcomes().collect()}
    assert list(out[k].issue_codes) == ["payment_amount_exceeds_order_total"]


def test_rerun_with_redelivered_copies_changes_nothing(spark, sf001, tmp_root):
    log = read_change_log(spark, f"{sf001}/change_log.parquet")
    first = run_batch_ingest(log, f"{tmp_root}/a", batch_id=0)
    doubled = log.unionByName(log.limit(500))
    second = run_batch_ingest(doubled, f"{tmp_root}/b", batch_id=0)
    assert _outcome_rows(first.outcomes()) == _outcome_rows(second.outcomes())
    for t in spec.STAR_TABLES:
        assert _star_rows(first, t) == _star_rows(second, t)


def test_replaying_every_topic_leaves_tables_unchanged(spark, sf001, tmp_root):
    build = jobs.build(spark, sf001)
    log = read_change_log(spark, f"{sf001}/change_log.parquet")
    topics = [r.topic for r in log.select("topic").distinct().collect() if r.topic.startswith(spec.CDC_TOPIC_PREFIX)]
    replay_topics(log, f"{tmp_root}/replay", topics, base=build)
    layered = IngestResult(spark, f"{tmp_root}/replay", base=build)
    for t in spec.STAR_TABLES:
        assert _star_rows(layered, t) == _star_rows(build, t), t


def test_bounded_run_takes_the_first_messages(spark, sf001, tmp_root):
    n = 1500
    result = bounded_ingest(spark, f"{sf001}/change_log.parquet", f"{tmp_root}/bounded", max_messages=n)
    got = _outcome_rows(result.outcomes())
    assert len(got) == n
    log = read_change_log(spark, f"{sf001}/change_log.parquet")
    first = distinct_messages(select_topics(log, topic_prefix=spec.CDC_TOPIC_PREFIX)).orderBy("seq").limit(n)
    alone = run_batch_ingest(None, f"{tmp_root}/alone", batch_id=0, messages=first)
    assert got == _outcome_rows(alone.outcomes())


def test_upserts_in_slices_equal_one_upsert(spark, sf001):
    pipeline = jobs.build(spark, sf001).pipeline
    for table, key, fn in ((spec.DIM_CUSTOMER, ["customer_id"], upsert_dimension),
                           (spec.FACT_ORDER_LINE, ["order_day", "fact_id"], upsert_facts)):
        rows = pipeline.written(table)
        cut = rows.agg(F.percentile_approx(F.col("seq.offset"), 0.5)).first()[0]
        early = rows.filter(F.col("seq.offset") <= cut)
        later = rows.filter(F.col("seq.offset") > cut)
        current = latest_by_key(early, key, "seq")
        merged = fn(current, later, key[0] if len(key) == 1 else tuple(key), "seq")
        whole = latest_by_key(rows, key, "seq")
        assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in whole.collect())


def test_current_state_over_two_runs_equals_the_whole_log(spark, sf001, tmp_root):
    log = read_change_log(spark, f"{sf001}/change_log.parquet")
    msgs = distinct_messages(select_topics(log, topic_prefix=spec.CDC_TOPIC_PREFIX))
    cut = msgs.agg(F.max("timestamp")).first()[0]
    run_batch_ingest(None, tmp_root, batch_id=0, messages=msgs.filter(F.col("timestamp") < F.lit(cut)))
    run_batch_ingest(log, tmp_root, batch_id=1)
    layered = IngestResult(spark, tmp_root)
    whole = jobs.build(spark, sf001)
    for t in spec.STAR_TABLES:
        got = sorted(tuple(r) for r in read_star_current(layered.store, t).collect())
        want = sorted(tuple(r) for r in read_star_current(whole.store, t).collect())
        assert got == want, t


def test_a_batch_written_again_with_less_input_keeps_nothing_else(spark, tmp_root):
    b = LogBuilder()
    for day in (1, 2, 3):
        b.add("order_items", envelope("order_items", order_item(f"i-{day}", "o-1", ordered_at=f"2024-03-0{day}T10:00:00Z"), lsn=day))
    log = b.frame(spark)
    log.coalesce(1).write.parquet(f"{tmp_root}/log")
    for n in (None, 1):
        result = bounded_ingest(spark, f"{tmp_root}/log", f"{tmp_root}/out", max_messages=n)
    assert [str(r.order_day) for r in result.star(spec.FACT_ORDER_LINE).collect()] == ["2024-03-01"]
    assert result.outcomes().count() == 1
