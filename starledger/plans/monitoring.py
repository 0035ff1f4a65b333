"""Pipeline metrics and alerting as table queries.

Process counters become aggregates over the outcome table; scraped monitoring
samples become time-series queries: counter increases with reset handling,
sliding and tumbling windows aligned to the Unix epoch, and sustained alert
conditions found as unbroken runs (gaps and islands) per series.

Windows over samples partition by series. A series is one metric of one
instance, so its samples arrive at the scrape rate and a task holds one
series' history, however many series there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.times import epoch_instant


def processing_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("topic").agg(
        F.count_if(F.col("result").isin("written", "skipped")).alias("success_messages"),
        F.count_if(F.col("result") == "written").alias("rows_written"),
        F.count_if(F.col("result") == "dead_lettered").alias("dlq_messages"))


def _rejected(outcomes: DataFrame) -> Column:
    return (F.col("result") == "dead_lettered") & F.col("stage").isin("validate", "guard")


def reject_counts(outcomes: DataFrame) -> DataFrame:
    return (outcomes.filter(_rejected(outcomes))
            .select("topic", "target_table", F.explode("issue_codes").alias("code"))
            .groupBy("topic", "target_table", "code").agg(F.count(F.lit(1)).alias("rejects")))


def windowed_rates(outcomes: DataFrame, window: str = "5 minutes", slide: str = "1 minute",
                   window_seconds: int = 300) -> DataFrame:
    """Messages, dead letters and rejects per sliding window of broker time."""
    w = F.window("timestamp", window, slide)
    return (outcomes.groupBy(w.alias("w")).agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("result") == "dead_lettered").alias("dead_letters"),
                F.coalesce(F.sum(F.when(_rejected(outcomes), F.size("issue_codes"))), F.lit(0)).cast("bigint")
                .alias("rejects"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", (F.col("messages") / float(window_seconds)).alias("messages_per_second"),
                    "dead_letters", "rejects"))


def _series_key() -> Column:
    return F.concat_ws("|", F.col("metric"), F.col("job"), F.col("instance"), F.to_json(F.col("labels")))


def clean_samples(samples: DataFrame) -> DataFrame:
    """Scrape rows counted once per (series, time), NaN values dropped."""
    return (samples.filter(~F.isnan("value") & F.col("value").isNotNull())
            .withColumn("series", _series_key())
            .dropDuplicates(["series", "sample_ts"]))


def counter_increases(samples: DataFrame) -> DataFrame:
    """Per consecutive pair of a counter series: the increase (the later value after a reset)."""
    w = Window.partitionBy("series").orderBy("sample_ts")
    prev = F.lag("value").over(w)
    return samples.withColumn("_prev", prev).filter(F.col("_prev").isNotNull()).withColumn(
        "increase", F.when(F.col("value") < F.col("_prev"), F.col("value"))
        .otherwise(F.col("value") - F.col("_prev"))).drop("_prev")


# Write count, total, maximum and mean per instance and five-minute window, from counters with resets.
WRITE_LATENCY_SQL = """
WITH s AS (
  SELECT DISTINCT metric, job, instance, to_json(labels) AS labels, sample_ts, value
  FROM metric_samples
  WHERE metric IN ('transformer_write_latency_seconds_count', 'transformer_write_latency_seconds_sum',
                   'transformer_write_latency_seconds_max')
    AND value IS NOT NULL AND NOT isnan(value)
), w AS (
  SELECT *, CAST(to_timestamp(floor(epoch(sample_ts) / 300) * 300) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start
  FROM s
), pairs AS (
  SELECT metric, instance, window_start, value,
         lag(value) OVER (PARTITION BY metric, job, instance, labels ORDER BY sample_ts) AS prev
  FROM w WHERE metric <> 'transformer_write_latency_seconds_max'
), inc AS (
  SELECT instance, window_start,
         sum(CASE WHEN metric LIKE '%_count' THEN CASE WHEN value < prev THEN value ELSE value - prev END END) AS writes,
         sum(CASE WHEN metric LIKE '%_sum' THEN CASE WHEN value < prev THEN value ELSE value - prev END END) AS secs,
         count(CASE WHEN metric LIKE '%_count' THEN 1 END) AS n_pairs
  FROM pairs WHERE prev IS NOT NULL GROUP BY instance, window_start
), mx AS (
  SELECT instance, window_start, max(value) AS max_seconds
  FROM w WHERE metric = 'transformer_write_latency_seconds_max' GROUP BY instance, window_start
), j AS (
  SELECT coalesce(inc.instance, mx.instance) AS instance, coalesce(inc.window_start, mx.window_start) AS window_start,
         coalesce(inc.writes, 0.0) AS writes, coalesce(inc.secs, 0.0) AS write_seconds, mx.max_seconds,
         coalesce(inc.n_pairs, 0) AS n_pairs
  FROM inc FULL OUTER JOIN mx ON inc.instance = mx.instance AND inc.window_start = mx.window_start
)
SELECT instance, window_start, writes, write_seconds, max_seconds,
       CASE WHEN writes <> 0 THEN write_seconds / writes END AS mean_seconds
FROM j WHERE n_pairs > 0 OR max_seconds IS NOT NULL
"""


def write_latency(samples: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Write count, total, max and mean time per instance and tumbling window."""
    base = "transformer_write_latency_seconds"
    s = clean_samples(samples.filter(F.col("metric").isin(f"{base}_count", f"{base}_sum", f"{base}_max")))
    inc = counter_increases(s.filter(F.col("metric").isin(f"{base}_count", f"{base}_sum")))
    inc = inc.select("instance", F.window("sample_ts", window).alias("w"), "metric", "increase")
    counters = inc.groupBy("instance", "w").agg(
        F.sum(F.when(F.col("metric") == f"{base}_count", F.col("increase"))).alias("writes"),
        F.sum(F.when(F.col("metric") == f"{base}_sum", F.col("increase"))).alias("write_seconds"),
        F.count_if(F.col("metric") == f"{base}_count").alias("_pairs"))
    maxes = s.filter(F.col("metric") == f"{base}_max").groupBy(
        "instance", F.window("sample_ts", window).alias("w")).agg(F.max("value").alias("max_seconds"))
    j = counters.join(maxes, ["instance", "w"], "full").filter(
        (F.coalesce(F.col("_pairs"), F.lit(0)) > 0) | F.col("max_seconds").isNotNull())
    writes = F.coalesce(F.col("writes"), F.lit(0.0))
    seconds = F.coalesce(F.col("write_seconds"), F.lit(0.0))
    return j.select("instance", F.col("w.start").alias("window_start"), writes.alias("writes"),
                    seconds.alias("write_seconds"), "max_seconds",
                    F.when(writes != 0, seconds / writes).alias("mean_seconds"))


def source_lag(events: DataFrame, window: str = "5 minutes", limit_ms: int = 60_000) -> DataFrame:
    """Worst capture lag (capture time minus source commit time) per connector and window."""
    ev = events.filter((F.col("status") == "ok") & F.col("numeric_times") & (F.col("capture_ms") != 0)
                       & epoch_instant(F.col("source_ms")).isNotNull())
    ev = ev.select(F.split("topic", r"\.")[3].alias("connector"),
                   (F.col("capture_ms") - F.col("source_ms")).alias("lag_ms"),
                   F.window(epoch_instant(F.col("source_ms")), window).alias("w"))
    return ev.groupBy("connector", "w").agg(F.max("lag_ms").alias("max_lag_ms"),
                                            F.count(F.lit(1)).alias("messages")) \
             .select("connector", F.col("w.start").alias("window_start"), "max_lag_ms", "messages",
                     (F.col("max_lag_ms") > limit_ms).alias("over_limit"))


# Lag of each consumer group per topic, from log end offsets and latest commits.
CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_log GROUP BY topic, "partition"
), commits AS (
  SELECT DISTINCT * FROM consumer_commits
), latest AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed
  FROM commits GROUP BY group_id, topic, "partition"
), grid AS (
  SELECT g.group_id, e.topic, e."partition", e.end_offset
  FROM (SELECT DISTINCT group_id, topic FROM commits) g JOIN ends e ON e.topic = g.topic
), lags AS (
  SELECT grid.group_id, grid.topic,
         greatest(grid.end_offset - coalesce(l.committed, 0), 0) AS plag
  FROM grid LEFT JOIN latest l
    ON l.group_id = grid.group_id AND l.topic = grid.topic AND l."partition" = grid."partition"
)
SELECT group_id, topic, CAST(sum(plag) AS BIGINT) AS lag, count(*) AS partitions,
       CAST(max(plag) AS BIGINT) AS max_partition_lag
FROM lags GROUP BY group_id, topic
"""


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Records each consumer group still has to read, per topic."""
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    c = commits.dropDuplicates()
    latest = c.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed"))
    groups = c.select("group_id", "topic").distinct()
    grid = groups.join(ends, "topic").join(latest, ["group_id", "topic", "partition"], "left")
    lag = F.greatest(F.col("end_offset") - F.coalesce(F.col("committed"), F.lit(0)), F.lit(0))
    return grid.withColumn("plag", lag).groupBy("group_id", "topic").agg(
        F.sum("plag").cast("bigint").alias("lag"), F.count(F.lit(1)).alias("partitions"),
        F.max("plag").cast("bigint").alias("max_partition_lag"))


#: Offsets that one key of the join between messages and commits covers.
OFFSET_RANGE = 4096


def delivery_delay(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How long messages waited until each consumer group had read them, per topic and day of arrival.

    A message counts as read at the group's first commit beyond its offset, also when later commits
    fall back. Commits become ranges of newly read offsets, cut into pieces of ``OFFSET_RANGE``, so
    messages meet only the commit that read them and a busy partition spreads over many tasks.
    """
    source = ["topic", "partition"]
    earlier = Window.partitionBy("group_id", *source).orderBy("committed_at", "committed_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    ends = messages.groupBy(*source).agg((F.max("offset") + 1).alias("end"))
    first = commits.groupBy("group_id", *source, "committed_offset").agg(F.min("committed_at").alias("committed_at"))
    steps = first.withColumn("begin", F.coalesce(F.max("committed_offset").over(earlier), F.lit(0))).join(ends, source).withColumn(
        "end", F.least("committed_offset", "end")).where("begin < end")
    pieces = steps.select("group_id", *source, "committed_at", "begin", "end", F.explode(F.sequence(
        F.expr(f"begin div {OFFSET_RANGE}"), F.expr(f"(end - 1) div {OFFSET_RANGE}"))).alias("piece"))
    day = F.to_date("timestamp").alias("day")
    sent = messages.select(*source, "offset", "timestamp", day, F.expr(f"offset div {OFFSET_RANGE}").alias("piece"))
    waited = F.greatest(F.lit(0), F.expr("(unix_micros(committed_at) - unix_micros(timestamp)) div 1000"))
    key = ["group_id", "topic", "day"]
    delays = sent.join(pieces, [*source, "piece"]).where("offset >= begin and offset < end").groupBy(
        *key, waited.alias("ms")).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*key)
    ranked = delays.withColumn("total", F.sum("n").over(group)).withColumn("upto", F.sum("n").over(group.orderBy("ms")))
    read = ranked.groupBy(*key).agg(
        F.sum("n").alias("delivered"), F.min(F.when(F.col("upto") * 100 >= F.col("total") * 50, F.col("ms"))).alias("median_ms"),
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * 95, F.col("ms"))).alias("p95_ms"), F.max("ms").alias("max_ms"))
    counts = messages.groupBy("topic", day).agg(F.count("*").alias("messages")).join(
        commits.select("group_id", "topic").distinct(), "topic")
    return counts.join(read, key, "left").select(
        *key, "messages", (F.col("messages") - F.coalesce("delivered", F.lit(0))).alias("undelivered"), "median_ms", "p95_ms", "max_ms")


# --- Alerts ---------------------------------------------------------------------------------

@dataclass(frozen=True)
class AlertRule:
    name: str
    metric: str
    kind: str  # "gauge", "increase", "age" or "mean" (of a counter pair <metric>_sum and <metric>_count)
    op: str  # ">" or "=="
    threshold: float
    hold_seconds: int
    label: tuple[str, str] | None = None
    group_by: str | None = None  # label whose series are summed ("sum") or maxed ("max")
    combine: str | None = None


ALERT_RULES = (
    AlertRule("snapshot_stale", "pipeline_snapshot_generated_at_seconds", "age", ">", 300, 120),
    AlertRule("no_order_line_facts", "pipeline_summary_value", "gauge", "==", 0, 600, ("metric", "orderLines")),
    AlertRule("data_quality_failed", "data_quality_overall_status", "gauge", "==", 1, 60, ("status", "fail")),
    AlertRule("data_quality_warning", "data_quality_overall_status", "gauge", "==", 1, 300, ("status", "warn")),
    AlertRule("dead_letter_growth", "transformer_dlq_records_total", "increase", ">", 0, 0),
    AlertRule("validation_reject_growth", "transformer_validation_rejects_total", "increase", ">", 0, 0),
    AlertRule("write_latency_high", "transformer_write_latency_seconds", "mean", ">", 1, 300),
    AlertRule("consumer_lag_high", "consumergroup_lag", "gauge", ">", 1000, 300,
              group_by="consumergroup", combine="sum"),
    AlertRule("source_lag_high", "debezium_source_lag_milliseconds", "gauge", ">", 60_000, 300,
              group_by="connector", combine="max"),
)


def _label(name: str) -> Column:
    return F.element_at(F.map_from_entries(F.col("labels")), name)


def _rule_values(samples: DataFrame, rule: AlertRule, window_seconds: int = 300) -> DataFrame:
    """``(alert, series, ts, holds)`` per evaluation instant of one rule."""
    metrics = [f"{rule.metric}_sum", f"{rule.metric}_count"] if rule.kind == "mean" else [rule.metric]
    s = samples.filter(F.col("metric").isin(metrics))
    if rule.label is not None:
        s = s.filter(_label(rule.label[0]) == rule.label[1])
    if rule.kind == "increase":
        inc = counter_increases(s)
        secs = F.col("sample_ts").cast("long")
        w = Window.partitionBy("series").orderBy(secs).rangeBetween(-window_seconds, 0)
        vals = inc.select("series", "sample_ts", F.sum("increase").over(w).alias("v"))
    elif rule.kind == "mean":
        inc = counter_increases(s).withColumn("is_count", F.col("metric").endswith("_count"))
        inc = inc.withColumn("metric", F.lit(rule.metric)).withColumn("series", _series_key())
        w = Window.partitionBy("series").orderBy(F.col("sample_ts").cast("long")).rangeBetween(-window_seconds, 0)
        total, count = (F.sum(F.when(F.col("is_count") == c, F.col("increase"))).over(w) for c in (False, True))
        vals = inc.select("series", "sample_ts", "is_count", F.try_divide(total, count).alias("v")).filter("is_count")
    elif rule.kind == "age":
        vals = s.select("series", "sample_ts",
                        (F.col("sample_ts").cast("long") - F.col("value")).alias("v"))
    elif rule.group_by is not None:
        g = _label(rule.group_by)
        minute = F.date_trunc("minute", "sample_ts")
        per = s.groupBy(g.alias("grp"), F.col("instance"), minute.alias("sample_ts")).agg(F.max("value").alias("v"))
        agg = F.sum("v") if rule.combine == "sum" else F.max("v")
        vals = per.groupBy("grp", "sample_ts").agg(agg.alias("v")).select(
            F.concat_ws("=", F.lit(rule.group_by), F.col("grp")).alias("series"), "sample_ts", "v")
    else:
        vals = s.select("series", "sample_ts", F.col("value").alias("v"))
    holds = (F.col("v") > rule.threshold) if rule.op == ">" else (F.col("v") == rule.threshold)
    return vals.select(F.lit(rule.name).alias("alert"), F.lit(rule.hold_seconds).alias("hold_seconds"),
                       "series", "sample_ts", F.coalesce(holds, F.lit(False)).alias("holds"))


def alert_evaluation(samples: DataFrame, rules: tuple[AlertRule, ...] = ALERT_RULES,
                     stale_seconds: int = 300) -> DataFrame:
    """Each alert firing: the series, when its condition started holding, when the alert fired
    (after holding for the rule's duration) and the last instant it still held.

    A run of samples holding the condition ends when a sample does not hold it,
    or when the series goes unscraped for more than ``stale_seconds``.
    """
    clean = clean_samples(samples)
    vals = None
    for r in rules:
        v = _rule_values(clean, r)
        vals = v if vals is None else vals.unionByName(v)
    w = Window.partitionBy("alert", "series").orderBy("sample_ts")
    gap = F.col("sample_ts").cast("long") - F.lag("sample_ts").over(w).cast("long")
    brk = (F.lag("holds", 1, False).over(w) != F.col("holds")) | F.coalesce(gap > stale_seconds, F.lit(False))
    runs = vals.withColumn("_brk", brk.cast("int")) \
               .withColumn("run", F.sum("_brk").over(w)).filter(F.col("holds"))
    per_run = runs.groupBy("alert", "series", "run", "hold_seconds").agg(
        F.min("sample_ts").alias("condition_start"), F.max("sample_ts").alias("last_true"),
        F.count(F.lit(1)).alias("samples"))
    held = F.col("last_true").cast("long") - F.col("condition_start").cast("long")
    fired = per_run.filter(held >= F.col("hold_seconds"))
    return fired.select("alert", "series", "condition_start",
                        (F.col("condition_start") + F.make_interval(secs=F.col("hold_seconds"))).alias("firing_start"),
                        F.col("last_true").alias("firing_end"), "samples")
