"""Reading the change log: the message-bus dump, as a batch or as a stream.

Every message carries its bus coordinates ``(topic, partition, offset)``; a
redelivered message repeats them, so they identify a message. Arrival order is
``(timestamp, topic, partition, offset)`` and is carried as one orderable struct
column, ``seq``, through every downstream table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import work_path
from starledger.sources.star import _hadoop_fs

CHANGE_LOG_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, "
    "timestamp timestamp, timestamp_type int"
)

COORDINATES = ["topic", "partition", "offset"]
SEQ_TYPE = "struct<ts:timestamp,topic:string,partition:int,offset:bigint>"

#: Redelivered copies whose places in the files are sent to every executor, some 100 bytes each.
MOST_COPIES = 1_000_000

#: Spans of 32,768 offsets whose bitmaps are sent to every executor, 4 KB each.
MOST_SPANS = 16_384


def arrival_order() -> Column:
    """The arrival-order key, orderable as one value."""
    return F.struct(
        F.col("timestamp").alias("ts"),
        F.col("topic").alias("topic"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
    )


def read_change_log(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    topic_prefix: str | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reads a Parquet dump of the change log with an explicit schema.

    ``topics`` / ``topic_prefix`` select topics before anything is parsed; the
    filter reaches the Parquet scan as a pushed predicate.
    """
    if streaming:
        reader = spark.readStream.schema(CHANGE_LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, _, name = path.rstrip("/").rpartition("/")
        fs, p = _hadoop_fs(spark, path)
        if fs.exists(p) and fs.getFileStatus(p).isFile():
            # A stream reads folders, so a single file is picked out of its own.
            df = reader.option("pathGlobFilter", name).parquet(folder)
        else:
            df = reader.parquet(path)
    else:
        df = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path)
    return select_topics(df, topics, topic_prefix)


def select_topics(df: DataFrame, topics: Iterable[str] | None = None,
                  topic_prefix: str | None = None) -> DataFrame:
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    if topic_prefix is not None:
        df = df.filter(F.col("topic").startswith(topic_prefix))
    return df


def _resolves(df: DataFrame, c: Column) -> bool:
    try:
        return bool(df.select(c).columns)
    except AnalysisException:
        return False


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message: redelivered copies (equal coordinates) count once.

    Copies are byte-identical, so any one of them may stand for the message. Over files,
    copies are found from the coordinates alone and left out where they stand, so payloads
    are neither shuffled nor sorted. Other input, such as a micro-batch or a union of logs, and
    a log with more than ``MOST_COPIES`` copies is grouped by coordinates as it is.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    if log.inputFiles() and _resolves(log, place):
        places = log.select(*COORDINATES, place.alias("place")).groupBy(*COORDINATES).agg(
            F.collect_list("place").alias("places")).where(F.size("places") > 1)
        path = work_path(log.sparkSession, "message-copies")
        places.select(F.explode(F.expr("slice(array_sort(places), 2, size(places) - 1)")).alias("copy")).select(
            "copy.*").write.parquet(path)
        copies = log.sparkSession.read.schema("file string, row bigint").parquet(path)
        if copies.count() <= MOST_COPIES:
            placed = log.select("*", place.alias("place"))
            once = placed.join(F.broadcast(copies), (F.col("place.file") == F.col("file")) & (F.col("place.row") == F.col("row")),
                               "left_anti")
            return once.drop("place").withColumn("seq", arrival_order())
    return log.dropDuplicates(COORDINATES).withColumn("seq", arrival_order())


def messages_at(messages: DataFrame, places: DataFrame) -> DataFrame:
    """The ``messages`` whose coordinates are among ``places``.

    Offsets of a partition are nearly gapless, so the wanted ones are sent to the messages as bitmaps,
    one bit each. Whole messages stay where they are, however many are wanted.
    """
    span, at = F.shiftright("offset", 15), F.col("offset").bitwiseAND(F.lit(32_767))
    path = work_path(messages.sparkSession, "wanted-offsets")
    places.groupBy("topic", "partition", span.alias("span")).agg(F.bitmap_construct_agg(at).alias("wanted")).write.parquet(path)
    wanted = messages.sparkSession.read.schema("topic string, partition int, span bigint, wanted binary").parquet(path)
    if wanted.count() <= MOST_SPANS:
        wanted = F.broadcast(wanted)
    byte = F.conv(F.hex(F.substring("wanted", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = messages.withColumn("span", span).join(wanted, ["topic", "partition", "span"])
    return found.where(F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1).select(*messages.columns)


def first_messages(messages: DataFrame, n: int) -> DataFrame:
    """The first ``n`` of distinct ``messages`` in arrival order.

    Arrival positions are sorted in parts over all tasks; the parts' sizes tell in which one the
    last wanted position stands. Whole messages stay where they are and are only filtered.
    """
    if n <= 0:
        return messages.limit(0)
    spark, path = messages.sparkSession, work_path(messages.sparkSession, "arrivals")
    # An id's high bits number the sorted part, its low 33 bits the position in it.
    messages.select("seq").repartitionByRange("seq").sortWithinPartitions("seq").select(
        "seq", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    arrivals = spark.read.schema(f"seq {SEQ_TYPE}, id bigint").parquet(path)
    part = F.shiftright("id", 33)
    before = 0
    for row in arrivals.groupBy(part.alias("part")).count().orderBy("part").collect():
        if before + row["count"] >= n:
            last = arrivals.where(F.col("id") == (row.part << 33) + n - before - 1).select("seq")
            return messages.where(F.col("seq") <= last.scalar())
        before += row["count"]
    return messages


def read_kafka_change_log(spark: SparkSession, options: dict[str, str], streaming: bool = False) -> DataFrame:
    """Reads the change log straight from Kafka (requires the Spark Kafka connector).

    ``options`` are the connector's options (``kafka.bootstrap.servers``,
    ``subscribe`` or ``subscribePattern``, security settings). Reads start at the
    earliest offsets and see committed records only, as a replay needs. The
    result has the change-log columns, so every operator works on it unchanged.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("startingOffsets", "earliest")
          .option("kafka.isolation.level", "read_committed").options(**options).load())
    return df.select("topic", "partition", "offset", "key", "value", "timestamp",
                     F.col("timestampType").alias("timestamp_type"))
