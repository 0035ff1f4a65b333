"""A lasting copy of the change log, which takes in only messages that it doesn't hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.change_log import CHANGE_LOG_SCHEMA, COORDINATES
from starledger.sources.star import path_exists

#: Offsets that one bitmap covers.
SPAN = 32_768


class ChangeLogArchive:
    """Every distinct message once, with all its columns as they were sent, in Parquet files under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], CHANGE_LOG_SCHEMA)
        return self.spark.read.schema(CHANGE_LOG_SCHEMA).parquet(self.root)

    def _held(self) -> DataFrame:
        """One bit per offset: which messages of each span of a partition the archive holds."""
        return self.read().groupBy("topic", "partition", F.expr(f"offset div {SPAN}").alias("span")).agg(
            F.bitmap_construct_agg(F.col("offset") % SPAN).alias("held"))

    def add(self, log: DataFrame) -> None:
        """Archives the messages of ``log`` that are missing. Runs of one archive must not overlap in time."""
        at = F.col("offset") % SPAN
        byte = F.conv(F.hex(F.substring(F.col("held"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        spans = log.withColumn("span", F.expr(f"offset div {SPAN}")).join(self._held(), ["topic", "partition", "span"], "left")
        missing = spans.where(F.col("held").isNull() | ((byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int"))) == 0))
        names = [c.split()[0] for c in CHANGE_LOG_SCHEMA.split(", ")]
        missing.select(*names).dropDuplicates(COORDINATES).write.mode("append").parquet(self.root)

    def contents(self) -> DataFrame:
        """Per topic and partition: how many messages are held, from where to where, and how many are missing between."""
        count = F.count("*")
        return self.read().groupBy("topic", "partition").agg(
            count.alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            (F.max("offset") - F.min("offset") + 1 - count).alias("missing_offsets"),
            F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
