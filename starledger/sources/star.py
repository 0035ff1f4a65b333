"""The serving store: star tables on plain Parquet, written in batches.

Layout: ``<root>/<table>/batch_id=<n>/<partition>=<v>/part-*.parquet``. Fact
tables are partitioned by their day column (orders, payments, refunds) or by a
hash bucket of their leading key (inventory by product, support by customer),
so that day and key filters prune files. Each ingest run or micro-batch writes
its own ``batch_id`` directory as a whole, so rerunning a batch, on less input
too, replaces exactly its own output.

Readers resolve a table to one row per primary key: the highest batch id wins,
then the latest arrival within it. A table with a single batch is already
resolved, and is read without that aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import spec
from starledger.operators.upsert import latest_by_key

BUCKETS = 64

SEQ_TYPE = "struct<ts:timestamp,topic:string,partition:int,offset:bigint>"

# Physical partition column of each table (besides batch_id).
PARTITIONS = {
    spec.DIM_CUSTOMER: None,
    spec.DIM_PRODUCT: None,
    spec.FACT_ORDER_LINE: "order_day",
    spec.FACT_PAYMENT: "payment_day",
    spec.FACT_REFUND: "refund_day",
    spec.FACT_INVENTORY: "product_bucket",
    spec.FACT_SUPPORT: "customer_bucket",
}

_BUCKET_SOURCE = {"product_bucket": "product_id", "customer_bucket": "customer_id"}


def bucket(c: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_batches(spark: SparkSession, table_path: str) -> list[int]:
    """Batch ids present under a table folder (a metadata listing, no scan)."""
    fs, p = _hadoop_fs(spark, table_path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


class StarStore:
    """Star tables under one root folder, optionally layered over a read-only base store.

    A layered store reads the base's batches and its own, and numbers its own
    batches above the base's; writes go to its own folder only. That lets a
    replay or repair add batches on top of existing tables without copying them.
    ``batch_offset`` shifts this store's own batch ids when read, so an existing
    build can be layered above an earlier one.
    """

    def __init__(self, spark: SparkSession, root: str, base: StarStore | None = None,
                 batch_offset: int = 0) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.batch_offset = batch_offset

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> str:
        part = PARTITIONS[table]
        cols = spec.ddl(table) + f", seq {SEQ_TYPE}, batch_id int"
        if part in _BUCKET_SOURCE:
            cols += f", {part} int"
        return cols

    def write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Writes one batch of resolved rows (table columns plus ``seq``), in place of all it held before."""
        part = PARTITIONS[table]
        df = rows
        if part in _BUCKET_SOURCE:
            df = df.withColumn(part, bucket(F.col(_BUCKET_SOURCE[part])))
        if part:
            # Few files per partition value; adaptive execution splits a hot day or bucket.
            df = df.hint("rebalance", part)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
           .partitionBy(*([part] if part else [])).parquet(f"{self.path(table)}/batch_id={batch_id}"))

    def own_batches(self, table: str) -> list[int]:
        return [b + self.batch_offset for b in list_batches(self.spark, self.path(table))]

    def batches(self, table: str) -> list[int]:
        base = self.base.batches(table) if self.base is not None else []
        return sorted(set(base) | set(self.own_batches(table)))

    def raw(self, table: str) -> DataFrame:
        """Every stored row of every batch, with ``seq`` and ``batch_id``."""
        parts = []
        if self.base is not None and self.base.batches(table):
            parts.append(self.base.raw(table))
        if self.own_batches(table):
            own = self.spark.read.schema(self.schema(table)).parquet(self.path(table))
            if self.batch_offset:
                own = own.withColumn("batch_id", F.col("batch_id") + F.lit(self.batch_offset))
            parts.append(own)
        if not parts:
            return self.spark.createDataFrame([], self.schema(table))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self, table: str, with_seq: bool = False) -> DataFrame:
        """The current table: one row per primary key (highest batch, then latest arrival)."""
        cols = spec.column_names(table) + (["seq"] if with_seq else [])
        raw = self.raw(table)
        if len(self.batches(table)) > 1:
            raw = latest_by_key(raw.select(*spec.column_names(table), "seq", "batch_id"),
                                spec.key_columns(table), ["batch_id", "seq"])
        return raw.select(*cols)

    def next_batch_id(self) -> int:
        ids = [b for t in spec.STAR_TABLES for b in self.batches(t)]
        if self.base is not None:
            ids += [b for t in spec.STAR_TABLES for b in self.base.batches(t)]
        return (max(ids) + 1) if ids else 0


def read_star_current(store: StarStore, table: str) -> DataFrame:
    """A serving table resolved to one row per primary key, as ``(table_name, primary_key, row_json)``.

    ``primary_key`` holds the key values as text in key order; ``row_json`` all
    columns of the winning row.
    """
    key = spec.key_columns(table)
    df = store.read(table)
    return df.select(F.lit(table).alias("table_name"),
                     F.array(*[F.col(k).cast("string") for k in key]).alias("primary_key"),
                     F.to_json(F.struct(*spec.column_names(table)), {"ignoreNullFields": "false"}).alias("row_json"))
