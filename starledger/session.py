"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that results depend on: dates are taken in UTC, and JSON with repeated
# keys is read (the last value winning) rather than rejected.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only affect speed; applied when the session leaves them unset.
PERFORMANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitioned writes keep one open file per partition value instead of sorting each task.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Row images are read whole, so splitting them into columns costs time when written and again when read.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
    # The JVM interprets methods above this size; plans that would need one run operator by operator, compiled.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Applies the settings results depend on; keeps any performance setting already made."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    for k, v in PERFORMANCE_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Work tables must live on storage every executor shares. Only a local-mode
    session (one machine) without that setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for work tables")
        import tempfile

        root = tempfile.mkdtemp(prefix="starledger-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/starledger/{name}-{uuid.uuid4().hex[:12]}"
