"""Serving tables of a change-log input, each built when first read and then reused.

Dashboard, quality and repair jobs read the serving tables a batch ingest wrote,
not the raw log. :func:`ingested` returns the result of the batch ingest of one
change-log input. Each part of it is written the first time it is read and reused
afterwards, so a job waits only for the tables it reads. The build lives under the session's shared checkpoint folder and is keyed by the
input's path, size and modification time, by the ingest options and by the
library's own code, so a changed input, setting or release gets its own build.
"""

from __future__ import annotations

import hashlib
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starledger import session, spec
from starledger.plans.ingest import CdcPipeline, IngestResult, write_outcomes
from starledger.sources.change_log import read_change_log
from starledger.sources.star import StarStore, _hadoop_fs, path_exists

_DONE = "_OUTCOMES_DONE"


def _fingerprint(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_fs(spark, path)
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return f"{status.getPath().toString()}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}"


@cache
def _release() -> str:
    """A digest of the library's source files."""
    here = Path(__file__).parent
    files = sorted(p for part in (".", "functions", "operators", "plans", "sources") for p in (here / part).glob("*.py"))
    return hashlib.sha256(b"".join(p.read_bytes() for p in files)).hexdigest()


def build_root(spark: SparkSession, log_path: str, options: spec.IngestOptions) -> str:
    key = hashlib.sha256(f"{_fingerprint(spark, log_path)}|{options!r}|{_release()}".encode()).hexdigest()[:20]
    return f"{session.checkpoint_root(spark)}/starledger/builds/{key}"


class BuiltStore(StarStore):
    """Serving tables that are written when they are first read."""

    def __init__(self, spark: SparkSession, root: str, pipeline: CdcPipeline) -> None:
        super().__init__(spark, root)
        self.pipeline = pipeline

    def own_batches(self, table: str) -> list[int]:
        if not path_exists(self.spark, f"{self.path(table)}/batch_id=0/_SUCCESS"):
            self.write_batch(table, self.pipeline.star(table, with_seq=True), 0)
        return super().own_batches(table)


class Build(IngestResult):
    """The batch ingest of one change log, each part written when it is first read."""

    def __init__(self, spark: SparkSession, root: str, pipeline: CdcPipeline) -> None:
        super().__init__(spark, root, pipeline)
        self.store = BuiltStore(spark, self.store.root, pipeline)

    def finish(self) -> Build:
        """Writes every part that nothing has read yet."""
        self.stars()
        self.outcomes()
        return self

    def _stored(self, name: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{_DONE}"):
            write_outcomes(self.pipeline, IngestResult(self.spark, self.root), 0)
            fs, p = _hadoop_fs(self.spark, f"{self.root}/{_DONE}")
            fs.create(p, True).close()
        return super()._stored(name, schema)


def ingested(spark: SparkSession, log_path: str, options: spec.IngestOptions | None = None) -> Build:
    """The batch ingest of ``log_path``."""
    session.prepare(spark)
    options = options or spec.IngestOptions()
    root = build_root(spark, log_path, options)
    return Build(spark, root, CdcPipeline(read_change_log(spark, log_path), options, work_dir=f"{root}/_work"))


def pipeline(spark: SparkSession, log_path: str, options: spec.IngestOptions | None = None) -> CdcPipeline:
    """The staged pipeline frames (decoded events, validated rows) of an input."""
    return ingested(spark, log_path, options).pipeline
