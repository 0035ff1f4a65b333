"""Serving tables are built when they are first read."""

from pyspark.sql import functions as F

from starledger import spec, warehouse
from starledger.plans.ingest import run_batch_ingest
from starledger.sources.star import path_exists
from tests.cdc_builder import LogBuilder, envelope, order_item, payment


def _log(spark, path):
    b = LogBuilder()
    b.add("order_items", envelope("order_items", order_item("i-1", "o-1", quantity=1, price=1000), lsn=1))
    b.add("payments", envelope("payments", payment("p-1", "o-1", amount=900), pos=1))
    b.frame(spark).write.parquet(path)


def test_only_the_tables_that_are_read_get_built(spark, tmp_root):
    _log(spark, f"{tmp_root}/log")
    build = warehouse.ingested(spark, f"{tmp_root}/log")
    assert build.pipeline.messages.count() == 2
    assert not path_exists(spark, build.root + "/star")
    assert build.star(spec.FACT_ORDER_LINE).count() == 1
    assert not path_exists(spark, build.store.path(spec.FACT_PAYMENT)) and not path_exists(spark, build.outcomes_path)
    assert build.outcomes().count() == 2
    assert build.star(spec.FACT_PAYMENT).count() == 1


def test_a_run_over_the_first_messages_shares_their_rows(spark, tmp_root):
    _log(spark, f"{tmp_root}/log")
    whole = warehouse.ingested(spark, f"{tmp_root}/log").pipeline
    first = whole.messages.agg(F.min("timestamp")).scalar()
    result = run_batch_ingest(None, f"{tmp_root}/out", pipeline=whole.until(first, f"{tmp_root}/work"))
    assert result.outcomes().count() == whole.messages.where(F.col("timestamp") <= first).count()
    assert not path_exists(spark, f"{tmp_root}/work/rows")
