"""The ingest plans stay on the JVM and never funnel rows into one partition."""

from __future__ import annotations

import pytest

from starledger import spec
from starledger.operators import guardrails as G
from starledger.plans.ingest import CdcPipeline
from tests.cdc_builder import LogBuilder, envelope, order_item, payment

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "SinglePartition")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipeline(spark, tmp_path_factory):
    b = LogBuilder()
    b.add("order_items", envelope("order_items", order_item("i-1", "o-1"), lsn=1))
    b.add("payments", envelope("payments", payment("p-1", "o-1"), pos=1))
    b.add("customers", envelope("customers", {"customer_id": "c-1", "hospital_name": "H", "segment": "s",
                                              "city": "x", "country": "XX"}, lsn=2))
    return CdcPipeline(b.frame(spark), work_dir=str(tmp_path_factory.mktemp("plans")))


def test_ingest_plans_have_no_python_and_no_single_partition(pipeline):
    frames = [pipeline.events, pipeline.rows, pipeline.outcomes, pipeline.dead_letters(),
              pipeline.judged_payments(with_customers=True), G.running_order_totals(pipeline.accepted_lines)]
    frames += [pipeline.star(t) for t in spec.STAR_TABLES]
    for df in frames:
        plan = _plan(df)
        assert not [w for w in FORBIDDEN if w in plan], plan[:2000]


def test_decode_and_mapping_run_in_generated_code(spark, pipeline):
    from starledger.operators import decode as D
    from starledger.operators import mapping as M
    from starledger.plans.ingest import MESSAGE_COLUMNS

    decoded = D.decode_events(pipeline.messages)
    mapped = M.map_table(pipeline.events, spec.FACT_ORDER_LINE, MESSAGE_COLUMNS)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (decoded, mapped):
            plan = _plan(df)
            assert "*(" in plan, plan[:2000]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
