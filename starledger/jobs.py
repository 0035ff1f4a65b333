"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

Inputs are Parquet files named after their table (``change_log.parquet``,
``consumer_commits.parquet`` and so on) in the given folder. Jobs that answer
questions about the serving tables read the tables the batch ingest built for
that change log (:mod:`starledger.warehouse`), as a dashboard would; jobs that
explain the ingest itself read its staged frames.

Where a job needs an "as of" instant and none is given, it uses the newest
broker timestamp in the change log, so that ages are measured at the end of the
data rather than against the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import session, spec, warehouse
from starledger.operators import decode as D
from starledger.operators import guardrails as G
from starledger.plans import dashboard as Q
from starledger.plans import quality as C
from starledger.plans import snapshot as S
from starledger.plans.ingest import IngestResult, run_batch_ingest
from starledger.sources.change_log import read_change_log
from starledger.sources.star import StarStore
from starledger.sources.tables import read_table


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def build(spark: SparkSession, sf_dir: str, options: spec.IngestOptions | None = None) -> IngestResult:
    return warehouse.ingested(spark, table_path(sf_dir, "change_log"), options)


def log_end(spark: SparkSession, sf_dir: str) -> Column:
    """Scalar subquery: the newest broker timestamp of the change log."""
    session.prepare(spark)
    return read_change_log(spark, table_path(sf_dir, "change_log")).agg(F.max("timestamp")).scalar()


# --- Ingest ---------------------------------------------------------------------------------

def decode_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.decode_changes(build(spark, sf_dir).pipeline.events)


def cdc_batch_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs the full batch ingest into a fresh folder and returns its outcome table."""
    session.prepare(spark)
    log = read_change_log(spark, table_path(sf_dir, "change_log"))
    result = run_batch_ingest(log, session.work_path(spark, "batch-ingest"))
    return result.outcomes().select("topic", "partition", "offset", "result", "target_table", "issue_codes")


def message_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build(spark, sf_dir).outcomes().select(
        "topic", "partition", "offset", "result", "stage", "target_table", "issue_codes")


def dead_letter_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build(spark, sf_dir).dead_letters().drop("batch_id")


def row_validation_issues(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build(spark, sf_dir).pipeline.validation_issues()


def _star(table: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return build(spark, sf_dir).star(table)
    job.__name__ = table
    job.__doc__ = f"The {table} serving table, one row per primary key."
    return job


dim_customer_current = _star(spec.DIM_CUSTOMER)
dim_product_current = _star(spec.DIM_PRODUCT)
fact_order_lines = _star(spec.FACT_ORDER_LINE)
fact_payments = _star(spec.FACT_PAYMENT)
fact_refunds = _star(spec.FACT_REFUND)
fact_inventory_movements = _star(spec.FACT_INVENTORY)
fact_support_cases = _star(spec.FACT_SUPPORT)


def running_order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return G.running_order_totals(build(spark, sf_dir).pipeline.accepted_lines)


def overpayment_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    judged = build(spark, sf_dir).pipeline.judged_payments(with_customers=False)
    return judged.select("topic", "partition", "offset", "payment_id", "order_id",
                         F.col("known_order_total_cents").try_cast("bigint").alias("known_order_total_cents"), "exceeds")


def reference_guard(spark: SparkSession, sf_dir: str, mode: str = "deferred") -> DataFrame:
    judged = build(spark, sf_dir).pipeline.judged_payments(with_customers=True)
    if mode == "strict":
        codes = F.array_compact(F.array(
            F.when(~F.col("order_known"), F.lit("unknown_order_reference")),
            F.when(~F.col("customer_known"), F.lit("unknown_customer_reference"))))
    else:
        codes = F.array().cast("array<string>")
    return judged.select("topic", "partition", "offset", "payment_id", "order_known", "customer_known",
                         codes.alias("issue_codes"))


# --- Dashboard ------------------------------------------------------------------------------

def revenue_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.revenue_by_day(build(spark, sf_dir).star(spec.FACT_ORDER_LINE))


def payment_health_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = build(spark, sf_dir)
    return Q.payment_health_by_day(b.star(spec.FACT_PAYMENT), b.star(spec.FACT_REFUND))


def support_risk_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.support_risk_by_day(build(spark, sf_dir).star(spec.FACT_SUPPORT))


def support_risk_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.support_risk_by_customer(build(spark, sf_dir).star(spec.FACT_SUPPORT))


def order_to_cash(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = build(spark, sf_dir)
    return Q.order_to_cash(b.star(spec.FACT_ORDER_LINE), b.star(spec.FACT_PAYMENT))


def top_open_orders(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    b = build(spark, sf_dir)
    return Q.top_open_orders(Q.order_to_cash(b.star(spec.FACT_ORDER_LINE), b.star(spec.FACT_PAYMENT),
                                             ordered=False), n)


def inventory_movement_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = build(spark, sf_dir)
    return Q.inventory_movement_by_product(b.star(spec.FACT_INVENTORY), b.star(spec.DIM_PRODUCT))


def dashboard_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    b = build(spark, sf_dir)
    return Q.dashboard_summary(b.star(spec.FACT_ORDER_LINE), b.star(spec.FACT_PAYMENT),
                               b.star(spec.FACT_REFUND), b.star(spec.FACT_SUPPORT))


# --- Quality --------------------------------------------------------------------------------

def _results(b: IngestResult) -> dict[str, DataFrame]:
    return S.result_sets(b.stars())


def quality_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.quality_findings(build(spark, sf_dir).stars())


def check_queries_ok(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, errors = S.write_result_sets(spark, _results(build(spark, sf_dir)), session.work_path(spark, "result-sets"))
    return C.check_queries_ok(S.error_rows(spark, errors))


def check_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    r = _results(build(spark, sf_dir))
    return C.check_row_counts(r["revenue_by_day"], r["payment_health_by_day"], r["support_risk_by_day"])


def check_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    r = _results(build(spark, sf_dir))
    return C.check_reconciliation(r["revenue_by_day"], r["payment_health_by_day"], r["order_to_cash"])


def check_payment_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.check_payment_amounts(quality_findings(spark, sf_dir))


def check_required_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.check_required_dimensions(quality_findings(spark, sf_dir))


def check_enum_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    return C.check_enum_domains(quality_findings(spark, sf_dir))


def check_quarantine(spark: SparkSession, sf_dir: str, dlq_max: int = 0, quarantine_max: int = 0) -> DataFrame:
    return C.check_quarantine(build(spark, sf_dir).outcomes(), spark, dlq_max, quarantine_max)


def check_freshness(spark: SparkSession, sf_dir: str, as_of: Column | None = None,
                    max_age: int = 86_400) -> DataFrame:
    r = _results(build(spark, sf_dir))
    as_of = log_end(spark, sf_dir) if as_of is None else as_of
    return C.check_freshness([r["revenue_by_day"], r["payment_health_by_day"], r["support_risk_by_day"],
                              r["order_to_cash"]], as_of, max_age)


def _graded(spark: SparkSession, sf_dir: str, as_of: Column, warning_checks: tuple[str, ...]) -> S.GradedState:
    b = build(spark, sf_dir)
    return S.grade(spark, b.stars(), b.outcomes(), as_of, warning_checks)


def quality_report(spark: SparkSession, sf_dir: str, as_of: Column | None = None,
                   warning_checks: tuple[str, ...] = ()) -> DataFrame:
    return _graded(spark, sf_dir, log_end(spark, sf_dir) if as_of is None else as_of, warning_checks).report


def snapshot_quality_gate(spark: SparkSession, sf_dir: str, as_of: Column | None = None,
                          max_age: int = 300, allow_warnings: bool = False) -> DataFrame:
    session.prepare(spark)
    snaps = read_table(spark, table_path(sf_dir, "dashboard_snapshots"), "dashboard_snapshots")
    if as_of is None:
        as_of = snaps.agg(F.max("captured_at")).scalar()
    return C.snapshot_quality_gate(snaps, as_of, max_age, allow_warnings)


def quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    session.prepare(spark)
    return C.quality_metrics(read_table(spark, table_path(sf_dir, "dashboard_snapshots"), "dashboard_snapshots"))


def dashboard_snapshot(spark: SparkSession, sf_dir: str, as_of: Column | None = None,
                       warning_checks: tuple[str, ...] = ()) -> DataFrame:
    """Builds the dashboard snapshot; returns its published document row."""
    as_of = log_end(spark, sf_dir) if as_of is None else as_of
    return _graded(spark, sf_dir, as_of, warning_checks).document(as_of)


# --- Repair and backfill ----------------------------------------------------------------------

def _facts(b: IngestResult, with_seq: bool = False) -> dict[str, DataFrame]:
    return {t: b.star(t, with_seq=with_seq) for t in spec.FACTS}


def dedupe_fact_versions(spark: SparkSession, sf_dir: str, table: str = spec.FACT_ORDER_LINE) -> DataFrame:
    from starledger.operators.repair import dedupe_fact_versions as dedupe

    b = build(spark, sf_dir)
    return dedupe(b.star(table, with_seq=True), spec.BUSINESS_IDS[table]).select(*spec.column_names(table))


def purge_facts(spark: SparkSession, sf_dir: str, prefixes: dict[str, str] | None = None,
                positions: tuple[str, ...] = ()) -> DataFrame:
    """Writes the fact tables without the purged rows to a new folder; returns their keys."""
    from starledger.operators import repair as R

    b = build(spark, sf_dir)
    kept = R.purge_facts(_facts(b, with_seq=True), prefixes or {}, positions)
    out = session.work_path(spark, "purged")
    store = StarStore(spark, out)
    for t, df in kept.items():
        store.write_batch(t, df, 0)
    return R.fact_keys({t: store.read(t) for t in kept})


def purge_by_prefix(spark: SparkSession, sf_dir: str, prefixes: dict[str, str]) -> DataFrame:
    return purge_facts(spark, sf_dir, prefixes=prefixes)


def purge_by_position(spark: SparkSession, sf_dir: str, positions: tuple[str, ...]) -> DataFrame:
    if not positions:
        raise ValueError("purge_by_position needs at least one log position")
    return purge_facts(spark, sf_dir, positions=positions)


def recover_bad_facts(spark: SparkSession, sf_dir: str, prefixes: dict[str, str] | None = None,
                      positions: tuple[str, ...] = (), dry_run: bool = False, skip_gate: bool = False,
                      as_of: Column | None = None) -> DataFrame:
    """Purges polluted facts into a new folder and reports matches and quality around the purge."""
    from starledger.plans.recovery import recover

    return recover(spark, build(spark, sf_dir), prefixes or {}, positions, dry_run, skip_gate,
                   log_end(spark, sf_dir) if as_of is None else as_of)


def backfill_order_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.repair import backfill_order_context as backfill

    return backfill(build(spark, sf_dir).pipeline.events)


def backfill_payment_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.repair import backfill_payment_context as backfill

    return backfill(build(spark, sf_dir).pipeline.events)


# --- Audits ----------------------------------------------------------------------------------

def _contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, table_path(sf_dir, "source_contracts"), "source_contracts")


def audit_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import audit_constraints as audit

    return audit(build(spark, sf_dir).pipeline.events, _contracts(spark, sf_dir))


def audit_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import audit_unique_keys as audit

    return audit(build(spark, sf_dir).pipeline.events, _contracts(spark, sf_dir))


def audit_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import audit_foreign_keys as audit

    return audit(build(spark, sf_dir).pipeline.events)


def audit_ticket_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import audit_ticket_documents as audit

    return audit(build(spark, sf_dir).pipeline.events)


def audit_event_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import audit_event_contracts as audit
    from starledger.sources.change_log import distinct_messages

    session.prepare(spark)
    log = read_change_log(spark, table_path(sf_dir, "change_log"))
    return audit(distinct_messages(log), _contracts(spark, sf_dir))


def audit_contract_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import audit_contract_coverage as audit
    from starledger.sources.change_log import distinct_messages

    session.prepare(spark)
    log = read_change_log(spark, table_path(sf_dir, "change_log"))
    return audit(distinct_messages(log), _contracts(spark, sf_dir))


def audit_target_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import audit_target_contracts as audit

    return audit(build(spark, sf_dir).stars(), _contracts(spark, sf_dir))


# --- Insights --------------------------------------------------------------------------------

def _last_order_day(b: IngestResult) -> Column:
    return b.star(spec.FACT_ORDER_LINE).agg(F.max("order_day")).scalar()


def _current(b: IngestResult, table: str) -> DataFrame:
    from starledger.operators.repair import dedupe_fact_versions as dedupe

    return dedupe(b.star(table, with_seq=True), spec.BUSINESS_IDS[table])


def revenue_by_period(spark: SparkSession, sf_dir: str, as_of: Column | None = None) -> DataFrame:
    from starledger.plans.insights import revenue_by_period as q

    b = build(spark, sf_dir)
    return q(b.star(spec.FACT_ORDER_LINE), _last_order_day(b) if as_of is None else as_of)


def rising_orders_low_stock(spark: SparkSession, sf_dir: str, as_of: Column | None = None, days: int = 7,
                            stock_threshold: int = 0) -> DataFrame:
    from starledger.plans.insights import rising_orders_low_stock as q

    b = build(spark, sf_dir)
    net = Q.inventory_movement_by_product(b.star(spec.FACT_INVENTORY), b.star(spec.DIM_PRODUCT))
    return q(_current(b, spec.FACT_ORDER_LINE), net, b.star(spec.DIM_PRODUCT),
             _last_order_day(b) if as_of is None else as_of, days, stock_threshold)


def customers_with_payment_problems(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.insights import customers_with_payment_problems as q

    b = build(spark, sf_dir)
    cash = Q.order_to_cash_cents(b.star(spec.FACT_ORDER_LINE), b.star(spec.FACT_PAYMENT))
    return q(cash, _current(b, spec.FACT_PAYMENT), b.star(spec.DIM_CUSTOMER))


def sla_breached_tickets(spark: SparkSession, sf_dir: str, as_of: Column | None = None) -> DataFrame:
    from starledger.plans.insights import sla_breached_tickets as q

    b = build(spark, sf_dir)
    return q(_current(b, spec.FACT_SUPPORT), log_end(spark, sf_dir) if as_of is None else as_of)


def order_to_cash_cycle_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.insights import order_to_cash_cycle_time as q

    b = build(spark, sf_dir)
    return q(b.star(spec.FACT_ORDER_LINE), b.star(spec.FACT_PAYMENT))


def customer_health(spark: SparkSession, sf_dir: str, as_of: Column | None = None) -> DataFrame:
    from starledger.plans.insights import customer_health as q

    b = build(spark, sf_dir)
    cash = Q.order_to_cash_cents(_current(b, spec.FACT_ORDER_LINE), _current(b, spec.FACT_PAYMENT))
    return q(_current(b, spec.FACT_ORDER_LINE), cash, _current(b, spec.FACT_PAYMENT),
             _current(b, spec.FACT_SUPPORT), b.star(spec.DIM_CUSTOMER),
             log_end(spark, sf_dir) if as_of is None else as_of)


def date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.insights import date_dimension as q

    return q(build(spark, sf_dir).stars())


def supplier_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.insights import supplier_dimension as q

    return q(build(spark, sf_dir).pipeline.events)


def entity_current_state(spark: SparkSession, sf_dir: str,
                         topic: str = spec.CDC_TOPIC_PREFIX + "postgres.public.orders",
                         key_fields: tuple[str, ...] = ("order_id",)) -> DataFrame:
    from starledger.plans.insights import entity_current_state as q

    return q(build(spark, sf_dir).pipeline.events, topic, list(key_fields))


def mask_personal_fields(spark: SparkSession, sf_dir: str, secret_key: str) -> DataFrame:
    from starledger.plans.insights import mask_personal_fields as q

    return q(build(spark, sf_dir).star(spec.DIM_CUSTOMER), secret_key)


def source_freshness(spark: SparkSession, sf_dir: str, as_of: Column | None = None,
                     max_age: int = 86_400) -> DataFrame:
    from starledger.plans.insights import source_freshness as q

    return q(build(spark, sf_dir).pipeline.events, log_end(spark, sf_dir) if as_of is None else as_of, max_age)


def source_log_target_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.insights import source_log_target_reconciliation as q

    b = build(spark, sf_dir)
    return q(b.pipeline.messages, b.outcomes(), b.stars())


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the customer history table and returns it."""
    from starledger.plans.insights import customer_history as q

    path = session.work_path(spark, "customer-history")
    history = q(build(spark, sf_dir).pipeline.written(spec.DIM_CUSTOMER))
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def customer_event_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.insights import customer_event_activity as q

    return q(build(spark, sf_dir).pipeline.events)


def supplier_product_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.insights import supplier_product_coverage as q

    b = build(spark, sf_dir)
    net = Q.inventory_movement_by_product(b.star(spec.FACT_INVENTORY), b.star(spec.DIM_PRODUCT))
    return q(supplier_dimension(spark, sf_dir), b.star(spec.DIM_PRODUCT), net)


def billing_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans import billing as B

    b = build(spark, sf_dir)
    return B.billing_reconciliation(_current(b, spec.FACT_ORDER_LINE), _current(b, spec.FACT_PAYMENT),
                                    _current(b, spec.FACT_REFUND), B.current_invoices(b.pipeline.events))


def invoice_aging(spark: SparkSession, sf_dir: str, as_of: Column | None = None) -> DataFrame:
    from starledger.plans import billing as B

    b = build(spark, sf_dir)
    cash = Q.order_to_cash_cents(b.star(spec.FACT_ORDER_LINE), b.star(spec.FACT_PAYMENT))
    return B.invoice_aging(B.current_invoices(b.pipeline.events), cash, as_of)


def stock_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.trends import stock_ledger as q

    return q(_current(build(spark, sf_dir), spec.FACT_INVENTORY))


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.trends import sales_cube as q

    b = build(spark, sf_dir)
    return q(_current(b, spec.FACT_ORDER_LINE), b.star(spec.DIM_CUSTOMER), b.star(spec.DIM_PRODUCT))


def lost_change_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import lost_change_audit as audit

    return audit(build(spark, sf_dir).pipeline.messages)


def schema_drift_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.operators.audit import schema_drift_audit as audit

    return audit(build(spark, sf_dir).pipeline.events, _contracts(spark, sf_dir))


def change_log_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives the whole change log in a new folder and returns what the archive holds."""
    from starledger.sources.archive import ChangeLogArchive

    session.prepare(spark)
    archive = ChangeLogArchive(spark, session.work_path(spark, "log-archive"))
    archive.add(read_change_log(spark, table_path(sf_dir, "change_log")))
    return archive.contents()


def pseudonymised_change_log(spark: SparkSession, sf_dir: str, secret_key: str) -> DataFrame:
    """Writes a copy of the change log without recognisable customers to a new folder and returns it."""
    from starledger.plans.publish import publish_changes
    from starledger.sources.change_log import distinct_messages

    session.prepare(spark)
    log = read_change_log(spark, table_path(sf_dir, "change_log"), topic_prefix=spec.CDC_TOPIC_PREFIX)
    return publish_changes(distinct_messages(log), session.work_path(spark, "published-log"), secret_key)


def payment_order_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follows the change log as a stream and reports how long captured payments waited for their orders."""
    from starledger.streaming import legacy as L
    from starledger.streaming import waits as W

    root = session.work_path(spark, "payment-waits")
    L.finish(W.start_payment_waits(spark, table_path(sf_dir, "change_log"), f"{root}/tables", f"{root}/checkpoint"))
    return W.PaymentWaits(spark, f"{root}/tables").report()


def dead_letter_retry(spark: SparkSession, sf_dir: str, options: spec.IngestOptions | None = None) -> DataFrame:
    """Judges all dead letters again and layers the payments that now pass over the serving tables."""
    from starledger.plans.retry import retry_dead_letters

    b = build(spark, sf_dir)
    return retry_dead_letters(b, IngestResult(spark, session.work_path(spark, "retried"), base=b), options)


# --- Monitoring ------------------------------------------------------------------------------

def processing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.monitoring import processing_counts as q

    return q(build(spark, sf_dir).outcomes())


def reject_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.monitoring import reject_counts as q

    return q(build(spark, sf_dir).outcomes())


def windowed_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.monitoring import windowed_rates as q

    return q(build(spark, sf_dir).outcomes())


def write_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.monitoring import write_latency as q

    session.prepare(spark)
    return q(read_table(spark, table_path(sf_dir, "metric_samples"), "metric_samples"))


def alert_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.monitoring import alert_evaluation as q

    session.prepare(spark)
    return q(read_table(spark, table_path(sf_dir, "metric_samples"), "metric_samples"))


def source_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.monitoring import source_lag as q

    return q(build(spark, sf_dir).pipeline.events)


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.monitoring import consumer_lag as q

    session.prepare(spark)
    log = read_change_log(spark, table_path(sf_dir, "change_log"))
    return q(log, read_table(spark, table_path(sf_dir, "consumer_commits"), "consumer_commits"))


def delivery_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    from starledger.plans.monitoring import delivery_delay as q
    from starledger.sources.change_log import distinct_messages

    session.prepare(spark)
    log = read_change_log(spark, table_path(sf_dir, "change_log"))
    return q(distinct_messages(log), read_table(spark, table_path(sf_dir, "consumer_commits"), "consumer_commits"))


# --- Legacy notebook jobs --------------------------------------------------------------------

def flatten_changes(spark: SparkSession, sf_dir: str, topic: str = "legacy.hospital.public.his_drugs",
                    fields: tuple[tuple[str, str], ...] = (("product_id", "string"), ("description", "string"),
                                                           ("dci_code", "string"),
                                                           ("dci_description", "string"))) -> DataFrame:
    from starledger.operators.legacy import flatten_changes as q
    from starledger.sources.change_log import distinct_messages

    session.prepare(spark)
    log = read_change_log(spark, table_path(sf_dir, "change_log"), topics=[topic])
    return q(distinct_messages(log), topic, fields)


def legacy_product_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streams the four product topics into the history table and returns it."""
    from starledger.streaming import legacy as L

    session.prepare(spark)
    root = session.work_path(spark, "product-history")
    L.finish(L.start_product_history(spark, table_path(sf_dir, "change_log"), f"{root}/table", f"{root}/checkpoint"))
    return L.product_history_table(spark, f"{root}/table").rows().drop("seq")


def legacy_user_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streams user changes, joined to their regions, into the user table and returns it."""
    from starledger.streaming import legacy as L

    session.prepare(spark)
    root = session.work_path(spark, "users")
    regions = read_table(spark, table_path(sf_dir, "service_regions"), "service_regions")
    L.finish(L.start_user_enrichment(spark, table_path(sf_dir, "change_log"), regions, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema("user_id string, username string, genre string, region string, ts_ms timestamp, op string").parquet(f"{root}/table")
