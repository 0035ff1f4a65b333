"""Explicit schemas of the monitoring and configuration input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "consumer_commits": ("group_id string, topic string, partition int, committed_offset bigint, "
                         "committed_at timestamp, member_id string"),
    "metric_samples": ("sample_ts timestamp, job string, instance string, metric string, "
                       "labels array<struct<name:string,value:string>>, value double"),
    "dashboard_snapshots": "snapshot_id bigint, captured_at timestamp, host string, payload string",
    "source_contracts": ("contract_id string, contract_kind string, owner string, source_engine string, "
                         "data_collection string, topic_prefixes array<string>, key_fields array<string>, "
                         "required_fields array<string>, allowed_ops array<string>, materialization string, "
                         "target_tables array<string>, "
                         "quality_rules array<struct<field:string,rule:string,argument:string>>"),
    "service_regions": "region_id int, region_name string",
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads one of the tables above from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
