"""Declared schemas of the input tables and a reader for a folder of them.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Reading
with a declared schema keeps jobs independent of schema inference and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The raw topic: one row per delivered record, in arrival order.
    "speed_messages": "topic_partition INT, msg_offset BIGINT, msg_key STRING, ts TIMESTAMP, value STRING",
    # Minute totals exported from the older key-value store.
    "legacy_totals": "key STRING, field STRING, value STRING, snapshot_at TIMESTAMP",
    # Target monitor -> ordered list of related monitors.
    "monitor_relations": "target_id STRING, position INT, monitor_id STRING",
    # Where each monitor stands on its road.
    "monitor_sites": "monitor_id STRING, corridor STRING, position_m INT",
    # Forecast requests.
    "forecast_requests": "request_id BIGINT, submitted_at TIMESTAMP, target_id STRING, minute_text STRING",
    # Published speed-class models.
    "model_versions": (
        "target_id STRING, version STRING, trained_at TIMESTAMP, path STRING, "
        "weights ARRAY<ARRAY<DOUBLE>>, intercepts ARRAY<DOUBLE>"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def speed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "speed_messages")


def legacy_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_totals")


def monitor_relations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monitor_relations")


def monitor_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monitor_sites")


def forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_requests")


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_versions")
