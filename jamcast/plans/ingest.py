"""Ingest jobs: validating the raw topic and building the stored minute totals."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.time import HOUR_US, utc_day, utc_timestamp
from jamcast.operators import readings as rd
from jamcast.operators import totals as tt
from jamcast.sources import store, tables

RECORDS_SCHEMA = "topic_partition INT, msg_offset BIGINT, ts TIMESTAMP, monitor_id STRING, speed INT, reason STRING"


def records(spark: SparkSession, data_dir: str, keep_value: str = "rejects") -> DataFrame:
    return rd.classify_records(tables.speed_messages(spark, data_dir), keep_value=keep_value)


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct records without their text, written once for jobs that read them several times."""
    path = store.run_table(spark, "records")
    store.write_table(records(spark, data_dir, keep_value="none").drop("value"), path)
    return store.read_table(spark, path, RECORDS_SCHEMA)


def within(rows: DataFrame, column: str, span: tuple | None) -> DataFrame:
    """Rows whose time lies in ``span``, from its first to before its second time."""
    if span is None:
        return rows
    since, until = map(utc_timestamp, span)
    return rows.where((F.col(column) >= since) & (F.col(column) < until))


def live_totals(spark: SparkSession, data_dir: str, span: tuple | None = None) -> DataFrame:
    """Minute totals of the topic, of whole minutes in ``span`` if given.

    Copies of a record share its time, so the span filters the scan."""
    raw = within(tables.speed_messages(spark, data_dir), "ts", span)
    return tt.speed_totals(rd.valid_readings(rd.classify_records(raw, keep_value="none")))


def legacy_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.import_legacy(tables.legacy_totals(spark, data_dir))


def merged_totals(spark: SparkSession, data_dir: str, span: tuple | None = None) -> DataFrame:
    """Legacy import overlaid by live ingest, as a plan (not materialised)."""
    return tt.merge_totals(within(legacy_import(spark, data_dir), "bucket", span), live_totals(spark, data_dir, span))


def stored_totals(spark: SparkSession, data_dir: str, span: tuple | None = None) -> DataFrame:
    """The stored minute totals, of ``span`` if given, materialised once per job.

    Jobs that read the totals several times (labels, feature cells, actual
    classes) read this table instead of re-parsing the topic for each use.
    It is written below the shared folder, partitioned by day, which also
    cuts the lineage: a lost executor re-reads the table rather than
    re-running ingest.
    """
    path = store.run_table(spark, "stored_totals")
    store.write_table(store.by_day(merged_totals(spark, data_dir, span)), path, ["day"])
    return store.read_table(spark, path, store.TOTALS_SCHEMA.replace(", write_id BIGINT", ""))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record's JSON members as text, marking non-objects."""
    return rd.decode_records(tables.speed_messages(spark, data_dir))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: one row per valid distinct record."""
    return rd.valid_readings(records(spark, data_dir, keep_value="none"))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record that is not a valid reading, with the first reason,
    written to a quarantine table below the shared folder."""
    rejects = rd.rejected_records(records(spark, data_dir))
    path = store.run_table(spark, "quarantine")
    store.write_quarantine(rejects, path)
    return store.read_quarantine(spark, path)


def ingest_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest: validate, drop redeliveries, quarantine rejects, and upsert
    minute totals into a table partitioned by day.  Returns the table's view."""
    recs = records(spark, data_dir).persist()
    root = store.run_table(spark, "ingest")
    store.write_quarantine(rd.rejected_records(recs), f"{root}/quarantine")
    totals = tt.speed_totals(rd.valid_readings(recs))
    store.upsert_totals(totals, f"{root}/totals", write_id=1)
    recs.unpersist()
    return store.read_totals(spark, f"{root}/totals").select(*tt.TOTALS_COLUMNS)


def hourly_speed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, mean speed and class per monitor and UTC hour."""
    hourly = tt.speed_totals(rd.valid_readings(records(spark, data_dir, keep_value="none")), step_us=HOUR_US)
    return tt.with_classes(hourly).select(
        "monitor_id", "bucket", "speed_sum", "vehicle_count", "mean_speed", "speed_class"
    )


def minute_speed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed, class and clear verdict per monitor and minute."""
    return tt.with_classes(live_totals(spark, data_dir)).select(
        "monitor_id", "bucket", "vehicle_count", "mean_speed", "speed_class", "is_clear"
    )


def import_legacy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monitor-minute totals from the legacy export; unreadable rows are
    set aside with a reason and the totals written to the totals table."""
    parsed = tt.parse_legacy(tables.legacy_totals(spark, data_dir)).persist()
    root = store.run_table(spark, "legacy_import")
    store.write_legacy_rejects(parsed.where(F.col("reason").isNotNull()), f"{root}/rejects")
    imported = (
        tt.drop_empty_buckets(tt.latest_legacy(parsed)).withColumn("day", utc_day("bucket")).select(*tt.TOTALS_COLUMNS)
    )
    store.upsert_totals(imported, f"{root}/totals", write_id=1)
    parsed.unpersist()
    return store.read_totals(spark, f"{root}/totals").select(*tt.TOTALS_COLUMNS)


def merge_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored minute totals: the legacy import is written first and live
    ingest second into one day-partitioned table; the later write of a minute
    replaces the earlier one."""
    root = store.run_table(spark, "totals")
    store.upsert_totals(legacy_import(spark, data_dir).withColumn("source", F.lit("legacy")), root, write_id=1)
    store.upsert_totals(live_totals(spark, data_dir).withColumn("source", F.lit("live")), root, write_id=2)
    return store.read_totals(spark, root).select(*tt.TOTALS_COLUMNS, "source")


def export_keyed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored minute totals rendered as key ``yyyyMMdd_<id>``, field ``HHmm``
    and value ``<sum>_<count>``."""
    return tt.to_keyed_layout(merged_totals(spark, data_dir))


def monitor_day_totals(
    spark: SparkSession,
    data_dir: str,
    days=("2026-03-02", "2026-03-03"),
    monitor_ids=("0003", "0004", "0005", "0006", "0007"),
) -> DataFrame:
    """All stored minute totals of the given days for the given monitors."""
    span = min(days), str(datetime.date.fromisoformat(max(days)) + datetime.timedelta(days=1))
    return tt.scan_totals(merged_totals(spark, data_dir, span), list(days), list(monitor_ids)).select(*tt.TOTALS_COLUMNS)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading as a canonical JSON message with its time, written
    without a key to a folder of the shared storage."""
    messages = rd.encode_readings(rd.valid_readings(records(spark, data_dir, keep_value="none")))
    path = store.run_table(spark, "published")
    store.publish(messages, path)
    return store.read_published(spark, path)
