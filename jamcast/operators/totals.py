"""Per-monitor time-bucket totals: live ingest, legacy import and merge.

The stored minute totals have the columns
``monitor_id, bucket, speed_sum, vehicle_count, day`` and one row per monitor
and minute.  They are the common input of training, forecasting and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.keyed import parse_keyed, to_field, to_key, to_value
from jamcast.functions.speed import is_clear, mean_speed, speed_class
from jamcast.functions.time import MINUTE_US, floor_us, utc_day

TOTALS_COLUMNS = ["monitor_id", "bucket", "speed_sum", "vehicle_count", "day"]


def speed_totals(readings: DataFrame, step_us: int = MINUTE_US) -> DataFrame:
    """Sum of speeds and number of readings per monitor and epoch-aligned bucket.

    A hash aggregate with a map-side partial step: each task ships one
    partial ``(sum, count)`` per monitor and bucket, so a busy monitor costs
    the shuffle no more than a quiet one.
    """
    return (
        readings.select("monitor_id", "speed", floor_us("ts", step_us).alias("bucket"))
        .groupBy("monitor_id", "bucket")
        .agg(F.sum("speed").cast("bigint").alias("speed_sum"), F.count(F.lit(1)).alias("vehicle_count"))
        .withColumn("day", utc_day("bucket"))
        .select(*TOTALS_COLUMNS)
    )


def sum_totals(new: DataFrame, before: DataFrame) -> DataFrame:
    """The totals ``new``, each with what ``before`` already holds for its monitor and minute."""
    key = ["monitor_id", "bucket", "day"]
    before = before.select(*key, F.col("speed_sum").alias("s"), F.col("vehicle_count").alias("n"))
    return new.join(before, key, "left").select(
        "monitor_id",
        "bucket",
        (F.col("speed_sum") + F.coalesce("s", F.lit(0))).alias("speed_sum"),
        (F.col("vehicle_count") + F.coalesce("n", F.lit(0))).alias("vehicle_count"),
        "day",
    )


def drop_empty_buckets(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("vehicle_count") > 0)


def with_classes(totals: DataFrame) -> DataFrame:
    """Adds ``mean_speed``, ``speed_class`` and ``is_clear``."""
    mean = mean_speed("speed_sum", "vehicle_count")
    return (
        totals.withColumn("mean_speed", mean)
        .withColumn("speed_class", speed_class("mean_speed"))
        .withColumn("is_clear", is_clear("speed_class"))
    )


def parse_legacy(legacy: DataFrame) -> DataFrame:
    """Every exported row with its parse: ``reason`` null for readable rows."""
    p = parse_keyed("key", "field", "value")
    return legacy.select(
        "key",
        "field",
        "value",
        "snapshot_at",
        p["reason"].alias("reason"),
        p["monitor_id"].alias("monitor_id"),
        p["bucket"].alias("bucket"),
        p["speed_sum"].alias("speed_sum"),
        p["vehicle_count"].alias("vehicle_count"),
    )


def latest_legacy(parsed: DataFrame) -> DataFrame:
    """Readable rows reduced to the latest snapshot per monitor and minute.

    Keeps the winner even when its count is 0; callers decide what an empty
    minute means.  ``max_by`` is a mergeable aggregate, so the reduction is
    partial on the map side before the shuffle.
    """
    # Rows of one minute and snapshot are copies, so taking each number by
    # the latest snapshot picks one consistent row; numeric ``max_by``
    # buffers keep this a hash aggregate.
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy("monitor_id", "bucket")
        .agg(
            F.max_by("speed_sum", "snapshot_at").alias("speed_sum"),
            F.max_by("vehicle_count", "snapshot_at").alias("vehicle_count"),
            F.max("snapshot_at").alias("snapshot_at"),
        )
    )


def import_legacy(legacy: DataFrame) -> DataFrame:
    """Typed minute totals from the exported rows; empty winners are dropped."""
    return (
        drop_empty_buckets(latest_legacy(parse_legacy(legacy)))
        .withColumn("day", utc_day("bucket"))
        .select(*TOTALS_COLUMNS)
    )


def merge_totals(legacy_totals: DataFrame, live_totals: DataFrame) -> DataFrame:
    """Legacy totals overlaid by live totals: for a minute present in both the
    live row wins entirely.  Adds ``source`` ('legacy' or 'live')."""
    tagged = legacy_totals.select(*TOTALS_COLUMNS, F.lit(0).alias("_rank"), F.lit("legacy").alias("source")).unionByName(
        live_totals.select(*TOTALS_COLUMNS, F.lit(1).alias("_rank"), F.lit("live").alias("source"))
    )
    # A key has at most one row per source; numeric ``max_by`` buffers keep
    # this a hash aggregate, and the source follows from the winning rank.
    return (
        tagged.groupBy("monitor_id", "bucket")
        .agg(
            F.max_by("speed_sum", "_rank").alias("speed_sum"),
            F.max_by("vehicle_count", "_rank").alias("vehicle_count"),
            F.max_by("day", "_rank").alias("day"),
            F.max("_rank").alias("_rank"),
        )
        .select(
            "monitor_id",
            "bucket",
            "speed_sum",
            "vehicle_count",
            "day",
            F.when(F.col("_rank") == 1, F.lit("live")).otherwise(F.lit("legacy")).alias("source"),
        )
    )


def to_keyed_layout(totals: DataFrame) -> DataFrame:
    """``key, field, value`` rows of the older store's layout."""
    return totals.select(
        to_key("bucket", "monitor_id").alias("key"),
        to_field("bucket").alias("field"),
        to_value("speed_sum", "vehicle_count").alias("value"),
    )


def scan_totals(totals: DataFrame, days: list | None = None, monitor_ids: list | None = None) -> DataFrame:
    """Stored totals of the given days and monitors (exact id match).

    On a table partitioned by ``day`` the day filter prunes partitions and the
    monitor filter is pushed into the Parquet scan.
    """
    out = totals
    if days is not None:
        out = out.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    if monitor_ids is not None:
        out = out.where(F.col("monitor_id").isin(list(monitor_ids)))
    return out
