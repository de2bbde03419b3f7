"""Mergeable summaries of vehicle speeds, one per monitor and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.time import HOUR_US, floor_hour, utc_day

#: Size of a summary: percentiles are within about 0.4% of rank, and exact for few readings.
SIZE = 800
SCHEMA = "monitor_id STRING, hour TIMESTAMP, readings BIGINT, speeds BINARY, day DATE"


def hourly_sketches(readings: DataFrame) -> DataFrame:
    """``monitor_id, hour, readings, speeds`` and ``day``; tasks summarise before the shuffle."""
    speeds = F.kll_sketch_agg_bigint(F.col("speed").cast("long"), SIZE).alias("speeds")
    hours = readings.groupBy("monitor_id", floor_hour("ts").alias("hour")).agg(F.count("*").alias("readings"), speeds)
    return hours.withColumn("day", utc_day("hour"))


def recent_percentiles(sketches: DataFrame, hours: int, quantiles: dict[str, float]) -> DataFrame:
    """Readings and percentiles of the ``hours`` that end with each stored hour.

    A monitor has one row per hour, so its window grows with time, not with traffic.
    """
    number = (F.unix_micros("hour") / HOUR_US).cast("long")
    span = Window.partitionBy("monitor_id").orderBy("number").rangeBetween(1 - hours, 0)
    merged = sketches.withColumn("number", number).select(
        "monitor_id",
        "hour",
        F.sum("readings").over(span).alias("readings"),
        F.kll_merge_agg_bigint("speeds").over(span).alias("merged"),
    )
    found = [F.kll_sketch_get_quantile_bigint("merged", F.lit(q)).cast("int").alias(name) for name, q in quantiles.items()]
    return merged.select("monitor_id", "hour", "readings", *found)
