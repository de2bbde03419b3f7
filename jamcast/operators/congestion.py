"""Reports over per-minute speed classes.

Input is the per-minute view ``monitor_id, bucket, vehicle_count, mean_speed,
speed_class, is_clear`` (one row per monitor and minute).  A monitor's minute
series holds at most one row per minute whatever the traffic, so windows over
one monitor's series are bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.time import MINUTE_US, add_minutes, minutes_between, utc_day, utc_hour_of_day


def _minute_index(col: str = "bucket"):
    return (F.unix_micros(col) / F.lit(MINUTE_US)).cast("bigint")


def congestion_episodes(classes: DataFrame) -> DataFrame:
    """Maximal runs of consecutive congested minutes per monitor.

    Gaps and islands: within a monitor's congested minutes ordered in time,
    ``minute - row_number`` is constant along a run of consecutive minutes
    and changes at every gap or clear minute.
    """
    cong = classes.where(~F.col("is_clear"))
    w = Window.partitionBy("monitor_id").orderBy("bucket")
    return (
        cong.withColumn("_island", _minute_index() - F.row_number().over(w))
        .groupBy("monitor_id", "_island")
        .agg(
            F.min("bucket").alias("start_bucket"),
            F.max("bucket").alias("end_bucket"),
            F.count(F.lit(1)).alias("minutes"),
            F.min("speed_class").alias("min_class"),
            F.sum("vehicle_count").cast("bigint").alias("readings"),
        )
        .drop("_island")
    )


def corridor_congestion_share(classes: DataFrame) -> DataFrame:
    """Per minute: reporting monitors, congested ones, their share, vehicles."""
    return (
        classes.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("reporting"),
            F.count(F.when(~F.col("is_clear"), True)).alias("congested"),
            F.sum("vehicle_count").cast("bigint").alias("vehicles"),
        )
        .withColumn("share", F.col("congested") / F.col("reporting"))
        .select("bucket", "reporting", "congested", "share", "vehicles")
    )


def hourly_congestion_profile(classes: DataFrame) -> DataFrame:
    """Per monitor and UTC hour of day: minutes, congested minutes, their
    share and the average minute mean speed."""
    return (
        classes.groupBy("monitor_id", utc_hour_of_day("bucket").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("minutes"),
            F.count(F.when(~F.col("is_clear"), True)).alias("congested"),
            F.avg("mean_speed").alias("mean_speed"),
        )
        .withColumn("share", F.col("congested") / F.col("minutes"))
        .select("monitor_id", "hour_of_day", "minutes", "congested", "share", "mean_speed")
    )


def monitor_daily_summary(classes: DataFrame) -> DataFrame:
    """One line per monitor and UTC day: readings, reading-weighted mean speed,
    clear and congested minutes, and the slowest minute (earliest on ties).

    Needs ``speed_sum`` beside the per-minute columns.
    """
    return (
        classes.groupBy("monitor_id", utc_day("bucket").alias("day"))
        .agg(
            F.sum("vehicle_count").cast("bigint").alias("readings"),
            F.sum("speed_sum").alias("_speed"),
            F.count(F.when(F.col("is_clear"), True)).alias("clear_minutes"),
            F.count(F.when(~F.col("is_clear"), True)).alias("congested_minutes"),
            F.min(F.struct("mean_speed", "bucket")).alias("_slowest"),
        )
        .select(
            "monitor_id",
            "day",
            "readings",
            (F.col("_speed") / F.col("readings")).alias("mean_speed"),
            "clear_minutes",
            "congested_minutes",
            F.col("_slowest.bucket").alias("slowest_bucket"),
        )
    )


def speed_class_transitions(classes: DataFrame) -> DataFrame:
    """Counts of class changes between minutes ``t`` and ``t + 1`` exactly.

    An equi-join of each minute to the next minute of the same monitor, so a
    gap breaks the chain and no ordering window is needed.
    """
    a = classes.select("monitor_id", F.col("bucket").alias("t"), F.col("speed_class").alias("from_class"))
    b = classes.select(
        "monitor_id", add_minutes("bucket", -1).alias("t"), F.col("speed_class").alias("to_class")
    )
    return a.join(b, ["monitor_id", "t"]).groupBy("monitor_id", "from_class", "to_class").agg(
        F.count(F.lit(1)).alias("n")
    )


def busiest_monitors_daily(totals: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` monitors with the most vehicles on each UTC day (ties by
    monitor id), with their reading-weighted mean speed."""
    daily = totals.groupBy("day", "monitor_id").agg(
        F.sum("vehicle_count").cast("bigint").alias("vehicles"),
        F.sum("speed_sum").cast("bigint").alias("_speed"),
    )
    w = Window.partitionBy("day").orderBy(F.col("vehicles").desc(), F.col("monitor_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("day", "rank", "monitor_id", "vehicles", (F.col("_speed") / F.col("vehicles")).alias("mean_speed"))
    )


def monitor_coverage(totals: DataFrame) -> DataFrame:
    """Per monitor and UTC day: minutes with data, coverage of the day, first
    and last minute, and the longest run of missing minutes between two
    present ones."""
    w = Window.partitionBy("monitor_id", "day").orderBy("bucket")
    gaps = totals.select("monitor_id", "day", "bucket").withColumn(
        "_gap", minutes_between("bucket", F.lag("bucket").over(w)) - F.lit(1)
    )
    return gaps.groupBy("monitor_id", "day").agg(
        F.count(F.lit(1)).alias("minutes"),
        (F.count(F.lit(1)) / F.lit(1440.0)).alias("coverage"),
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap_min"),
    )
