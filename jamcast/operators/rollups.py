"""Hour and day totals that follow the stored minute totals.

A write changes some minutes.  Only the hours that hold one of them are summed
again, from the minutes as they now stand, and then only their days, from the
hours.  Each sum is stored with the time at which it was worked out, and the last
one counts, so writes may come in any order and be replayed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.speed import is_clear, mean_speed, speed_class
from jamcast.functions.time import DAY_US, HOUR_US, floor_us, utc_day
from jamcast.sources import store

HOUR, DAY = "hour", "day"
SUMS = ["minutes", "speed_sum", "vehicle_count", "congested_minutes"]
SCHEMA = f"monitor_id STRING, start TIMESTAMP, {', '.join(f'{c} BIGINT' for c in SUMS)}, worked_out BIGINT, day DATE"


def roll_up(totals: DataFrame, root: str, write_id: int) -> None:
    """Writes minute totals to ``<root>/totals`` and corrects the hours and days they touch."""
    spark = totals.sparkSession
    totals = totals.persist()
    store.upsert_totals(totals, f"{root}/totals", write_id)
    first, last = totals.agg(F.min("day"), F.max("day")).first()
    if first is not None:
        hour = floor_us("bucket", HOUR_US).alias("start")
        touched = totals.select("monitor_id", "day", hour).distinct()
        congested = ~is_clear(speed_class(mean_speed("speed_sum", "vehicle_count")))
        minutes = store.read_totals(spark, f"{root}/totals", (first, last)).select(
            "monitor_id", "day", hour, F.lit(1).alias("minutes"), "speed_sum", "vehicle_count", congested.cast("int").alias("congested_minutes")
        )
        add_up(minutes, touched, f"{root}/{HOUR}")
        hours = read_rollups(spark, root, HOUR, (first, last)).withColumn("day", utc_day("start"))
        hours = hours.withColumn("start", floor_us("start", DAY_US))
        add_up(hours, touched.select("monitor_id", "day", floor_us("start", DAY_US).alias("start")).distinct(), f"{root}/{DAY}")
    totals.unpersist()


def add_up(parts: DataFrame, touched: DataFrame, path: str) -> None:
    """Stores the sums of ``parts`` for the monitors and times in ``touched``."""
    key = ["monitor_id", "start", "day"]
    sums = parts.join(touched, key, "left_semi").groupBy(*key).agg(*[F.sum(c).alias(c) for c in SUMS])
    sums.withColumn("worked_out", F.lit(time.time_ns())).write.mode("append").partitionBy("day").parquet(path)


def read_rollups(spark: SparkSession, root: str, grain: str, days: tuple | None = None) -> DataFrame:
    """The current totals of one grain: ``monitor_id, grain, start`` and the sums."""
    rows = spark.read.schema(SCHEMA).parquet(f"{root}/{grain}")
    if days:
        rows = rows.where(F.col("day").between(*map(F.lit, days)))
    newest = rows.groupBy("monitor_id", "start").agg(*[F.max_by(c, "worked_out").alias(c) for c in SUMS])
    return newest.select("monitor_id", F.lit(grain).alias("grain"), "start", *SUMS)
