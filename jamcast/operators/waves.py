"""Jams followed through space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.time import MINUTE_US
from jamcast.operators.components import connected


def neighbours(sites: DataFrame) -> DataFrame:
    """``monitor_id`` and the ``next_id`` after it on its corridor, among surveyed monitors."""
    order = Window.partitionBy("corridor").orderBy("position_m", "monitor_id")
    return (
        sites.where("position_m is not null")
        .select("monitor_id", F.lead("monitor_id").over(order).alias("next_id"))
        .where("next_id is not null")
    )


def congestion_waves(classes: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per wave: congested minutes joined along a monitor's time and, within a
    minute, along its corridor.

    A monitor's run of congested minutes is one node from the start, so the graph has
    episodes instead of minutes, and the number of rounds grows with the logarithm
    of the longest chain of episodes.
    """
    minute = (F.unix_micros("bucket") / MINUTE_US).cast("long")
    order = Window.partitionBy("monitor_id").orderBy("bucket")
    cells = classes.where("not is_clear").select("monitor_id", "bucket", (minute - F.row_number().over(order)).alias("run"))
    first = F.min("bucket").over(Window.partitionBy("monitor_id", "run"))
    episode = F.concat_ws("|", F.unix_micros(first).cast("string"), "monitor_id")
    cells = cells.select("monitor_id", "bucket", episode.alias("episode")).checkpoint()
    ahead = cells.select(F.col("monitor_id").alias("next_id"), "bucket", F.col("episode").alias("b"))
    met = cells.join(neighbours(sites), "monitor_id").join(ahead, ["next_id", "bucket"])
    roots = connected(met.select(F.col("episode").alias("a"), "b").distinct())
    joined = cells.join(roots.withColumnRenamed("node", "episode"), "episode", "left").withColumn("wave", F.coalesce("root", "episode"))
    joined = joined.join(sites.select("monitor_id", "position_m"), "monitor_id", "left")

    minutes = joined.groupBy("wave", "bucket").agg(F.count("*").alias("cells"), F.min("monitor_id").alias("first_id"))
    times = minutes.groupBy("wave").agg(
        F.min(F.struct("bucket", "first_id")).alias("start"),
        F.max("bucket").alias("end_bucket"),
        F.sum("cells").alias("cells"),
        F.max("cells").alias("peak_monitors"),
    )
    places = joined.groupBy("wave", "monitor_id").agg(F.first("position_m").alias("at")).groupBy("wave").agg(
        F.count("*").alias("monitors"), (F.max("at") - F.min("at")).cast("long").alias("reach_m")
    )
    return times.join(places, "wave").select(
        F.col("start.bucket").alias("start_bucket"), F.col("start.first_id").alias("origin_id"),
        "end_bucket", "monitors", "cells", "peak_monitors", "reach_m",
    )
