"""Jobs that keep the stored tables in order."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.messages import MAX_SPEED, parse_json, parse_message, with_quoted_numbers
from jamcast.functions.speed import mean_speed, speed_class
from jamcast.functions.time import floor_minute, utc_day
from jamcast.operators import quality
from jamcast.operators import readings as rd
from jamcast.operators.rollups import DAY, HOUR, read_rollups, roll_up
from jamcast.plans.ingest import legacy_import, live_totals, records, stored_records
from jamcast.sources import store, tables

#: A speed that may end in a point and zeros.
WHOLE_SPEED = r"\A([0-9]{1,10})(\.0+)?\z"


def compact_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds the writes of each day's minute totals into one and sums up each day.

    ``replaced`` counts minutes that both the legacy import and live ingest wrote.
    """
    path = store.run_table(spark, "compaction")
    store.upsert_totals(legacy_import(spark, data_dir).withColumn("source", F.lit("legacy")), path, write_id=1)
    store.upsert_totals(live_totals(spark, data_dir).withColumn("source", F.lit("live")), path, write_id=2)
    writes = spark.read.schema(store.TOTALS_SCHEMA).parquet(path).groupBy(*store.TOTALS_KEY, "day").agg(F.count("*").alias("n"))
    replaced = writes.groupBy("day").agg(F.count_if(F.col("n") > 1).alias("replaced")).checkpoint()
    store.compact_totals(spark, path)
    sums = [F.sum(c).alias(c) for c in ("speed_sum", "vehicle_count")]
    days = store.read_totals(spark, path).groupBy("day").agg(F.count("*").alias("minutes"), *sums)
    return days.join(replaced, "day").select("day", "minutes", "replaced", "speed_sum", "vehicle_count")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which quarantined records would be valid if a speed might end in a point and zeros."""
    path = store.run_table(spark, "quarantine_replay")
    store.write_quarantine(rd.rejected_records(records(spark, data_dir)), path)
    held = store.read_quarantine(spark, path).withColumn("msg", parse_message("value"))
    written = parse_json(with_quoted_numbers("value"))["speed"]
    speed = F.regexp_extract(written, WHOLE_SPEED, 1).try_cast("bigint")
    passes = (F.col("reason") == "bad_speed") & (speed <= MAX_SPEED)
    return held.withColumn("passes", F.coalesce(passes, F.lit(False))).select(
        "topic_partition",
        "msg_offset",
        "ts",
        "reason",
        "passes",
        F.when(F.col("passes"), F.col("msg.monitor_id")).alias("monitor_id"),
        F.when(F.col("passes"), speed.cast("int")).alias("speed"),
    )


def repair_late_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Corrects stored minute totals for late readings and lists each minute before and after.

    The stored totals first hold what had arrived in time.  Only minutes with a late
    reading are written again; with the same ``root`` a second run changes nothing.
    """
    root = root or store.run_table(spark, "repair")
    late = quality.late_readings(stored_records(spark, data_dir))
    on_time = ~F.col("is_late")
    minutes = late.groupBy("monitor_id", floor_minute("ts").alias("bucket")).agg(
        F.count_if("is_late").alias("late"),
        F.coalesce(F.sum(F.when(on_time, F.col("speed"))), F.lit(0)).alias("old_sum"),
        F.count_if(on_time).alias("old_count"),
        F.sum("speed").alias("speed_sum"),
        F.count("*").alias("vehicle_count"),
    )
    use = minutes.withColumn("day", utc_day("bucket")).checkpoint()
    before = use.where("old_count > 0").select("monitor_id", "bucket", "day", F.col("old_sum").alias("speed_sum"), F.col("old_count").alias("vehicle_count"))
    store.upsert_totals(before, f"{root}/totals", write_id=1)
    affected = use.where("late > 0")
    store.upsert_totals(affected.select("monitor_id", "bucket", "speed_sum", "vehicle_count", "day"), f"{root}/totals", write_id=2)
    return affected.select(
        *["monitor_id", "bucket", "late", "old_sum", "old_count", "speed_sum", "vehicle_count"],
        speed_class(mean_speed("old_sum", "old_count")).alias("old_class"),
        speed_class(mean_speed("speed_sum", "vehicle_count")).alias("new_class"),
    )


def topic_days(spark: SparkSession, data_dir: str) -> list[datetime.date]:
    """The UTC days with messages, in order."""
    days = tables.speed_messages(spark, data_dir).select(utc_day("ts").alias("day")).distinct().collect()
    return sorted(row.day for row in days)


def incremental_rollups(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hour and day totals, kept current while minute totals are written: the legacy
    import first, then one write for each day of the topic."""
    root = root or store.run_table(spark, "rollups")
    roll_up(legacy_import(spark, data_dir).withColumn("source", F.lit("legacy")), root, write_id=1)
    for day in topic_days(spark, data_dir):
        ingested = live_totals(spark, data_dir, (str(day), str(day + datetime.timedelta(days=1))))
        roll_up(ingested.withColumn("source", F.lit("live")), root, write_id=day.toordinal())
    return read_rollups(spark, root, HOUR).unionByName(read_rollups(spark, root, DAY))
