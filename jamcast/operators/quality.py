"""Data-quality views of the raw topic: copies, resends, lateness, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.time import utc_day

VALID = "valid"


def redelivered_records(raw: DataFrame) -> DataFrame:
    """Records read more than once: same partition and offset."""
    return (
        raw.groupBy("topic_partition", "msg_offset")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("ts").alias("ts"))
        .where(F.col("copies") > 1)
        .select("topic_partition", "msg_offset", "ts", "copies")
    )


def producer_resends(raw: DataFrame) -> DataFrame:
    """``(ts, value)`` pairs carried by two or more distinct records.

    Distinct records are counted per pair with ``count(DISTINCT ...)``
    expanded by Catalyst into two aggregation steps; the smallest record id
    is a plain ``min`` of a struct.  The grouping key includes the exact
    timestamp, so no pair can gather more than its own copies.
    """
    rec = F.struct("topic_partition", "msg_offset")
    return (
        raw.groupBy("ts", "value")
        .agg(F.count_distinct("topic_partition", "msg_offset").alias("records"), F.min(rec).alias("first"))
        .where(F.col("records") > 1)
        .select(
            "ts",
            "value",
            "records",
            F.col("first.topic_partition").alias("first_partition"),
            F.col("first.msg_offset").alias("first_offset"),
        )
    )


# Offsets per block when computing running maxima along a topic partition.
OFFSET_BLOCK = 1 << 20


def newest_before(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Adds ``newest_before``: the largest ``ts`` among records of the same
    topic partition with a smaller offset (null for the first record).

    A topic partition may hold a large share of the topic, so the running
    maximum is not one window over the whole partition.  Offsets are cut into
    blocks: a window inside each block gives the maximum within the block,
    and a small window over per-block maxima carries in the maximum of all
    earlier blocks.  Every window partition is at most one block.
    """
    blocked = records.withColumn("_block", F.floor(F.col("msg_offset") / F.lit(block)))
    carry = (
        blocked.groupBy("topic_partition", "_block")
        .agg(F.max("ts").alias("_block_max"))
        .withColumn(
            "_carry",
            F.max("_block_max").over(
                Window.partitionBy("topic_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("topic_partition", "_block", "_carry")
    )
    inner = Window.partitionBy("topic_partition", "_block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocked.withColumn("_within", F.max("ts").over(inner))
        .join(carry, ["topic_partition", "_block"], "left")
        .withColumn("newest_before", F.greatest("_within", "_carry"))
        .drop("_block", "_within", "_carry")
    )


def late_readings(records: DataFrame, slack_seconds: int = 60) -> DataFrame:
    """Valid readings with ``behind_s``, the seconds by which a newer record of their
    partition (valid or not) came first, and ``is_late``, if that is over ``slack_seconds``."""
    behind = (F.unix_micros("newest_before") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        newest_before(records.select("topic_partition", "msg_offset", "ts", "monitor_id", "speed", "reason"))
        .where(F.col("reason").isNull())
        .select("monitor_id", "ts", "speed", behind.alias("behind_s"))
        .withColumn("is_late", F.coalesce(F.col("behind_s") > float(slack_seconds), F.lit(False)))
    )


def late_arrivals(records: DataFrame, slack_seconds: int = 60) -> DataFrame:
    """Readings, late ones among them and the longest delay, per monitor and UTC day."""
    return (
        late_readings(records, slack_seconds)
        .groupBy("monitor_id", utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if("is_late").alias("late"),
            F.max(F.when(F.col("is_late"), F.col("behind_s"))).alias("max_lateness_s"),
        )
    )


def reject_reason_counts(records: DataFrame) -> DataFrame:
    """Records per UTC day, partition and reason ('valid' for readings), with
    the share of that day's and partition's records."""
    counts = records.groupBy(
        utc_day("ts").alias("day"), "topic_partition", F.coalesce("reason", F.lit(VALID)).alias("reason")
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("day", "topic_partition"))
    return counts.withColumn("share", F.col("n") / total)


def unlisted_monitors(readings: DataFrame, relations: DataFrame) -> DataFrame:
    """Monitor ids with valid readings that the graph never mentions."""
    listed = relations.select(F.col("target_id").alias("monitor_id")).unionByName(
        relations.select("monitor_id")
    ).distinct()
    return (
        readings.groupBy("monitor_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .join(listed, "monitor_id", "left_anti")
    )


def speed_histogram(readings: DataFrame, width: int = 10, top_band: int = 6) -> DataFrame:
    """Readings per monitor, UTC day and speed band (``floor(speed/width)``
    capped at ``top_band``)."""
    band = F.least(F.floor(F.col("speed") / F.lit(width)), F.lit(top_band)).cast("int")
    return readings.groupBy("monitor_id", utc_day("ts").alias("day"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("n")
    )


def approx_speed_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of single speeds per monitor and
    day, from a mergeable quantile sketch (relative rank error 1/accuracy)."""
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (
        readings.groupBy("monitor_id", utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "monitor_id",
            "day",
            "readings",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def approx_reporting_monitors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and an approximate count of distinct reporting monitors per
    UTC hour, from a HyperLogLog++ sketch."""
    from jamcast.functions.time import floor_hour

    return readings.groupBy(floor_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.greatest(F.approx_count_distinct("monitor_id", rsd), F.lit(1)).cast("bigint").alias("monitors"),
    )
