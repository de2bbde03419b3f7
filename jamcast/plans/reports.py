"""Reports over readings, minute classes, the legacy export and the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.time import utc_day, utc_hour_of_day, utc_timestamp
from jamcast.operators import congestion as cg
from jamcast.operators import graph as gr
from jamcast.operators import quality as ql
from jamcast.operators import readings as rd
from jamcast.operators import sketches as sk
from jamcast.operators import totals as tt
from jamcast.operators import waves
from jamcast.plans.ingest import legacy_import, live_totals, merged_totals, records, stored_records, stored_totals
from jamcast.session import shared_root, use_checkpoints
from jamcast.sources import store, tables


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.valid_readings(records(spark, data_dir, keep_value="none"))


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.with_classes(live_totals(spark, data_dir))


# --- topic quality -------------------------------------------------------------

def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once (same partition and offset)."""
    return ql.redelivered_records(tables.speed_messages(spark, data_dir))


def producer_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical ``(ts, value)`` sent as several distinct records."""
    return ql.producer_resends(tables.speed_messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monitor and day, valid readings that arrived over a minute late."""
    return ql.late_arrivals(stored_records(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records per partition and reason, beside the valid readings."""
    return ql.reject_reason_counts(records(spark, data_dir, keep_value="none")).select(
        "day", "topic_partition", "reason", "n", "share"
    )


def unlisted_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor ids with valid readings that appear nowhere in the graph."""
    return ql.unlisted_monitors(_valid(spark, data_dir), tables.monitor_relations(spark, data_dir))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single speeds per monitor and day in bands of 10."""
    return ql.speed_histogram(_valid(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of speeds per monitor and day."""
    return ql.approx_speed_quantiles(_valid(spark, data_dir))


def speed_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of each monitor's speeds over the 24 hours that end with each hour,
    from stored hourly summaries alone."""
    path = store.run_table(spark, "speed_sketches")
    store.write_table(sk.hourly_sketches(_valid(spark, data_dir)), path, ["day"])
    return sk.recent_percentiles(store.read_table(spark, path, sk.SCHEMA), 24, {"p15": 0.15, "p50": 0.5, "p85": 0.85})


def approx_reporting_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and approximate distinct reporting monitors per hour."""
    return ql.approx_reporting_monitors(_valid(spark, data_dir))


# --- congestion -------------------------------------------------------------------

def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of congested minutes per monitor."""
    return cg.congestion_episodes(_classes(spark, data_dir))


def corridor_congestion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, reporting and congested monitors and their share."""
    return cg.corridor_congestion_share(_classes(spark, data_dir))


def hourly_congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of congested minutes per monitor and hour of day."""
    return cg.hourly_congestion_profile(_classes(spark, data_dir))


def monitor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per monitor and day."""
    return cg.monitor_daily_summary(_classes(spark, data_dir))


def speed_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class changes between consecutive minutes per monitor."""
    return cg.speed_class_transitions(_classes(spark, data_dir))


def busiest_monitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten monitors with the most vehicles on each day."""
    return cg.busiest_monitors_daily(live_totals(spark, data_dir))


def monitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes with data per monitor and day, and the longest gap."""
    return cg.monitor_coverage(live_totals(spark, data_dir))


def congestion_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each jam as one event, from its first congested monitor until the last one clears."""
    use_checkpoints(spark)
    return waves.congestion_waves(_classes(spark, data_dir), tables.monitor_sites(spark, data_dir))


def congested_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, connected jams of congested monitors along the graph."""
    shared_root(spark)
    return gr.congested_clusters(_classes(spark, data_dir), tables.monitor_relations(spark, data_dir))


def jam_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes between a jam's start at a monitor and at the next one upstream."""
    episodes = cg.congestion_episodes(_classes(spark, data_dir))
    return gr.jam_travel_time(episodes, tables.monitor_relations(spark, data_dir))


# --- graph ---------------------------------------------------------------------------

def relations_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor graph checked before training."""
    reporting = _valid(spark, data_dir).select("monitor_id").distinct()
    return gr.relations_audit(tables.monitor_relations(spark, data_dir), reporting)


def neighbor_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each listed monitor's mean one minute earlier with the target's."""
    return gr.neighbor_lag_correlation(stored_totals(spark, data_dir), tables.monitor_relations(spark, data_dir))


# --- legacy export ---------------------------------------------------------------------

def legacy_live_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy and live totals side by side on minutes present in both."""
    from jamcast.functions.speed import mean_speed, speed_class

    legacy = legacy_import(spark, data_dir).select(
        "monitor_id", "bucket", F.col("speed_sum").alias("legacy_sum"), F.col("vehicle_count").alias("legacy_count")
    )
    live = live_totals(spark, data_dir).select(
        "monitor_id", "bucket", F.col("speed_sum").alias("live_sum"), F.col("vehicle_count").alias("live_count")
    )
    agree = speed_class(mean_speed("legacy_sum", "legacy_count")) == speed_class(mean_speed("live_sum", "live_count"))
    return legacy.join(live, ["monitor_id", "bucket"]).withColumn("class_agrees", F.coalesce(agree, F.lit(False)))


def legacy_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy export row classified, counted per snapshot day."""
    parsed = tt.parse_legacy(tables.legacy_totals(spark, data_dir))
    readable = parsed.where(F.col("reason").isNull())
    newest = readable.groupBy("monitor_id", "bucket").agg(F.max("snapshot_at").alias("_newest"))
    status = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("vehicle_count") == 0, F.lit("empty"))
        .when(F.col("snapshot_at") < F.col("_newest"), F.lit("superseded"))
        .otherwise(F.lit("kept"))
    )
    return (
        parsed.join(newest, ["monitor_id", "bucket"], "left")
        .groupBy(utc_day("snapshot_at").alias("snapshot_day"), status.alias("status"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def legacy_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy minutes exported more than once with different values."""
    readable = tt.parse_legacy(tables.legacy_totals(spark, data_dir)).where(F.col("reason").isNull()).distinct()
    return (
        readable.groupBy("monitor_id", "bucket")
        .agg(
            F.countDistinct("speed_sum", "vehicle_count").alias("_values"),
            F.countDistinct("snapshot_at").alias("versions"),
            F.min_by("value", "snapshot_at").alias("first_value"),
            F.max_by("value", "snapshot_at").alias("final_value"),
            F.max("snapshot_at").alias("final_snapshot"),
        )
        .where(F.col("_values") >= 2)
        .drop("_values")
    )


def monitor_speed_trend(spark: SparkSession, data_dir: str, this_week: str = "2026-03-02") -> DataFrame:
    """Per monitor and UTC hour of day, the mean speed from ``this_week`` on against that
    of all time before; each vehicle weighs the same."""
    now = F.col("bucket") >= utc_timestamp(this_week)
    means = [F.sum(F.when(part, F.col("speed_sum"))) / F.sum(F.when(part, F.col("vehicle_count"))) for part in (now, ~now)]
    trend = merged_totals(spark, data_dir).groupBy("monitor_id", utc_hour_of_day("bucket").cast("int").alias("hour_of_day"))
    return trend.agg(means[0].alias("mean_speed"), means[1].alias("previous_mean_speed")).withColumns(
        {
            "ratio": F.try_divide("mean_speed", "previous_mean_speed"),
            "is_slower": F.col("mean_speed") < F.col("previous_mean_speed"),
        }
    )
