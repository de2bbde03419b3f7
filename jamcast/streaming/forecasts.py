"""Streaming forecasts and per-minute classes.

Forecasts for minute ``t + 1`` use the stream's own totals of minutes
``t - 2 .. t``.  Each micro-batch upserts the running totals it changed, then
recomputes the forecasts those minutes feed (a total of minute ``m`` feeds the
forecasts of ``m + 1 .. m + 3``) from the totals table as it now stands, and
upserts them.  When the stream has caught up, the forecasts table equals a
batch forecast over the final stream totals.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.time import MINUTE_US
from jamcast.operators import features as ft
from jamcast.operators import forecasting as fc
from jamcast.operators import totals as tt
from jamcast.operators.pairing import for_every
from jamcast.sources import store
from jamcast.streaming.ingest import run_totals

FORECAST_SCHEMA = (
    "target_id STRING, bucket TIMESTAMP, predicted_class INT, is_clear BOOLEAN, version STRING, write_id BIGINT"
)
CLASSES_SCHEMA = (
    "monitor_id STRING, bucket TIMESTAMP, vehicle_count BIGINT, mean_speed DOUBLE, speed_class INT, "
    "is_clear BOOLEAN, day DATE, write_id BIGINT"
)


def start_minute_classes(raw: DataFrame, root: str, trigger: dict | None = None):
    """Keep per-minute mean speed, class and verdict current in ``<root>/classes``, from ``<root>/totals``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.upsert(tt.with_classes(batch).drop("speed_sum"), f"{root}/classes", batch_id, ["day"])

    return run_totals(raw, root, "classes", trigger, sink)


def minute_classes_view(spark: SparkSession, root: str) -> DataFrame:
    table = spark.read.schema(CLASSES_SCHEMA).parquet(f"{root}/classes")
    return store.latest(table, ["monitor_id", "bucket"]).select(
        "monitor_id", "bucket", "vehicle_count", "mean_speed", "speed_class", "is_clear"
    )


def start_forecasts(raw: DataFrame, relations: DataFrame, versions: DataFrame, root: str, trigger: dict | None = None):
    """Stream totals into ``<root>/totals`` and forecasts into ``<root>/forecasts``."""
    models = fc.model_table(versions, relations).where("usable").persist()
    modelled = ft.targets(relations).join(models.select("target_id"), "target_id", "left_semi").persist()
    spark = raw.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        changed = batch.select("bucket").distinct()
        first, last = batch.agg(*[F.coalesce(f("day"), F.current_date()) for f in (F.min, F.max)]).first()
        # The forecasts that follow need the three minutes before a changed one and the two after it.
        day = datetime.timedelta(days=1)
        totals = store.read_totals(spark, f"{root}/totals", (first - day, last + day)).select(*tt.TOTALS_COLUMNS)
        # Minutes whose forecast may change: t + 1 for every changed minute
        # t - k (k = 0, 1, 2) that has a total, since only minutes with a
        # reading trigger a forecast of the following minute.
        affected_from = changed.select(
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(2)),
                    lambda k: F.timestamp_micros(F.unix_micros("bucket") + k.cast("bigint") * F.lit(MINUTE_US)),
                )
            ).alias("t")
        ).distinct()
        reported = totals.select(F.col("bucket").alias("t")).distinct()
        minutes = affected_from.join(reported, "t", "left_semi").select(
            F.timestamp_micros(F.unix_micros("t") + F.lit(MINUTE_US)).alias("bucket")
        )
        anchors = for_every(minutes, modelled)
        feats = ft.lag_features(anchors, totals, relations, fill=ft.FORECAST_FILL)
        out = fc.predict(feats, models).select("target_id", "bucket", "predicted_class", "is_clear", "version")
        store.upsert(out, f"{root}/forecasts", batch_id, [])
        batch.unpersist()

    return run_totals(raw, root, "forecasts", trigger, sink)


def forecasts_view(spark: SparkSession, root: str) -> DataFrame:
    table = spark.read.schema(FORECAST_SCHEMA).parquet(f"{root}/forecasts")
    return store.latest(table, ["target_id", "bucket"]).select(
        "target_id", "bucket", "predicted_class", "is_clear", "version"
    )
