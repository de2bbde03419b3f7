"""Forecast jobs: requests, features, answers, the forecasts table, bulk
forecasts, backtests and the end-to-end train-then-forecast run."""

from __future__ import annotations

import functools
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.speed import mean_speed, speed_class
from jamcast.functions.time import MINUTE_US, utc_day, utc_micros, utc_timestamp
from jamcast.operators import features as ft
from jamcast.operators import forecasting as fc
from jamcast.operators.drift import drift_alerts
from jamcast.plans.ingest import legacy_import, live_totals
from jamcast.plans.training import AS_OF, stored_totals, train_targets
from jamcast.session import use_checkpoints
from jamcast.sources import store, tables

SPAN_FIRST = "2026-03-02 00:00"
SPAN_LAST = "2026-03-04 23:59"

ANSWER_COLUMNS = ["request_id", "target_id", "bucket", "predicted_class", "is_clear", "version", "status"]


def parse_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with their minute read, expanded to targets, bad ones flagged."""
    return fc.parse_requests(tables.forecast_requests(spark, data_dir), tables.monitor_relations(spark, data_dir))


def requested_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored totals from the first minute that any request needs to the last;
    nothing else is read from the topic."""
    minute = F.unix_micros("bucket")
    span = parse_forecast_requests(spark, data_dir).where(F.col("status") == fc.OK).agg(F.min(minute), F.max(minute)).first()
    first, last = (at or 0 for at in span)
    return stored_totals(spark, data_dir, (first - ft.LAGS * MINUTE_US, last))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors for each distinct requested target and minute."""
    req = parse_forecast_requests(spark, data_dir).where(F.col("status") == fc.OK)
    anchors = req.select("target_id", "bucket").distinct()
    return ft.lag_features(
        anchors, requested_totals(spark, data_dir), tables.monitor_relations(spark, data_dir), fill=ft.FORECAST_FILL
    ).select("target_id", "bucket", "features", "n_missing")


def _answer(spark: SparkSession, data_dir: str, totals: DataFrame, versions: DataFrame) -> DataFrame:
    rel = tables.monitor_relations(spark, data_dir)
    req = fc.parse_requests(tables.forecast_requests(spark, data_dir), rel)
    return fc.forecast(req, totals, rel, versions)


def store_forecasts(answers: DataFrame, root: str, write_id: int) -> None:
    """Upsert answered requests into the forecasts table in submission order
    and write the report lines beside it."""
    latest = fc.latest_per_minute(answers)
    store.upsert_forecasts(latest, f"{root}/forecasts", write_id)
    fc.report_lines(answers).write.mode("overwrite").text(f"{root}/report")


def forecast_congestion(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answer every forecast request with the current published models, store
    the forecasts table and the report lines, and return the answers.

    With the ``root`` of a training run, the models are those registered there
    and the forecasts table is kept there from run to run.
    """
    versions = store.read_registry(spark, root) if root else tables.model_versions(spark, data_dir)
    answers = _answer(spark, data_dir, requested_totals(spark, data_dir), versions).persist()
    store_forecasts(answers, root or store.run_table(spark, "forecast"), time.time_ns())
    return answers.select(*ANSWER_COLUMNS)


def forecast_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts table after all requests: one row per target and minute,
    the latest submitted request's."""
    answers = _answer(spark, data_dir, requested_totals(spark, data_dir), tables.model_versions(spark, data_dir))
    root = store.run_table(spark, "forecast_store")
    latest = fc.latest_per_minute(answers)
    store.upsert_forecasts(latest, root, write_id=1)
    return store.read_forecasts(spark, root).select(
        "target_id", "bucket", "predicted_class", "is_clear", "version", "status", "request_id"
    )


def every_minute(targets: DataFrame, earlier: int = 0) -> DataFrame:
    """Each target in each minute of the message span and of ``earlier`` minutes before.

    Each target generates its own minutes (a generator, not a join), so they are
    built map-side from the target list."""
    lo, hi = utc_micros(SPAN_FIRST) - earlier * MINUTE_US, utc_micros(SPAN_LAST)
    steps = F.sequence(F.lit(0), F.lit((hi - lo) // MINUTE_US))
    minutes = F.transform(steps, lambda k: F.timestamp_micros(F.lit(lo) + k.cast("bigint") * F.lit(MINUTE_US)))
    return targets.select("target_id", F.explode(minutes).alias("bucket"))


def forecast_every_minute(spark: SparkSession, data_dir: str, totals: DataFrame | None = None) -> DataFrame:
    """Class and verdict of every target with a usable model in every minute
    of the message span."""
    totals = totals if totals is not None else stored_totals(spark, data_dir)
    rel = tables.monitor_relations(spark, data_dir)
    models = fc.model_table(tables.model_versions(spark, data_dir), rel).where("usable")
    anchors = every_minute(ft.targets(rel).join(models.select("target_id"), "target_id", "left_semi"))
    feats = ft.lag_features(anchors, totals, rel, fill=ft.FORECAST_FILL)
    return fc.predict(feats, models).select("target_id", "bucket", "predicted_class", "is_clear", "version")


def with_actual(forecasts: DataFrame, totals: DataFrame) -> DataFrame:
    """Forecasts of minutes with a total, and the class ``actual`` that the target showed."""
    actual = speed_class(mean_speed("speed_sum", "vehicle_count")).alias("actual")
    shown = totals.select(F.col("monitor_id").alias("target_id"), "bucket", actual)
    return forecasts.join(shown, ["target_id", "bucket"])


def hits(compared: DataFrame, *keys) -> DataFrame:
    """Forecasts, right classes and right verdicts per key."""
    return compared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("predicted_class") == F.col("actual"), True)).alias("class_hits"),
        F.count(F.when(F.col("is_clear") == (F.col("actual") > 3), True)).alias("verdict_hits"),
    ).withColumn("hit_rate", F.col("class_hits") / F.col("n"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute forecasts against the class each target actually showed, per
    target and UTC day."""
    totals = stored_totals(spark, data_dir)
    compared = with_actual(forecast_every_minute(spark, data_dir, totals), totals)
    return hits(compared, "target_id", utc_day("bucket").alias("day"))


def forecast_lead_accuracy(spark: SparkSession, data_dir: str, leads: int = ft.LAGS) -> DataFrame:
    """How often forecasts made 1 to ``leads`` minutes ahead are right, per target.

    A forecast further ahead needs the means of minutes that are not over yet.  It
    takes the middle of the class forecast for them at a shorter lead, from the same
    totals, so each lead is one join with the forecasts made before.
    """
    use_checkpoints(spark)
    totals, relations = stored_totals(spark, data_dir), tables.monitor_relations(spark, data_dir)
    models = fc.model_table(tables.model_versions(spark, data_dir), relations).where("usable").checkpoint()
    modelled = ft.targets(relations).join(models.select("target_id"), "target_id", "left_semi")
    made, results = [], []
    for lead in range(1, leads + 1):
        steps = [
            made[lead - k - 1].select(
                F.col("target_id").alias("monitor_id"), "bucket", F.lit(k).alias("k"), (F.col("predicted_class") * 10.0 + 5.0).alias("mean")
            )
            for k in range(1, lead)
        ]
        features = ft.lag_features(
            every_minute(modelled, leads - lead), totals, relations, fill=ft.FORECAST_FILL, lead=lead,
            forecasts=functools.reduce(DataFrame.unionByName, steps) if steps else None,
        )
        made.append(fc.predict(features, models).select("target_id", "bucket", "predicted_class", "is_clear").checkpoint())
        in_span = made[-1].where(F.col("bucket") >= utc_timestamp(SPAN_FIRST))
        results.append(hits(with_actual(in_span, totals), "target_id").withColumn("lead", F.lit(lead)))
    return functools.reduce(DataFrame.unionByName, results).select("target_id", "lead", "n", "class_hits", "verdict_hits", "hit_rate")


def model_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each target's forecasts were worse than the publishing gate would accept."""
    totals = stored_totals(spark, data_dir)
    return drift_alerts(with_actual(forecast_every_minute(spark, data_dir, totals), totals))


def train_and_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """End to end: write the stored minute totals, train and publish models
    (accuracy log and registry), then answer every request with the current
    models, where a freshly published model is the newest version of its
    target, and write the forecasts table."""
    root = store.run_table(spark, "end_to_end")
    totals_path = f"{root}/totals"
    store.upsert_totals(legacy_import(spark, data_dir).withColumn("source", F.lit("legacy")), totals_path, write_id=1)
    store.upsert_totals(live_totals(spark, data_dir).withColumn("source", F.lit("live")), totals_path, write_id=2)
    totals = store.read_totals(spark, totals_path).persist()
    rel = tables.monitor_relations(spark, data_dir)
    train_targets(spark, totals, rel, root, as_of=as_of)
    published = spark.read.schema(
        "target_id STRING, version STRING, trained_at TIMESTAMP, path STRING, "
        "weights ARRAY<ARRAY<DOUBLE>>, intercepts ARRAY<DOUBLE>"
    ).parquet(f"{root}/registry")
    existing = tables.model_versions(spark, data_dir)
    # A new registration is newer than every registered version of its target.
    newest = existing.groupBy("target_id").agg(F.max("trained_at").alias("_newest"))
    fresh = published.join(newest, "target_id", "left").withColumn(
        "trained_at", F.greatest("trained_at", F.timestamp_micros(F.unix_micros("_newest") + F.lit(1_000_000)))
    ).drop("_newest")
    versions = existing.unionByName(fresh.select(*existing.columns))
    answers = _answer(spark, data_dir, totals, versions).persist()
    store_forecasts(answers, root, time.time_ns())
    return answers.select(*ANSWER_COLUMNS)
