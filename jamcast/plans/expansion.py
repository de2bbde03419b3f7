"""Jobs that widen and review what is forecast: new relations, new targets, older models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcast.functions.models import shape_ok
from jamcast.functions.time import MINUTE_US, add_minutes, utc_micros, utc_timestamp
from jamcast.operators import features as ft
from jamcast.operators import inference
from jamcast.operators import models as md
from jamcast.operators.travel import travel_times
from jamcast.plans.forecasting import SPAN_FIRST, SPAN_LAST
from jamcast.plans.ingest import stored_totals
from jamcast.plans.training import train_targets
from jamcast.session import use_checkpoints
from jamcast.sources import store, tables


def inferred_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four related monitors for every monitor, from how their speeds follow each other."""
    use_checkpoints(spark)
    return inference.inferred_relations(stored_totals(spark, data_dir))


def add_forecast_targets(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Trains models for monitors that are no targets yet, each on itself and its inferred relations.

    The new lists are stored beside the given ones in ``<root>/relations``, models that
    pass the gate in the registry there.
    """
    use_checkpoints(spark)
    root = root or store.run_table(spark, "new_targets")
    totals, given = stored_totals(spark, data_dir), tables.monitor_relations(spark, data_dir)
    new = totals.select(F.col("monitor_id").alias("target_id")).distinct().where(F.col("target_id").rlike(r"\A[0-9]{4}\z"))
    new = new.join(ft.targets(given), "target_id", "left_anti")
    order = Window.partitionBy("target_id").orderBy(F.desc("correlation"), "monitor_id")
    found = inference.inferred_relations(totals).toDF("target_id", "monitor_id", "pairs", "correlation").join(new, "target_id")
    lists = new.select("target_id", F.lit(0).alias("position"), F.col("target_id").alias("monitor_id")).unionByName(
        found.select("target_id", F.row_number().over(order).alias("position"), "monitor_id")
    )
    lists = lists.checkpoint()
    store.write_table(given.select(lists.columns).unionByName(lists), f"{root}/relations")
    metrics = train_targets(spark, totals, lists, root, lookback=None)
    placed = F.sort_array(F.collect_list(F.struct("position", "monitor_id")))
    related = lists.groupBy("target_id").agg(F.transform(placed, lambda x: x["monitor_id"]).alias("related"))
    return metrics.join(related, "target_id").select("target_id", "related", "n_train", "n_test", "accuracy", "status", "version")


def model_version_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable model version over the same minutes, beside the forecast "no change"."""
    totals, relations = stored_totals(spark, data_dir), tables.monitor_relations(spark, data_dir)
    versions = tables.model_versions(spark, data_dir)
    sizes = ft.relation_entries(relations).select("target_id", "n_positions").distinct()
    usable = shape_ok("weights", "intercepts", F.col("n_positions") * ft.LAGS)
    models = versions.dropDuplicates(["target_id", "version"]).join(sizes, "target_id").where(usable)
    shown = ft.next_minute_labels(totals, relations).select("target_id", "bucket", "label")
    before = shown.select("target_id", add_minutes("bucket", 1).alias("bucket"), F.col("label").alias("label_before"))
    in_span = F.col("bucket").between(utc_timestamp(SPAN_FIRST), utc_timestamp(SPAN_LAST))
    minutes = shown.where(in_span).join(before, ["target_id", "bucket"])
    scored = md.score(ft.lag_features(minutes, totals, relations, fill=ft.FORECAST_FILL), models)
    hits = scored.groupBy("target_id", "version").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("predicted_class") == F.col("label")).alias("class_hits"),
        F.count_if(F.col("label_before") == F.col("label")).alias("no_change_hits"),
    )
    current = md.current_models(versions).select("target_id", F.col("version").alias("current"))
    best = Window.partitionBy("target_id").orderBy(F.desc("class_hits"), F.desc("trained_at"), F.desc("version"))
    return (
        hits.join(models.select("target_id", "version", "trained_at"), ["target_id", "version"])
        .join(current, "target_id")
        .withColumn("is_best", F.row_number().over(best) == 1)
        .select("target_id", "version", "n", "class_hits", "no_change_hits", (F.col("version") == F.col("current")).alias("is_current"), "is_best")
    )


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a drive along each corridor takes, for every minute of departure."""
    first, last = (utc_micros(t) // MINUTE_US for t in (SPAN_FIRST, SPAN_LAST))
    return travel_times(stored_totals(spark, data_dir), tables.monitor_sites(spark, data_dir), first, last)
