"""Feature, label and model jobs over the stored minute totals."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.models import argmax_class, margins
from jamcast.functions.time import HOUR_US, MINUTE_US, utc_compact, utc_micros, utc_timestamp
from jamcast.operators import features as ft
from jamcast.operators import models as md
from jamcast.operators.forecasting import model_table
from jamcast.plans.ingest import stored_totals
from jamcast.session import use_checkpoints
from jamcast.sources import store, tables

# The last minute of the message span, used as "now" when training.
AS_OF = "2026-03-04 23:59"
LOOKBACK = 60


def _relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.monitor_relations(spark, data_dir)


def neighbor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target paired with the stored minute series of every monitor in
    its list, keeping list positions."""
    return ft.neighbor_series(stored_totals(spark, data_dir), _relations(spark, data_dir))


def next_minute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's speed class in every minute it has a stored total."""
    return ft.next_minute_labels(stored_totals(spark, data_dir), _relations(spark, data_dir))


def recent_totals(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback: int = LOOKBACK) -> DataFrame:
    """The stored totals of the ``lookback`` minutes before ``as_of`` and of its own
    minute; nothing else is read from the topic."""
    last = datetime.datetime.fromisoformat(as_of)
    return stored_totals(
        spark, data_dir, (last - datetime.timedelta(minutes=lookback), last + datetime.timedelta(minutes=1))
    )


def build_training_samples(spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback: int = LOOKBACK) -> DataFrame:
    """Training samples of the last ``lookback`` minutes before ``as_of``."""
    return ft.training_samples(
        recent_totals(spark, data_dir, as_of, lookback), _relations(spark, data_dir), as_of=utc_timestamp(as_of), lookback=lookback
    )


def history_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples over the whole stored history."""
    return ft.training_samples(stored_totals(spark, data_dir), _relations(spark, data_dir), lookback=None)


def imputed_features(spark: SparkSession, data_dir: str, carry: int = 10) -> DataFrame:
    """History samples in which a missing mean comes from the monitor's latest earlier
    minute, at most ``carry`` minutes before."""
    totals, relations = stored_totals(spark, data_dir), _relations(spark, data_dir)
    labels = ft.next_minute_labels(totals, relations).select("target_id", "bucket", "label")
    return ft.lag_features(labels, totals, relations, carry=carry).select(
        "target_id", "bucket", "features", "label", F.coalesce("n_carried", F.lit(0)).alias("n_carried"), "n_missing"
    )


def training_window_accuracy(
    spark: SparkSession, data_dir: str, cut_off: str = "2026-03-04 12:00", hours: tuple = (1, 24, 168)
) -> DataFrame:
    """How well models trained on the last hour, day and week before ``cut_off`` forecast
    the minutes after it."""
    use_checkpoints(spark)
    relations, cut = _relations(spark, data_dir), utc_timestamp(cut_off)
    samples = history_training_samples(spark, data_dir).checkpoint()
    before = (F.lit(utc_micros(cut_off)) - F.unix_micros("bucket")) / HOUR_US
    spans = F.array(*map(F.lit, hours))
    train = samples.where(F.col("bucket") < cut).withColumn("hours", F.explode(F.filter(spans, lambda h: before <= h)))
    test = samples.where(F.col("bucket") >= cut)
    fitted = md.fit_models(train, ["target_id", "hours"])
    scored = test.join(fitted, "target_id").withColumn("predicted_class", argmax_class(margins("weights", "features", "intercepts")))
    n_train = train.groupBy("target_id", "hours").agg(F.count("*").alias("n_train"))
    n_test = test.groupBy("target_id").agg(F.count("*").alias("n_test"))
    return (
        ft.targets(relations)
        .withColumn("hours", F.explode(spans))
        .join(n_train, ["target_id", "hours"], "left")
        .join(n_test, "target_id", "left")
        .join(md.accuracy(scored, ["target_id", "hours"]), ["target_id", "hours"], "left")
        .select("target_id", "hours", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_train", "n_test")], "accuracy")
    )


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible 70/30 side of each recent training sample."""
    return md.split_samples(build_training_samples(spark, data_dir)).select("target_id", "bucket", "is_train")


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: history samples, share of filled features, and samples with
    every feature filled."""
    s = history_training_samples(spark, data_dir)
    fill = F.lit(ft.TRAIN_FILL)
    n_filled = F.size(F.filter("features", lambda x: x == fill))
    return s.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("samples"),
        (F.sum(n_filled) / F.sum(F.size("features"))).alias("missing_share"),
        F.count(F.when((n_filled == F.size("features")), True)).alias("all_missing"),
    )


def label_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and class: history samples on each side of the split."""
    s = md.split_samples(history_training_samples(spark, data_dir))
    return s.groupBy("target_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_train"), True)).alias("n_train"),
        F.count(F.when(~F.col("is_train"), True)).alias("n_test"),
    )


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's current published model and its shape."""
    cur = md.current_models(tables.model_versions(spark, data_dir))
    return cur.select(
        "target_id",
        "version",
        "trained_at",
        "path",
        F.size("weights").alias("n_weights"),
        F.size(F.element_at("weights", 1)).alias("n_features"),
        F.col("intercepts").isNotNull().alias("has_intercepts"),
    )


def model_versions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published models checked against the graph, per target."""
    versions = tables.model_versions(spark, data_dir)
    rel = _relations(spark, data_dir)
    sizes = ft.relation_entries(rel).select("target_id", "n_positions").distinct()
    counts = versions.groupBy("target_id").agg(
        F.countDistinct("version").alias("versions"),
        (F.count(F.lit(1)) - F.countDistinct("version")).alias("copies"),
    )
    cur = model_table(versions, rel).select("target_id", F.col("version").alias("current_version"), "usable")
    ids = ft.targets(rel).unionByName(versions.select("target_id")).distinct()
    in_graph = ft.targets(rel).withColumn("in_graph", F.lit(True))
    return (
        ids.join(counts, "target_id", "left")
        .join(cur, "target_id", "left")
        .join(in_graph, "target_id", "left")
        .join(sizes, "target_id", "left")
        .select(
            "target_id",
            F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
            F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
            "current_version",
            F.coalesce("usable", F.lit(False)).alias("usable"),
            F.coalesce("in_graph", F.lit(False)).alias("in_graph"),
        )
    )


def model_freshness(spark: SparkSession, data_dir: str, reference: str = "2026-03-05 00:00") -> DataFrame:
    """How old each target's current model is at ``reference``."""
    cur = md.current_models(tables.model_versions(spark, data_dir)).select(
        "target_id", F.col("version").alias("current_version"), "trained_at"
    )
    ref_us = utc_micros(reference)
    age = (F.lit(ref_us) - F.unix_micros("trained_at")) / F.lit(86_400_000_000.0)
    return (
        ft.targets(_relations(spark, data_dir))
        .join(cur, "target_id", "left")
        .select(
            "target_id",
            "current_version",
            "trained_at",
            age.alias("age_days"),
            F.col("trained_at").isNotNull().alias("has_model"),
        )
    )


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history sample scored by its target's current usable model."""
    rel = _relations(spark, data_dir)
    models = model_table(tables.model_versions(spark, data_dir), rel).where("usable")
    return md.score(history_training_samples(spark, data_dir), models).select(
        "target_id", "bucket", "version", "label", "predicted_class"
    )


def _held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.split_samples(score_samples(spark, data_dir)).where(~F.col("is_train"))


def evaluate_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of each current usable model and the 0.7 gate."""
    rel = _relations(spark, data_dir)
    models = model_table(tables.model_versions(spark, data_dir), rel).where("usable").select("target_id", "version")
    acc = md.accuracy(_held_out(spark, data_dir))
    return models.join(acc, "target_id", "left").select(
        "target_id",
        "version",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_test"),
        "accuracy",
        md.gate(F.col("accuracy")).alias("passes"),
    )


def class_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out counts per target, true class and forecast class."""
    return _held_out(spark, data_dir).groupBy("target_id", "label", "predicted_class").agg(
        F.count(F.lit(1)).alias("n")
    )


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)


def fit_speed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one 7-class model per target on its training side, save each model
    and return its weights, intercepts and training accuracy."""
    train = md.split_samples(build_training_samples(spark, data_dir)).where("is_train").persist()
    fitted = md.fit_models(train, ["target_id"]).persist()
    scored = train.join(fitted, "target_id").withColumn(
        "predicted_class", argmax_class(margins("weights", "features", "intercepts"))
    )
    acc = md.accuracy(scored).select("target_id", F.col("n").alias("n_train"), F.col("accuracy").alias("train_accuracy"))
    root = store.run_table(spark, "models")
    version = md.version_text(_now())
    store.save_models(fitted.withColumn("version", F.lit(version)), root)
    train.unpersist()
    return fitted.join(acc, "target_id").select("target_id", "n_train", "weights", "intercepts", "train_accuracy")


def train_targets(
    spark: SparkSession,
    totals: DataFrame,
    relations: DataFrame,
    root: str,
    as_of: str = AS_OF,
    lookback: int = LOOKBACK,
    fit_intercept: bool = False,
    min_accuracy: float = md.MIN_ACCURACY,
    trained_at: datetime.datetime | None = None,
) -> DataFrame:
    """Train, evaluate, log and publish one model per target.

    Writes the accuracy log (replacing the previous run's), saves every
    published model, and only then appends it to the registry below
    ``root``.  Returns one row per target of the graph with ``n_train,
    n_test, accuracy, status, version``.
    """
    trained_at = trained_at or _now()
    version = md.version_text(trained_at)
    samples = ft.training_samples(totals, relations, as_of=utc_timestamp(as_of), lookback=lookback)
    metrics, fitted = md.train_and_evaluate(
        samples, ft.targets(relations), ["target_id"], fit_intercept=fit_intercept, min_accuracy=min_accuracy
    )
    metrics = metrics.withColumn(
        "version", F.when(F.col("status") == "published", F.lit(version))
    ).persist()
    store.write_accuracy_log(metrics, f"{root}/accuracy_log")
    saved = store.save_models(md.published_coefficients(metrics, fitted, version, trained_at), f"{root}/models")
    store.register_models(saved, f"{root}/registry")
    return metrics.select("target_id", "n_train", "n_test", "accuracy", "status", "version")


def train_speed_models(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train and gate the per-target models on the last hour of stored totals.

    With the same ``root`` in each run, a run replaces the accuracy log of the
    one before, and forecasts can use the models from the registry there.
    """
    root = root or store.run_table(spark, "training")
    return train_targets(spark, recent_totals(spark, data_dir), _relations(spark, data_dir), root)


def train_speed_models_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`train_speed_models`, with one fitted intercept per class."""
    root = store.run_table(spark, "training_intercept")
    return train_targets(
        spark, recent_totals(spark, data_dir), _relations(spark, data_dir), root, fit_intercept=True
    )


def rolling_retrain(
    spark: SparkSession,
    data_dir: str,
    first: str = "2026-03-02 00:59",
    last: str = "2026-03-04 23:59",
) -> DataFrame:
    """Retrain every target at minute 59 of each hour from ``first`` to
    ``last`` and record held-out accuracy and the gate per hour.

    All hours are trained together: the samples of each ``as_of`` form their
    own groups, each with a fit of its own.  The
    accuracy log is appended per hour and published models are registered in
    hour order.
    """
    totals = stored_totals(spark, data_dir)
    rel = _relations(spark, data_dir)
    lo, hi = utc_micros(first), utc_micros(last)
    labels = ft.next_minute_labels(totals, rel)
    # A label minute t serves every run whose window holds it:
    # as_of - (LOOKBACK - LAGS) <= t <= as_of, with as_of at minute 59 of an
    # hour inside the span.  Candidates are minute 59 of t's hour and of the
    # following hours that the window can reach.
    span_us = (LOOKBACK - ft.LAGS) * MINUTE_US
    t_us = F.unix_micros("bucket")
    own_run = t_us - F.pmod(t_us, F.lit(HOUR_US)) + F.lit(59 * MINUTE_US)
    offsets = F.sequence(F.lit(0), F.lit(span_us // HOUR_US + 1))
    runs = (
        labels.withColumn("_run", F.explode(F.transform(offsets, lambda k: own_run + k * F.lit(HOUR_US))))
        .where((F.col("_run") >= t_us) & (F.col("_run") - F.lit(span_us) <= t_us))
        .where((F.col("_run") >= F.lit(lo)) & (F.col("_run") <= F.lit(hi)))
        .select("target_id", "bucket", "label", F.timestamp_micros("_run").alias("as_of"))
    )
    feats = ft.lag_features(runs.select("target_id", "bucket").distinct(), totals, rel, fill=ft.TRAIN_FILL)
    samples = runs.join(feats, ["target_id", "bucket"])
    n_runs = (hi - lo) // HOUR_US + 1
    groups = ft.targets(rel).withColumn(
        "as_of",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(n_runs - 1)), lambda k: F.timestamp_micros(F.lit(lo) + k * F.lit(HOUR_US)))),
    )
    metrics, fitted = md.train_and_evaluate(samples, groups, ["as_of", "target_id"])
    root = store.run_table(spark, "rolling")
    metrics = metrics.persist()
    # The accuracy log gets one partition per hour, appended in hour order.
    metrics.write.mode("append").partitionBy("as_of").parquet(f"{root}/accuracy_log")
    # Each hour's published models are saved, then registered with the hour
    # as their training time, so the newest registration after any hour is
    # the last model published up to it.
    published = (
        metrics.where(F.col("status") == "published")
        .join(fitted, ["as_of", "target_id"])
        .select(
            "target_id",
            utc_compact("as_of").alias("version"),
            F.col("as_of").alias("trained_at"),
            "weights",
            "intercepts",
        )
    )
    saved = store.save_models(published, f"{root}/models")
    store.register_models(saved.orderBy("trained_at"), f"{root}/registry")
    return metrics.select("as_of", "target_id", "n_train", "n_test", "accuracy", "status")
