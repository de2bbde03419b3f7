"""Speed-class models: split, fit, score, evaluate, gate and publish.

A model maps the lagged feature vector of a target to its speed class
(0..6) with a multinomial logistic regression.  Each target (or each
``(run, target)`` group) has its own model, fitted on its own
training rows; splitting, scoring, accuracy and the gate are DataFrame
expressions over all groups at once.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.models import argmax_class, margins
from jamcast.functions.softmax import fit_softmax
from jamcast.functions.time import utc_timestamp
from jamcast.session import use_checkpoints

log = logging.getLogger(__name__)

NUM_CLASSES = 7
MIN_ACCURACY = 0.7
SPLIT_SEED = 11
TRAIN_SHARE = 70

# --- split --------------------------------------------------------------------


def split_hash(target_id, bucket, seed: int = SPLIT_SEED):
    """First 8 hex digits of ``md5('<seed>|<target_id>|<epoch seconds>')`` as
    an unsigned integer.  Depends on nothing but the sample's key."""
    text = F.concat_ws("|", F.lit(str(seed)), F.col(target_id), F.unix_seconds(F.col(bucket)).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_samples(samples: DataFrame, train_share: int = TRAIN_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``is_train``: a reproducible, seeded 70/30 split by sample key."""
    return samples.withColumn("is_train", F.pmod(split_hash("target_id", "bucket", seed), F.lit(100)) < train_share)


# --- registry -------------------------------------------------------------------


def current_models(versions: DataFrame) -> DataFrame:
    """Each target's current model: the latest ``trained_at``, then the
    greatest version text.  Exact copies of a registration count once."""
    cols = [c for c in versions.columns if c != "target_id"]
    return (
        versions.groupBy("target_id")
        .agg(F.max_by(F.struct(*cols), F.struct("trained_at", "version")).alias("_m"))
        .select("target_id", *[F.col(f"_m.{c}").alias(c) for c in cols])
    )


# --- scoring --------------------------------------------------------------------


def score(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Adds ``version`` and ``predicted_class`` for samples whose target has a
    model in ``models`` (``target_id, version, weights, intercepts``).

    The model table holds one row per target, so it is broadcast once its
    size is checked; the margins are array expressions in generated code.
    """
    m = models.select("target_id", "version", "weights", "intercepts")
    return (
        samples.join(m, "target_id")
        .withColumn("predicted_class", argmax_class(margins("weights", "features", "intercepts")))
        .drop("weights", "intercepts")
    )


def accuracy(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Share of rows whose predicted class equals the label, per group."""
    keys = group or ["target_id"]
    hit = (F.col("predicted_class") == F.col("label")).cast("double")
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def gate(acc, min_accuracy: float = MIN_ACCURACY):
    """Accepted only when accuracy is strictly above ``min_accuracy``; a
    missing accuracy never passes."""
    return F.coalesce(acc > F.lit(min_accuracy), F.lit(False))


# --- fitting --------------------------------------------------------------------


def fit_models(
    train: DataFrame,
    group: list[str],
    classes: int = NUM_CLASSES,
    fit_intercept: bool = False,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> DataFrame:
    """Fit one multinomial logistic regression per group.

    ``train`` has the ``group`` columns, ``features ARRAY<DOUBLE>`` and
    ``label INT``.  Returns one row per group with ``weights`` (``classes``
    rows of the group's feature width) and ``intercepts`` (``classes``
    values; zeros unless ``fit_intercept``).  No regularisation; classes absent
    from a group still get rows.

    Each group is fitted in one task, so all fits together are a single job.  A
    group holds at most one row per minute of history, whatever the traffic.  A
    group whose fit fails has no model; the others go on.
    """

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        try:
            features = np.array(rows["features"].tolist(), dtype=float)
            weights, intercepts = fit_softmax(features, rows["label"].to_numpy(), classes, fit_intercept, max_iter, tol)
        except Exception:
            log.exception("no model for %s", key)
            return pd.DataFrame()
        return pd.DataFrame([(*key, weights.tolist(), intercepts.tolist())], columns=[*group, "weights", "intercepts"])

    rows = train.select(*group, "features", "label")
    keys = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name in group)
    schema = f"{keys}, weights array<array<double>>, intercepts array<double>"
    return rows.groupBy(*group).applyInPandas(fit, schema)


def model_status(n_train, n_test, acc, min_accuracy: float = MIN_ACCURACY):
    return (
        F.when(n_train == 0, F.lit("no_train_data"))
        .when(n_test == 0, F.lit("no_test_data"))
        .when(gate(acc, min_accuracy), F.lit("published"))
        .otherwise(F.lit("rejected"))
    )


def train_and_evaluate(
    samples: DataFrame,
    groups: DataFrame,
    group: list[str],
    fit_intercept: bool = False,
    min_accuracy: float = MIN_ACCURACY,
) -> tuple[DataFrame, DataFrame]:
    """Split, fit on the training side, score the test side and gate.

    ``samples`` has ``group`` columns (which include ``target_id`` and must
    identify a model), ``bucket``, ``features`` and ``label``.  ``groups``
    lists every group that must get a row, with or without samples.
    Returns ``(metrics, fitted)``: one metrics row per group with ``n_train,
    n_test, accuracy, status``; and the fitted models of groups with
    training rows.
    """
    use_checkpoints(samples.sparkSession)
    split = split_samples(samples).persist()
    fitted = fit_models(split.where("is_train"), group, fit_intercept=fit_intercept).checkpoint()
    counts = split.groupBy(*group).agg(
        F.count(F.when(F.col("is_train"), True)).alias("n_train"),
        F.count(F.when(~F.col("is_train"), True)).alias("n_test"),
    )
    test = split.where(~F.col("is_train")).join(fitted, group)
    scored = test.withColumn("predicted_class", argmax_class(margins("weights", "features", "intercepts")))
    acc = accuracy(scored, group).select(*group, "accuracy")
    metrics = (
        groups.select(*group)
        .distinct()
        .join(counts, group, "left")
        .join(acc, group, "left")
        .select(
            *group,
            F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
            F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
            "accuracy",
        )
    )
    metrics = metrics.withColumn(
        "accuracy", F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), F.col("accuracy"))
    ).withColumn("status", model_status(F.col("n_train"), F.col("n_test"), F.col("accuracy"), min_accuracy)).checkpoint()
    split.unpersist()
    return metrics, fitted


def version_text(trained_at) -> str:
    return trained_at.strftime("%Y%m%d%H%M%S")


def published_coefficients(metrics: DataFrame, fitted: DataFrame, version: str, trained_at) -> DataFrame:
    """Rows to save and register for the published targets."""
    return (
        metrics.where(F.col("status") == "published")
        .select("target_id")
        .join(fitted, "target_id")
        .select(
            "target_id",
            F.lit(version).alias("version"),
            utc_timestamp(trained_at).alias("trained_at"),
            "weights",
            "intercepts",
        )
    )
