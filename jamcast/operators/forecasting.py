"""Forecast requests: parsing, features, scoring and the forecasts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.models import argmax_class, margins, shape_ok
from jamcast.functions.requests import parse_minute_text
from jamcast.functions.speed import is_clear
from jamcast.functions.time import utc_day, utc_minute_of_day
from jamcast.operators.features import FORECAST_FILL, LAGS, lag_features, relation_entries, targets
from jamcast.operators.models import current_models
from jamcast.operators.pairing import for_every

OK = "ok"
BAD_REQUEST = "bad_request"
UNKNOWN_TARGET = "unknown_target"
NO_MODEL = "no_model"
BAD_MODEL = "bad_model"


def parse_requests(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """One row per request and target: ``request_id, submitted_at, target_id,
    bucket, status``.

    A request without a target expands to every target of the graph; a
    target that is not in the graph gives ``unknown_target``; an unreadable
    minute gives ``bad_request`` (with the request's own target, maybe null).
    """
    tg = targets(relations).withColumn("_known", F.lit(True))
    parsed = requests.select(
        "request_id", "submitted_at", "target_id", parse_minute_text("minute_text").alias("bucket")
    )
    bad = parsed.where(F.col("bucket").isNull()).select(
        "request_id", "submitted_at", "target_id", "bucket", F.lit(BAD_REQUEST).alias("status")
    )
    good = parsed.where(F.col("bucket").isNotNull())
    # A request without a target fans out to every target of the graph.
    everyone = for_every(good.where(F.col("target_id").isNull()).drop("target_id"), targets(relations))
    named = good.where(F.col("target_id").isNotNull()).join(tg, "target_id", "left")
    return (
        everyone.select("request_id", "submitted_at", "target_id", "bucket", F.lit(OK).alias("status"))
        .unionByName(
            named.select(
                "request_id",
                "submitted_at",
                "target_id",
                F.col("bucket"),
                F.when(F.col("_known"), F.lit(OK)).otherwise(F.lit(UNKNOWN_TARGET)).alias("status"),
            )
        )
        .unionByName(bad)
    )


def model_table(versions: DataFrame, relations: DataFrame, lags: int = LAGS) -> DataFrame:
    """Each target's current model with ``usable``: weights of 7 rows of
    ``lags x N`` values and intercepts null or 7 values."""
    sizes = relation_entries(relations).select("target_id", "n_positions").distinct()
    cur = current_models(versions.select("target_id", "version", "trained_at", "weights", "intercepts"))
    n_features = F.coalesce(F.col("n_positions"), F.lit(0)) * F.lit(lags)
    return cur.join(sizes, "target_id", "left").select(
        "target_id",
        "version",
        "weights",
        "intercepts",
        shape_ok("weights", "intercepts", n_features).alias("usable"),
    )


def predict(features: DataFrame, models: DataFrame) -> DataFrame:
    """Adds ``predicted_class``, ``is_clear`` and ``version`` from usable
    models; rows whose target has no usable model get nulls."""
    m = models.where("usable").select("target_id", "version", "weights", "intercepts")
    cls = argmax_class(margins("weights", "features", "intercepts"))
    return (
        features.join(m, "target_id", "left")
        .withColumn("predicted_class", F.when(F.col("weights").isNotNull(), cls))
        .withColumn("is_clear", is_clear("predicted_class"))
        .drop("weights", "intercepts")
    )


def forecast(
    requests: DataFrame,
    totals: DataFrame,
    relations: DataFrame,
    versions: DataFrame,
    fill: float = FORECAST_FILL,
) -> DataFrame:
    """Answer parsed requests: ``request_id, target_id, bucket,
    predicted_class, is_clear, version, status`` (plus ``submitted_at``).

    Features are built once per distinct ``(target, minute)`` and the models
    are joined once per target, whatever the number of repeated requests.
    """
    ok = requests.where(F.col("status") == OK)
    anchors = ok.select("target_id", "bucket").distinct()
    feats = lag_features(anchors, totals, relations, fill=fill).select("target_id", "bucket", "features")
    models = model_table(versions, relations)
    status_models = models.select("target_id", "usable")
    scored = predict(feats, models)
    answered = (
        requests.join(status_models, "target_id", "left")
        .join(scored, ["target_id", "bucket"], "left")
        .withColumn(
            "status",
            F.when(F.col("status") != OK, F.col("status"))
            .when(F.col("usable").isNull(), F.lit(NO_MODEL))
            .when(~F.col("usable"), F.lit(BAD_MODEL))
            .otherwise(F.lit(OK)),
        )
    )
    good = F.col("status") == OK
    return answered.select(
        "request_id",
        "submitted_at",
        "target_id",
        "bucket",
        F.when(good, F.col("predicted_class")).alias("predicted_class"),
        F.when(good, F.col("is_clear")).alias("is_clear"),
        F.when(good, F.col("version")).alias("version"),
        "status",
    )


def latest_per_minute(forecasts: DataFrame) -> DataFrame:
    """The forecasts table after requests are applied in submission order:
    per ``(target_id, bucket)`` the row of the latest ``submitted_at``, then
    the largest ``request_id``."""
    keep = forecasts.where(F.col("status").isin(OK, NO_MODEL))
    cols = ["predicted_class", "is_clear", "version", "status", "request_id"]
    return (
        keep.groupBy("target_id", "bucket")
        .agg(F.max_by(F.struct(*cols), F.struct("submitted_at", "request_id")).alias("_w"))
        .select("target_id", "bucket", *[F.col(f"_w.{c}").alias(c) for c in cols])
    )


def _utc_text(bucket: str):
    minute = utc_minute_of_day(bucket)
    return F.format_string(
        "%s %02d:%02d", utc_day(bucket).cast("string"), (minute / 60).cast("int"), F.pmod(minute, F.lit(60)).cast("int")
    )


def report_lines(forecasts: DataFrame) -> DataFrame:
    """Human-readable report lines: target, minute, class and verdict."""
    return forecasts.where(F.col("status") == OK).select(
        F.format_string(
            "%s %s class %d %s",
            F.col("target_id"),
            _utc_text("bucket"),
            F.col("predicted_class"),
            F.when(F.col("is_clear"), F.lit("clear")).otherwise(F.lit("not clear")),
        ).alias("line")
    )

