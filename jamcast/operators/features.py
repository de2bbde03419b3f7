"""Lagged neighbour features and next-minute labels.

For a target ``g`` with an ordered list of ``N`` related monitors and a minute
``t``, the feature vector has ``lags * N`` entries; entry ``(lags - k) * N + p``
is the mean speed of the monitor at list position ``p`` in minute ``t - k``
(``k = 1 .. lags``), or ``fill`` when that monitor has no stored total then.
Minutes are matched as exact timestamps, so the previous day is used just
after midnight and a gap stays a gap (a plain ``lag()`` would skip it).

The vector is assembled by slot, never by the order of ``collect_list``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.speed import mean_speed, speed_class
from jamcast.functions.time import MINUTE_US, add_minutes, minutes_between

LAGS = 3
TRAIN_FILL = -1.0
FORECAST_FILL = 60.0


def relation_entries(relations: DataFrame) -> DataFrame:
    """Distinct ``(target_id, position, monitor_id)`` with ``n_positions``.

    Exact copies of a list entry count once.  ``n_positions`` (``N``) is the
    number of distinct positions of the target.
    """
    entries = relations.select("target_id", "position", "monitor_id").distinct()
    sizes = entries.groupBy("target_id").agg(F.countDistinct("position").cast("int").alias("n_positions"))
    return entries.join(sizes, "target_id")


def targets(relations: DataFrame) -> DataFrame:
    """Distinct target ids of the monitor graph."""
    return relations.select("target_id").distinct()


def neighbor_series(totals: DataFrame, relations: DataFrame) -> DataFrame:
    """Each list entry paired with every stored minute of its monitor."""
    entries = relations.select("target_id", "position", "monitor_id").distinct()
    return totals.join(entries, "monitor_id").select(
        "target_id",
        "position",
        "monitor_id",
        "bucket",
        mean_speed("speed_sum", "vehicle_count").alias("mean_speed"),
    )


def next_minute_labels(totals: DataFrame, relations: DataFrame) -> DataFrame:
    """The target's own class in each minute it has a stored total.

    The label is read from the target's own totals, whether or not the
    target appears in its own list.
    """
    tg = targets(relations).withColumnRenamed("target_id", "monitor_id")
    mean = mean_speed("speed_sum", "vehicle_count")
    return totals.join(tg, "monitor_id", "left_semi").select(
        F.col("monitor_id").alias("target_id"),
        "bucket",
        mean.alias("mean_speed"),
        speed_class(mean).alias("label"),
    )


def lag_features(
    anchors: DataFrame,
    totals: DataFrame,
    relations: DataFrame,
    lags: int = LAGS,
    fill: float = TRAIN_FILL,
    carry: int = 0,
    lead: int = 1,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Feature vectors for distinct ``(target_id, bucket)`` anchors.

    With ``carry``, a missing mean is taken from the monitor's latest earlier minute
    with a total, at most so many minutes before, and ``n_carried`` counts these.
    With a ``lead`` above 1 the last ``lead - 1`` minutes before the anchor are not
    known yet; their means come from ``forecasts`` (``monitor_id, bucket, k, mean``,
    ``k`` being the minutes up to the anchor).

    Returns the anchors' other columns plus ``features ARRAY<DOUBLE>`` and
    ``n_missing INT``.  Anchors of targets absent from the graph get an empty
    vector.

    Plan: each stored mean goes to the anchors that it feeds, those of the
    lists that hold its monitor and of the following ``lags`` minutes.  So minutes
    without traffic, which are most for a quiet monitor, cost nothing; one
    aggregation per anchor places each value in its slot.
    """
    entries = relation_entries(relations)
    means = totals.select("monitor_id", "bucket", mean_speed("speed_sum", "vehicle_count").alias("mean"))
    if carry:
        means = carried(means.join(entries.select("monitor_id").distinct(), "monitor_id", "left_semi"), carry)
    known = means.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(lags)))).where(F.col("k") >= lead)
    if forecasts is not None:
        known = known.unionByName(forecasts, allowMissingColumns=True)
    slot = (F.lit(lags) - F.col("k")) * F.col("n_positions") + F.col("position")
    placed = known.join(entries, "monitor_id").withColumn("slot", slot).withColumn("bucket", add_minutes("bucket", F.col("k")))
    wanted = placed.join(anchors.select("target_id", "bucket"), ["target_id", "bucket"], "left_semi")
    values = [F.map_from_entries(F.collect_list(F.struct("slot", "mean"))).alias("by_slot")]
    if carry:
        values.append(F.count_if(F.col("age") > 0).cast("int").alias("n_carried"))
    found = wanted.groupBy("target_id", "bucket").agg(*values)
    sizes = relation_entries(relations).select("target_id", "n_positions").distinct()
    width = F.coalesce(F.col("n_positions"), F.lit(0)) * F.lit(lags)
    slots = F.sequence(F.lit(0), width - 1)
    vector = F.when(
        width > 0,
        F.transform(slots, lambda i: F.coalesce(F.try_element_at(F.col("by_slot"), i), F.lit(fill))),
    ).otherwise(F.array().cast("array<double>"))
    missing = F.when(
        width > 0,
        F.size(F.filter(slots, lambda i: F.try_element_at(F.col("by_slot"), i).isNull())),
    ).otherwise(F.lit(0))
    return (
        anchors.join(sizes, "target_id", "left")
        .join(found, ["target_id", "bucket"], "left")
        .withColumn("features", vector.cast("array<double>"))
        .withColumn("n_missing", missing.cast("int"))
        .drop("by_slot", "n_positions")
    )


def carried(means: DataFrame, minutes: int) -> DataFrame:
    """``means`` with gaps filled from the latest earlier minute, and its ``age`` in minutes.

    A monitor has at most one mean per minute, so a window over one of them grows
    with the time span, not with traffic.
    """
    following = F.lead("bucket").over(Window.partitionBy("monitor_id").orderBy("bucket"))
    last = F.coalesce(F.least(minutes_between(following, "bucket") - 1, F.lit(minutes)), F.lit(minutes)).cast("int")
    aged = means.withColumn("age", last).withColumn("age", F.explode(F.sequence(F.lit(0), "age")))
    return aged.withColumn("bucket", add_minutes("bucket", F.col("age")))


def training_samples(
    totals: DataFrame,
    relations: DataFrame,
    as_of=None,
    lookback: int | None = 60,
    lags: int = LAGS,
    fill: float = TRAIN_FILL,
) -> DataFrame:
    """``(target_id, bucket, features, label)`` for every labelled minute.

    With ``as_of`` and ``lookback`` the label minutes run from
    ``as_of - (lookback - lags)`` to ``as_of`` inclusive (58 minutes for the
    default hour); ``lookback=None`` keeps all history.  A sample is kept even
    when all its features are missing.
    """
    labels = next_minute_labels(totals, relations)
    if as_of is not None and lookback is not None:
        hi = as_of
        lo = F.timestamp_micros(F.unix_micros(hi) - F.lit((lookback - lags) * MINUTE_US))
        labels = labels.where((F.col("bucket") >= lo) & (F.col("bucket") <= hi))
        # The features reach back ``lookback`` minutes; say so on the scan.
        first = F.timestamp_micros(F.unix_micros(hi) - F.lit(lookback * MINUTE_US))
        totals = totals.where((F.col("bucket") >= first) & (F.col("bucket") < hi))
    anchors = labels.select("target_id", "bucket", "label")
    return lag_features(anchors, totals, relations, lags=lags, fill=fill).select(
        "target_id", "bucket", "features", "label"
    )
