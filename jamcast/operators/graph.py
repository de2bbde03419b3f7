"""The monitor graph: audits, congested clusters, neighbour correlation and
jam propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.speed import mean_speed
from jamcast.functions.time import MINUTE_US, minutes_between

#: Minutes in an array, and arrays in a row, of a packed series.
PACKED, ARRAYS = 30, 16


def relations_audit(relations: DataFrame, reporting_ids: DataFrame) -> DataFrame:
    """Per target: distinct entries, copy rows, whether positions are exactly
    ``0 .. entries-1`` with one monitor each, whether the target lists itself,
    and how many listed monitors never sent a valid reading.

    ``reporting_ids`` is the distinct ``monitor_id`` of valid readings.
    """
    rows = relations.groupBy("target_id").agg(F.count(F.lit(1)).alias("_rows"))
    distinct_rows = relations.select("target_id", "position", "monitor_id").distinct()
    per_target = distinct_rows.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("position").alias("_positions"),
        F.min("position").alias("_min_pos"),
        F.max("position").alias("_max_pos"),
        F.max(F.col("monitor_id") == F.col("target_id")).alias("lists_self"),
    )
    listed = distinct_rows.select("target_id", "monitor_id").distinct()
    silent = (
        listed.join(reporting_ids.withColumn("_reports", F.lit(True)), "monitor_id", "left")
        .groupBy("target_id")
        .agg(F.count(F.when(F.col("_reports").isNull(), True)).alias("silent"))
    )
    positions_ok = (
        (F.col("_positions") == F.col("entries"))
        & (F.col("_min_pos") == 0)
        & (F.col("_max_pos") == F.col("entries") - 1)
    )
    return (
        per_target.join(rows, "target_id")
        .join(silent, "target_id")
        .select(
            "target_id",
            "entries",
            (F.col("_rows") - F.col("entries")).alias("copies"),
            positions_ok.alias("positions_ok"),
            "lists_self",
            F.col("silent").cast("bigint").alias("silent"),
        )
    )


def undirected_edges(relations: DataFrame) -> DataFrame:
    """``(a, b)`` for each link between a target and a listed monitor, both ways."""
    pairs = relations.where(F.col("target_id") != F.col("monitor_id")).select(
        F.col("target_id").alias("a"), F.col("monitor_id").alias("b")
    )
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def congested_clusters(classes: DataFrame, relations: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Per minute, connected groups of congested monitors along the graph.

    Connected components by minimum-label propagation: every congested
    monitor starts with its own id as label and repeatedly takes the smallest
    label among its congested neighbours of the same minute, until no label
    changes.  Each round is one join with the edge list and one
    aggregation keyed by ``(bucket, monitor)``; the number of rounds is
    bounded by the longest path in the graph.  Lineage is cut with reliable
    checkpoints so long chains stay cheap to plan and survive lost executors.
    """
    nodes = classes.where(~F.col("is_clear")).select("bucket", "monitor_id").distinct().checkpoint()
    edges = undirected_edges(relations)
    labels = nodes.withColumn("label", F.col("monitor_id"))
    rounds = 0
    while True:
        rounds += 1
        incoming = (
            labels.join(edges, labels["monitor_id"] == edges["a"])
            .select("bucket", F.col("b").alias("monitor_id"), "label")
            .join(nodes, ["bucket", "monitor_id"], "left_semi")
        )
        updated = (
            labels.unionByName(incoming)
            .groupBy("bucket", "monitor_id")
            .agg(F.min("label").alias("label"))
        )
        if rounds % checkpoint_every == 0:
            updated = updated.checkpoint()
        else:
            updated = updated.persist()
        changed = updated.join(labels.withColumnRenamed("label", "_old"), ["bucket", "monitor_id"]).where(
            F.col("label") != F.col("_old")
        )
        done = changed.limit(1).count() == 0
        if rounds > 1:
            labels.unpersist()
        labels = updated
        if done:
            break
    size = Window.partitionBy("bucket", "label")
    return labels.select(
        "bucket",
        "monitor_id",
        F.col("label").alias("cluster_id"),
        F.count(F.lit(1)).over(size).alias("cluster_size"),
    )


def packed_means(totals: DataFrame, later: int = 0) -> DataFrame:
    """``monitor_id, block, means``: a row for each eight hours of a series.

    ``means`` maps the number of each half hour to its means by minute, null where there
    is none.  Each mean stands in the minute ``later`` minutes after its own.
    """
    minute = (F.unix_micros("bucket") / MINUTE_US).cast("long") + later
    means = totals.select("monitor_id", minute.alias("t"), mean_speed("speed_sum", "vehicle_count").alias("mean"))
    at = F.pmod("t", F.lit(PACKED))
    arrays = means.groupBy("monitor_id", F.floor(F.col("t") / PACKED).alias("part")).agg(
        *[F.max(F.when(at == i, F.col("mean"))).alias(f"m{i}") for i in range(PACKED)]
    )
    entry = F.struct("part", F.array(*[f"m{i}" for i in range(PACKED)]))
    return arrays.groupBy("monitor_id", F.floor(F.col("part") / ARRAYS).alias("block")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("means")
    )


def neighbor_lag_correlation(totals: DataFrame, relations: DataFrame) -> DataFrame:
    """Pearson correlation between a target's mean at ``t`` and each listed
    monitor's mean at ``t - 1``, per list entry.

    A monitor's series goes to every target that lists it, so it travels packed."""
    entries = relations.select("target_id", "position", "monitor_id").distinct()
    target_side = packed_means(totals).toDF("target_id", "block", "ys")
    listed_side = packed_means(totals, later=1).toDF("monitor_id", "block", "xs").join(entries, "monitor_id")
    pairs = (
        listed_side.join(target_side, ["target_id", "block"])
        .select("target_id", "position", "monitor_id", "ys", F.explode("xs").alias("part", "x"))
        .withColumn("y", F.try_element_at("ys", "part"))
        .select("target_id", "position", "monitor_id", F.inline(F.arrays_zip("x", "y")))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )
    stats = pairs.groupBy("target_id", "position", "monitor_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    corr = F.when(
        (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx")) * F.sqrt(F.col("_vy"))),
    )
    return entries.join(stats, ["target_id", "position", "monitor_id"], "left").select(
        "target_id",
        "position",
        "monitor_id",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        corr.alias("correlation"),
    )


def upstream_pairs(relations: DataFrame) -> DataFrame:
    """``(target_id, downstream, upstream)`` for consecutive list positions.

    Lists run in driving order, upstream first, so the monitor at position
    ``p - 1`` is the next monitor upstream of the one at ``p``.
    """
    e = relations.select("target_id", "position", "monitor_id").distinct()
    up = e.select("target_id", (F.col("position") + 1).alias("position"), F.col("monitor_id").alias("upstream"))
    return (
        e.join(up, ["target_id", "position"])
        .where(F.col("monitor_id") != F.col("upstream"))
        .select(F.col("monitor_id").alias("downstream"), "upstream")
        .distinct()
    )


def jam_travel_time(episodes: DataFrame, relations: DataFrame, horizon_minutes: int = 30) -> DataFrame:
    """How long a jam takes to reach the next monitor upstream.

    For every congestion episode starting at a downstream monitor at ``s``,
    the first episode start at its upstream neighbour in ``(s, s + horizon]``
    is its arrival there.  A range join written as an equi-join: both sides
    are keyed by the pair and an hour bucket, and each downstream start also
    probes the following buckets that the horizon reaches, so no pair's whole
    history meets in one task.  One row per (downstream, upstream) pair:
    ``jams`` downstream starts, ``reached`` those followed upstream within the
    horizon, and the mean, smallest and largest delay in minutes.
    """
    bucket_minutes = 60
    pairs = upstream_pairs(relations)
    starts = episodes.select("monitor_id", "start_bucket")
    minute = (F.unix_micros("start_bucket") / F.lit(MINUTE_US)).cast("bigint")
    down = (
        starts.join(pairs, starts["monitor_id"] == pairs["downstream"])
        .select("downstream", "upstream", F.col("start_bucket").alias("s"), minute.alias("_m"))
        .withColumn(
            "_hb",
            F.explode(
                F.sequence(
                    F.floor(F.col("_m") / bucket_minutes),
                    F.floor((F.col("_m") + horizon_minutes) / bucket_minutes),
                )
            ),
        )
        .drop("_m")
    )
    up = (
        starts.join(pairs, starts["monitor_id"] == pairs["upstream"])
        .select("downstream", "upstream", F.col("start_bucket").alias("u"), F.floor(minute / bucket_minutes).alias("_hb"))
    )
    delay = minutes_between("u", "s")
    matched = (
        down.join(up, ["downstream", "upstream", "_hb"])
        .where((delay > 0) & (delay <= horizon_minutes))
        .groupBy("downstream", "upstream", "s")
        .agg(F.min(delay).alias("delay"))
    )
    jams = down.select("downstream", "upstream", "s").distinct()
    per_jam = jams.join(matched, ["downstream", "upstream", "s"], "left")
    return per_jam.groupBy("downstream", "upstream").agg(
        F.count(F.lit(1)).alias("jams"),
        F.count("delay").alias("reached"),
        F.avg("delay").alias("mean_delay_min"),
        F.min("delay").alias("min_delay_min"),
        F.max("delay").alias("max_delay_min"),
    )
