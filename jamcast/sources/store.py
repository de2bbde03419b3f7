"""Stored tables written by the jobs, kept as Parquet below a shared folder.

Upserts on plain Parquet: each write of a keyed table goes to its own
``write_id`` partition with dynamic partition overwrite, so replaying a write
replaces exactly what that write produced and nothing else.  Readers see the
latest write of each key (``max_by`` on ``write_id``).  ``write_id`` must grow
with each new write; jobs pass it explicitly.

Minute totals are written often and folded later, so their table is partitioned
by day alone and a write adds files.  A replayed write adds equal rows, which
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.session import run_folder
from jamcast.sources.tables import SCHEMAS

TOTALS_KEY = ["monitor_id", "bucket"]
FORECAST_KEY = ["target_id", "bucket"]


def run_table(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table written by one run of a job."""
    return run_folder(spark, name)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a whole table (replacing what ``path`` held)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def upsert(df: DataFrame, path: str, write_id: int, partition_by: list[str]) -> None:
    """Write ``df`` as write ``write_id`` of the keyed table at ``path``."""
    _overwrite_partitions(df.withColumn("write_id", F.lit(int(write_id)).cast("bigint")), path, [*partition_by, "write_id"])


def latest(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of the latest write of each key."""
    cols = [c for c in df.columns if c not in key and c != "write_id"]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*cols), "write_id").alias("_w"))
        .select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])
    )


# --- minute totals --------------------------------------------------------

TOTALS_SCHEMA = (
    "monitor_id STRING, bucket TIMESTAMP, speed_sum BIGINT, vehicle_count BIGINT, source STRING, "
    "day DATE, write_id BIGINT"
)


def upsert_totals(totals: DataFrame, path: str, write_id: int) -> None:
    """Adds minute totals to the table at ``path``; they replace those of earlier writes.

    Writes get even numbers in the table, which leaves odd ones for compaction.
    """
    numbered = totals.withColumn("write_id", F.lit(2 * int(write_id)).cast("bigint"))
    numbered.write.mode("append").partitionBy("day").parquet(path)


def read_totals(spark: SparkSession, path: str, days: tuple | None = None, before: int | None = None) -> DataFrame:
    """The current minute totals: the latest write of each monitor and minute.

    ``days`` are the first and the last day to read; ``before`` leaves out that write
    and later ones.
    """
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(path)
    if before is not None:
        rows = rows.where(F.col("write_id") < 2 * before)
    if days:
        rows = rows.where(F.col("day").between(*[F.lit(str(d)).cast("date") for d in days]))
    sources = F.array(F.lit("legacy"), F.lit("live"))
    # Numbers only, so that this stays a hash aggregate.
    newest = rows.groupBy(*TOTALS_KEY, "day").agg(
        F.max_by("speed_sum", "write_id").alias("speed_sum"),
        F.max_by("vehicle_count", "write_id").alias("vehicle_count"),
        F.max_by(F.array_position(sources, F.col("source")), "write_id").alias("_source"),
    )
    source = F.when(F.col("_source") > 0, F.element_at(sources, F.col("_source").cast("int"))).alias("source")
    return newest.select(*TOTALS_KEY, "speed_sum", "vehicle_count", source, "day")


def read_write(spark: SparkSession, path: str, write_id: int) -> DataFrame:
    """The minute totals of one write; a replay of it adds equal rows, which count once."""
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(path)
    return rows.where(F.col("write_id") == 2 * int(write_id)).distinct()


def by_day(totals: DataFrame) -> DataFrame:
    """Minute totals dealt so that a write makes at most 16 files for each day."""
    return totals.repartition("day", F.pmod(F.xxhash64("monitor_id"), F.lit(16)))


def compact_totals(spark: SparkSession, path: str) -> None:
    """Folds the writes of each day in the table at ``path`` into one.

    The folded write has the number after the latest write's, so replaying any of
    them changes no total, and the next write still replaces it.
    """
    last = spark.read.schema(TOTALS_SCHEMA).parquet(path).agg(F.max("write_id")).first()[0]
    if last is None:
        return
    folded = by_day(read_totals(spark, path).withColumn("write_id", F.lit(last | 1)))
    _overwrite_partitions(folded, path, ["day"])


# --- quarantine -----------------------------------------------------------

def write_quarantine(rejects: DataFrame, path: str, write_id: int = 1) -> None:
    """Rejected records with their reason, partitioned by reason."""
    upsert(rejects, path, write_id, ["reason"])


QUARANTINE_SCHEMA = (
    "topic_partition INT, msg_offset BIGINT, ts TIMESTAMP, value STRING, reason STRING, write_id BIGINT"
)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    table = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    return latest(table, ["topic_partition", "msg_offset"]).select(
        "topic_partition", "msg_offset", "ts", "value", "reason"
    )


def write_legacy_rejects(rejects: DataFrame, path: str) -> None:
    rejects.select("key", "field", "value", "snapshot_at", "reason").write.mode("overwrite").parquet(path)


# --- published messages -----------------------------------------------------

def publish(messages: DataFrame, path: str, fmt: str = "json", options: dict | None = None) -> None:
    """Write ``(ts, value)`` messages without a key.

    ``fmt="kafka"`` sends them to a topic (``options`` name the brokers and
    topic; the connector must be on the classpath); any file format writes a
    folder of messages instead.
    """
    if fmt == "kafka":
        (
            messages.select(F.col("value").cast("string").alias("value"), F.col("ts").alias("timestamp"))
            .write.format("kafka")
            .options(**(options or {}))
            .save()
        )
        return
    opts = {"timestampFormat": MICROS_FORMAT, **(options or {})}
    messages.write.mode("overwrite").format(fmt).options(**opts).save(path)


# Message times keep their microseconds in text formats.
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_published(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    return spark.read.schema("ts TIMESTAMP, value STRING").format(fmt).option("timestampFormat", MICROS_FORMAT).load(path)


# --- models -----------------------------------------------------------------

def save_models(coefficients: DataFrame, root: str) -> DataFrame:
    """Save each model under ``<root>/target_id=<t>/version=<v>``.

    ``coefficients`` has ``target_id, version, weights, intercepts`` (and may
    carry more columns).  One distributed write saves every model; returns
    the rows with their ``path``.
    """
    coefficients.write.mode("append").partitionBy("target_id", "version").parquet(root)
    return coefficients.withColumn(
        "path", F.concat(F.lit(root.rstrip("/") + "/target_id="), F.col("target_id"), F.lit("/version="), F.col("version"))
    )


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load one saved model (its weights and intercepts) from its path."""
    return spark.read.schema("weights ARRAY<ARRAY<DOUBLE>>, intercepts ARRAY<DOUBLE>").parquet(path)


def register_models(entries: DataFrame, path: str) -> None:
    """Append ``target_id, version, trained_at, path`` (plus weights and
    intercepts) to the registry; call only after the models were saved."""
    entries.select("target_id", "version", "trained_at", "path", "weights", "intercepts").write.mode("append").parquet(path)


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """All models registered by training runs below ``root``."""
    return spark.read.schema(SCHEMAS["model_versions"]).parquet(f"{root}/registry")


def write_accuracy_log(metrics: DataFrame, path: str, mode: str = "overwrite") -> None:
    """The per-target accuracy log of a training run; each run replaces it."""
    metrics.write.mode(mode).parquet(path)


# --- forecasts ----------------------------------------------------------------

def upsert_forecasts(forecasts: DataFrame, path: str, write_id: int) -> None:
    """Latest-wins upsert of forecasts keyed by ``(target_id, bucket)``."""
    upsert(forecasts, path, write_id, [])


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return latest(spark.read.parquet(path), FORECAST_KEY)
