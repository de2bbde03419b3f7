"""Streaming ingest of the speed topic.

Each micro-batch is classified, freed of redelivered copies and summed up like a batch
ingest, so that even one that holds a whole topic needs no more memory.  Its totals
are added to those stored by earlier micro-batches.  Late data allowance is 60
seconds of event time: a minute closes once a record was seen that is more than 60
seconds younger than its end, and later micro-batches leave out its records.  So only
the record keys of open minutes are kept between micro-batches, to tell copies.
Each micro-batch is a write of its own, numbered by the batch, and readers keep
the latest write of each key, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.messages import is_plain
from jamcast.functions.time import MINUTE_US, floor_minute
from jamcast.operators import readings as rd
from jamcast.operators import totals as tt
from jamcast.sources import store

WATERMARK = "60 seconds"
LATE_US = 60_000_000
SEEN_SCHEMA = "topic_partition INT, msg_offset BIGINT, ts TIMESTAMP, write_id BIGINT"


def stream_rejects(raw: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Distinct rejected records of a raw stream with their reason.

    Copies of a record share its reason and time.  So valid records, which are most, need
    no de-duplication state, and that of a reject can be dropped once the watermark passes it.
    """
    parsed = rd.parse_records(raw, keep_value="none").withWatermark("ts", watermark)
    return parsed.where(F.col("reason").isNotNull()).dropDuplicatesWithinWatermark(rd.RECORD_KEY)


def add_totals(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Adds the records of a micro-batch to the totals in ``<root>/totals``.

    ``<root>/seen`` holds, for each micro-batch, the records of minutes open after it.
    Returns the totals that changed.
    """
    spark = batch.sparkSession
    closes = F.unix_micros(floor_minute("ts")) + MINUTE_US + LATE_US
    seen = batch.select(*rd.RECORD_KEY, "ts")
    newest = F.max(F.unix_micros("ts"))
    if batch_id:
        before = spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/seen").where(F.col("write_id") == batch_id - 1)
        before = before.drop("write_id")
        closed = before.agg(newest).first()[0] or 0
        batch = batch.where(closes > closed).join(before, rd.RECORD_KEY, "left_anti")
        seen = seen.unionByName(before)
    new = tt.speed_totals(rd.readings(batch))
    if batch_id:
        first = datetime.datetime.fromtimestamp((closed - MINUTE_US - LATE_US) // 1_000_000, datetime.timezone.utc)
        stored = store.read_totals(spark, f"{root}/totals", (first.date(), datetime.date.max), before=batch_id)
        new = tt.sum_totals(new, stored)
    store.upsert_totals(new, f"{root}/totals", batch_id)
    last = seen.agg(newest).first()[0] or 0
    store.upsert(seen.where(closes > last).distinct(), f"{root}/seen", batch_id, [])
    return store.read_write(spark, f"{root}/totals", batch_id).select(*tt.TOTALS_COLUMNS)


def run_totals(raw: DataFrame, root: str, name: str, trigger: dict | None, sink: Callable | None = None):
    """Keeps ``<root>/totals`` current and hands what changed to ``sink`` with the batch's number."""

    def add(batch: DataFrame, batch_id: int) -> None:
        changed = add_totals(batch, root, batch_id)
        if sink:
            sink(changed, batch_id)

    # A micro-batch is read several times, each time with all its columns.
    return run(raw.select(*rd.RECORD_KEY, "ts", "value"), add, f"{root}/_checkpoints/{name}", trigger, "append")


def _upsert_batches(path: str, partition_by: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, path, batch_id, partition_by)

    return write


def run(query_df: DataFrame, sink, checkpoint: str, trigger: dict | None = None, output_mode: str = "update"):
    """Start a streaming query with ``foreachBatch(sink)`` and a checkpoint.

    ``trigger`` defaults to ``{"availableNow": True}`` (process what is there
    and stop); pass ``{"processingTime": "5 seconds"}`` to run continuously.
    """
    writer = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(sink).start()


def start_minute_totals(raw: DataFrame, root: str, trigger: dict | None = None):
    """Start streaming ingest into ``<root>/totals``; rejects go to
    ``<root>/quarantine`` from a companion query.  Returns both queries.

    Rejects are kept however late they arrive, so that query has no watermark
    and no state; readers of the quarantine leave out copies.
    """
    return run_totals(raw, root, "totals", trigger), start_quarantine(raw, root, trigger)


def start_quarantine(raw: DataFrame, root: str, trigger: dict | None = None):
    """Keep every rejected record of the stream in ``<root>/quarantine``.

    Plain messages are never rejected, so only the few others are parsed here.
    """
    rejects = rd.rejected_records(rd.parse_records(raw.where(~is_plain("value")), keep_value="rejects"))
    return run(
        rejects, _upsert_batches(f"{root}/quarantine", ["reason"]), f"{root}/_checkpoints/quarantine", trigger, "append"
    )


def minute_totals_view(spark: SparkSession, root: str) -> DataFrame:
    return store.read_totals(spark, f"{root}/totals").select(*tt.TOTALS_COLUMNS)


def stream_reject_counts(records: DataFrame, step: str = "5 minutes") -> DataFrame:
    """Rejected records per reason and epoch-aligned window of record time."""
    return (
        records.groupBy(F.window("ts", step).alias("w"), "reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "reason", "n")
    )


def start_reject_counts(raw: DataFrame, root: str, trigger: dict | None = None):
    return run(
        stream_reject_counts(stream_rejects(raw)),
        _upsert_batches(f"{root}/reject_counts", []),
        f"{root}/_checkpoints/reject_counts",
        trigger,
    )


def reject_counts_view(spark: SparkSession, root: str) -> DataFrame:
    table = spark.read.schema("window_start TIMESTAMP, reason STRING, n BIGINT, write_id BIGINT").parquet(
        f"{root}/reject_counts"
    )
    return store.latest(table, ["window_start", "reason"])
