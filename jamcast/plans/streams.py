"""Streaming jobs over the speed topic folder.

Each job starts its streaming query with the ``availableNow`` trigger over the
topic's files, waits until the query has processed what is there, and returns
the resulting table.  In production pass ``trigger={"processingTime": ...}``
and a Kafka source to the functions of :mod:`jamcast.streaming` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamcast.sources import store, tables
from jamcast.sources.topic import read_topic_stream
from jamcast.streaming import forecasts as sf
from jamcast.streaming import ingest as si
from jamcast.streaming.arrivals import start_arrival_totals


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's files as a stream, whether it is one file or a folder of part files.

    A stream takes a single file only as a pattern, which this one is.
    """
    return read_topic_stream(spark, f"{data_dir.rstrip('/')}/speed_messages.parque[t]")


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest: running per-minute totals and quarantined rejects."""
    root = store.run_table(spark, "stream_ingest")
    _finish(*si.start_minute_totals(topic_stream(spark, data_dir), root))
    return si.minute_totals_view(spark, root)


def stream_arrival_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest without record times: totals per monitor and minute of arrival."""
    root = store.run_table(spark, "stream_arrivals")
    _finish(*start_arrival_totals(topic_stream(spark, data_dir).drop("ts"), root))
    return si.minute_totals_view(spark, root)


def stream_minute_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-minute mean speed, class and clear verdict."""
    root = store.run_table(spark, "stream_classes")
    _finish(sf.start_minute_classes(topic_stream(spark, data_dir), root))
    return sf.minute_classes_view(spark, root)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of rejected records per reason and five minutes."""
    root = store.run_table(spark, "stream_rejects")
    _finish(si.start_reject_counts(topic_stream(spark, data_dir), root))
    return si.reject_counts_view(spark, root)


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming forecasts of the minute after each minute with readings."""
    root = store.run_table(spark, "stream_forecasts")
    q = sf.start_forecasts(
        topic_stream(spark, data_dir),
        tables.monitor_relations(spark, data_dir),
        tables.model_versions(spark, data_dir),
        root,
    )
    _finish(q)
    return sf.forecasts_view(spark, root)
