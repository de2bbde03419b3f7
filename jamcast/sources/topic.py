"""Reading the speed topic as a stream.

The jobs see the topic as rows of ``topic_partition, msg_offset, msg_key, ts,
value``.  From Kafka those come from the connector's ``partition, offset,
key, timestamp, value`` columns (the connector must be on the classpath);
from files, a folder of Parquet (or JSON) records with that schema, which is
how a topic is archived and how the jobs are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.sources.tables import SCHEMAS

TOPIC_SCHEMA = SCHEMAS["speed_messages"]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").cast("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame with a declared schema.

    ``fmt="kafka"`` subscribes with the given ``options`` (brokers, topic,
    starting offsets); otherwise files of ``fmt`` under ``path`` are read in
    arrival order.  Rows without a time get the time at which they are read.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        return _from_kafka(spark.readStream.format("kafka").options(**opts).load())
    rows = spark.readStream.schema(TOPIC_SCHEMA).format(fmt).options(**opts).load(path)
    return rows.withColumn("ts", F.coalesce("ts", F.current_timestamp()))
