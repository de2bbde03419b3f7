"""From raw topic records to typed readings and quarantined rejects.

Records are identified by ``(topic_partition, msg_offset)``; a record read
twice (a redelivery) counts once, while a producer resend under a new offset
is a new record.  Each record's JSON is parsed before the copies are removed,
so the de-duplicating shuffle carries a few narrow columns rather than the
message text (which may hold notes of several KB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.messages import (
    JSON_OPTIONS,
    REASONS,
    TYPED_SCHEMA,
    decode_fields,
    encode_reading,
    parse_json,
    plain_fields,
    read_message,
)

RECORD_KEY = ["topic_partition", "msg_offset"]


def parse_records(raw: DataFrame, keep_value: str = "rejects") -> DataFrame:
    """Each delivered row with its reading or its reject reason (no
    de-duplication; a narrow, per-row step that also works on streams).

    Columns: ``topic_partition, msg_offset, ts, monitor_id, speed, reason`` and
    ``value``.  ``reason`` is null for a valid reading.  ``keep_value`` says
    which rows keep the message text: ``"all"``, ``"rejects"`` (the default;
    valid rows carry null) or ``"none"``.
    """
    # The reading passes through a generator (one struct per row), so filters on its
    # fields stay above it: Catalyst can push them no further, and each row is read
    # exactly once.  It is computed below the generator, where Spark compiles it.
    plain_id, plain_speed = plain_fields("value")
    parts = raw.select(*RECORD_KEY, "ts", "value", plain_id.alias("_id"), plain_speed.alias("_speed"))
    messages = parts.select(*RECORD_KEY, "ts", "value", read_message("value", "_id", "_speed").alias("_message"))
    parsed = messages.select(*RECORD_KEY, "ts", F.inline(F.array("_message")), "value")
    if keep_value == "rejects":
        parsed = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    elif keep_value == "none":
        parsed = parsed.withColumn("value", F.lit(None).cast("string"))
    return parsed


def classify_records(raw: DataFrame, keep_value: str = "rejects") -> DataFrame:
    """One row per distinct record with its reading or its reject reason.

    Parsing happens before the copies are removed, so the de-duplicating
    shuffle carries narrow columns and is keyed by the record id, which no
    hot monitor can skew.  Copies of a record are identical, so the record's
    fields are grouping keys or plain ``max`` aggregates: the step stays a
    hash aggregate (no sort), and because the reject reason comes out of the
    aggregate, a later filter on it cannot be pushed below the parse and
    evaluate the JSON parse twice.
    """
    reasons = F.array(*[F.lit(r) for r in REASONS])
    code = F.coalesce(F.array_position(reasons, F.col("reason")), F.lit(0)).cast("int")
    parsed = parse_records(raw, keep_value).withColumn("_code", code)
    return (
        parsed.groupBy("topic_partition", "msg_offset", "monitor_id", "value")
        .agg(F.max("ts").alias("ts"), F.max("speed").alias("speed"), F.max("_code").alias("_code"))
        .select(
            "topic_partition",
            "msg_offset",
            "ts",
            "monitor_id",
            "speed",
            F.when(F.col("_code") > 0, F.element_at(reasons, F.col("_code"))).alias("reason"),
            "value",
        )
    )


def valid_readings(records: DataFrame) -> DataFrame:
    """``topic_partition, msg_offset, monitor_id, speed, ts`` of valid records."""
    return records.where(F.col("reason").isNull()).select(
        "topic_partition", "msg_offset", "monitor_id", "speed", "ts"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """``topic_partition, msg_offset, ts, value, reason`` of invalid records."""
    return records.where(F.col("reason").isNotNull()).select(
        "topic_partition", "msg_offset", "ts", "value", "reason"
    )


def readings(raw: DataFrame) -> DataFrame:
    """Typed valid readings of distinct records."""
    return valid_readings(classify_records(raw, keep_value="none"))


def decode_records(raw: DataFrame) -> DataFrame:
    """Each distinct record's JSON members as text, for inspection."""
    parsed = raw.select(
        "topic_partition",
        "msg_offset",
        "value",
        parse_json("value").alias("_json"),
        F.from_json("value", TYPED_SCHEMA, JSON_OPTIONS).alias("_typed"),
    )
    return (
        parsed.select("topic_partition", "msg_offset", decode_fields(F.col("_json"), F.col("_typed"), "value").alias("d"))
        .select(
            "topic_partition",
            "msg_offset",
            F.col("d.is_object").alias("is_object"),
            F.col("d.monitor_id").alias("monitor_id"),
            F.col("d.speed_text").alias("speed_text"),
        )
        .distinct()
    )


def encode_readings(readings_df: DataFrame) -> DataFrame:
    """Canonical messages ``(ts, value)`` for valid readings."""
    return readings_df.select("ts", encode_reading("monitor_id", "speed").alias("value"))
