"""Small builders shared by the tests."""

import datetime as dt

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    """A UTC datetime from ``yyyy-MM-dd HH:mm[:ss[.ffffff]]`` text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


TOPIC = "topic_partition INT, msg_offset BIGINT, msg_key STRING, ts TIMESTAMP, value STRING"
TOTALS = "monitor_id STRING, bucket TIMESTAMP, speed_sum BIGINT, vehicle_count BIGINT, day DATE"
RELATIONS = "target_id STRING, position INT, monitor_id STRING"
VERSIONS = (
    "target_id STRING, version STRING, trained_at TIMESTAMP, path STRING, "
    "weights ARRAY<ARRAY<DOUBLE>>, intercepts ARRAY<DOUBLE>"
)


def topic_rows(spark, rows):
    """rows: (partition, offset, ts text, value)."""
    return spark.createDataFrame([(p, o, None, t(ts), v) for p, o, ts, v in rows], TOPIC)


def totals_rows(spark, rows):
    """rows: (monitor, minute text, sum, count)."""
    return spark.createDataFrame([(m, t(b), s, c, t(b).date()) for m, b, s, c in rows], TOTALS)


def relations_rows(spark, lists):
    """lists: {target: [monitor, ...]} in list order."""
    return spark.createDataFrame(
        [(g, p, m) for g, ms in lists.items() for p, m in enumerate(ms)], RELATIONS
    )


def sort_rows(rows, *keys):
    return sorted(rows, key=lambda r: tuple(r[k] for k in keys))
