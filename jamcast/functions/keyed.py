"""The key-value layout of the older store of minute totals.

A minute total of monitor ``m`` at ``yyyy-MM-dd HH:mm`` UTC is kept under key
``yyyyMMdd_<m>``, field ``HHmm`` and value ``<speed_sum>_<vehicle_count>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamcast.functions.time import DAY_US, MINUTE_US, utc_day, utc_minute_of_day

# Reasons an exported row cannot be read, in the order they are tested.
BAD_KEY = "bad_key"
BAD_FIELD = "bad_field"
BAD_VALUE = "bad_value"

_KEY = r"(?s)\A([0-9]{8})_(.+)\z"
_FIELD = r"\A([0-9]{2})([0-9]{2})\z"
_VALUE = r"\A([0-9]+)_([0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_key(bucket: Column | str, monitor_id: Column | str) -> Column:
    return F.concat(F.date_format(utc_day(bucket), "yyyyMMdd"), F.lit("_"), _col(monitor_id))


def to_field(bucket: Column | str) -> Column:
    mod = utc_minute_of_day(bucket)
    return F.concat(
        F.lpad((mod / 60).cast("int").cast("string"), 2, "0"),
        F.lpad(F.pmod(mod, F.lit(60)).cast("string"), 2, "0"),
    )


def to_value(speed_sum: Column | str, vehicle_count: Column | str) -> Column:
    return F.concat(_col(speed_sum).cast("string"), F.lit("_"), _col(vehicle_count).cast("string"))


def parse_keyed(key: Column | str, field: Column | str, value: Column | str) -> Column:
    """Struct ``(reason, monitor_id, bucket, speed_sum, vehicle_count)``.

    ``reason`` is null for a readable row.  The key must be 8 ASCII digits
    forming a valid ``yyyyMMdd`` date, an underscore and a non-empty monitor
    id (kept exactly); the field 4 ASCII digits ``HHmm`` with hour 00-23 and
    minute 00-59; the value ASCII digits, an underscore and ASCII digits.
    """
    k, f, v = _col(key), _col(field), _col(value)
    day_text = F.regexp_extract(k, _KEY, 1)
    day = F.when(k.rlike(_KEY), F.try_to_date(day_text, "yyyyMMdd"))
    # try_to_date is lenient about some out-of-range parts; a round trip
    # through the pattern keeps only exact calendar dates.
    good_day = day.isNotNull() & (F.date_format(day, "yyyyMMdd") == day_text)
    hh = F.regexp_extract(f, _FIELD, 1).try_cast("int")
    mm = F.regexp_extract(f, _FIELD, 2).try_cast("int")
    good_field = f.rlike(_FIELD) & (hh < 24) & (mm < 60)
    sum_text = F.regexp_extract(v, _VALUE, 1)
    count_text = F.regexp_extract(v, _VALUE, 2)
    speed_sum = sum_text.try_cast("bigint")
    vehicle_count = count_text.try_cast("bigint")
    good_value = v.rlike(_VALUE) & speed_sum.isNotNull() & vehicle_count.isNotNull()
    reason = (
        F.when(~good_day, F.lit(BAD_KEY))
        .when(~good_field, F.lit(BAD_FIELD))
        .when(~good_value, F.lit(BAD_VALUE))
    )
    bucket = F.timestamp_micros(
        F.unix_date(day).cast("bigint") * F.lit(DAY_US) + (hh * 60 + mm).cast("bigint") * F.lit(MINUTE_US)
    )
    readable = reason.isNull()
    return F.struct(
        reason.alias("reason"),
        F.when(readable, F.regexp_extract(k, _KEY, 2)).alias("monitor_id"),
        F.when(readable, bucket).alias("bucket"),
        F.when(readable, speed_sum).alias("speed_sum"),
        F.when(readable, vehicle_count).alias("vehicle_count"),
    )
