"""Time bucketing that does not depend on the session time zone.

All times of the domain are UTC.  Spark's ``date_trunc``/``to_date`` follow the
session zone, so buckets, days and clock fields are computed from epoch
microseconds instead; the results are the same whatever zone a session uses.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_us(ts: Column | str, step_us: int) -> Column:
    """``ts`` floored to a multiple of ``step_us`` microseconds since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def floor_minute(ts: Column | str) -> Column:
    return floor_us(ts, MINUTE_US)


def floor_hour(ts: Column | str) -> Column:
    return floor_us(ts, HOUR_US)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    us = F.unix_micros(_col(ts))
    return (F.pmod(us, F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int")


def utc_minute_of_day(ts: Column | str) -> Column:
    us = F.unix_micros(_col(ts))
    return (F.pmod(us, F.lit(DAY_US)) / F.lit(MINUTE_US)).cast("int")


def utc_compact(ts: Column | str) -> Column:
    """``yyyyMMddHHmmss`` text of a timestamp in UTC (e.g. a model version)."""
    us = F.unix_micros(_col(ts))
    secs = (F.pmod(us, F.lit(DAY_US)) / F.lit(1_000_000)).cast("int")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_day(ts), "yyyyMMdd"),
        two((secs / 3600).cast("int")),
        two(F.pmod((secs / 60).cast("int"), F.lit(60))),
        two(F.pmod(secs, F.lit(60))),
    )


def day_start(day: Column | str) -> Column:
    """Midnight UTC at the start of a DATE."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * F.lit(86_400))


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + m.cast("bigint") * F.lit(MINUTE_US))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes from ``earlier`` to ``later`` (both on minute buckets)."""
    return ((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(MINUTE_US)).cast("bigint")


def utc_micros(when: str | datetime.datetime | int) -> int:
    """Epoch microseconds of a UTC time given as text, a ``datetime`` or such a number."""
    if isinstance(when, int):
        return when
    if isinstance(when, str):
        when = datetime.datetime.fromisoformat(when.strip())
    if when.tzinfo is None:
        when = when.replace(tzinfo=datetime.timezone.utc)
    delta = when - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return delta // datetime.timedelta(microseconds=1)


def utc_timestamp(when: str | datetime.datetime | int) -> Column:
    """A literal UTC timestamp, e.g. ``utc_timestamp("2026-03-04 23:59")``."""
    return F.timestamp_micros(F.lit(utc_micros(when)))
