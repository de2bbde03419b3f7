"""Parsing the minute of a forecast request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamcast.functions.time import DAY_US, MINUTE_US

_MINUTE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2})$"


def parse_minute_text(text: Column | str) -> Column:
    """The UTC minute of ``yyyy-MM-dd HH:mm`` text, else null.

    Leading and trailing white space is ignored; anything else (other
    layouts, seconds, invalid dates, hour above 23, minute above 59) gives null.
    """
    t = F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^\s+|\s+$", "")
    ok = t.rlike(_MINUTE_TEXT)
    day_text = F.regexp_extract(t, _MINUTE_TEXT, 1)
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    hh = F.regexp_extract(t, _MINUTE_TEXT, 2).try_cast("int")
    mm = F.regexp_extract(t, _MINUTE_TEXT, 3).try_cast("int")
    valid = ok & day.isNotNull() & (F.date_format(day, "yyyy-MM-dd") == day_text) & (hh < 24) & (mm < 60)
    return F.when(
        valid,
        F.timestamp_micros(
            F.unix_date(day).cast("bigint") * F.lit(DAY_US) + (hh * 60 + mm).cast("bigint") * F.lit(MINUTE_US)
        ),
    )
