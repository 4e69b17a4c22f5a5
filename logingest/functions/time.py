"""Event dates at a fixed UTC+8 offset.

Dates are computed with integer arithmetic on epoch seconds, so the result
never depends on the session time zone or on historical daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collection devices report local time at UTC+8.
DEFAULT_OFFSET_SECONDS = 8 * 3600
SECONDS_PER_DAY = 86400


def local_date(seconds: Column, offset_seconds: int = DEFAULT_OFFSET_SECONDS) -> Column:
    """Calendar date of an epoch second at a fixed offset from UTC."""
    days = F.floor((seconds + F.lit(offset_seconds)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_text(date: Column) -> Column:
    """A date as yyyyMMdd text."""
    return F.date_format(date, "yyyyMMdd")


def local_hour_text(seconds: Column, offset_seconds: int = DEFAULT_OFFSET_SECONDS) -> Column:
    """`yyyy-MM-dd HH` (24-hour) of an epoch second at a fixed offset, built
    from integer parts so the session time zone plays no part."""
    hour = F.floor(F.pmod(seconds + F.lit(offset_seconds), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")
    return F.concat(F.date_format(local_date(seconds, offset_seconds), "yyyy-MM-dd"), F.lit(" "),
                    F.lpad(hour.cast("string"), 2, "0"))


def timestamp_local_hour_text(ts: Column, offset_seconds: int = DEFAULT_OFFSET_SECONDS) -> Column:
    """`yyyy-MM-dd HH` of a timestamp at a fixed offset from UTC."""
    return local_hour_text(F.unix_seconds(ts), offset_seconds)


def timestamp_local_date(ts: Column, offset_seconds: int = DEFAULT_OFFSET_SECONDS) -> Column:
    return local_date(F.unix_seconds(ts), offset_seconds)


def date_parts(date: Column) -> list[Column]:
    """year, month, day of a date as ints, named as partition columns."""
    return [F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day")]
