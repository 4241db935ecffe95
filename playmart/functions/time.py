"""Epoch-millisecond conversions and calendar fields, free of session time zones.

Event times arrive as epoch milliseconds.  ``start_time`` is the whole
number of seconds (``ts div 1000``, truncated toward zero) added to the
zoneless epoch ``1970-01-01 00:00:00``.  All arithmetic is on
``TIMESTAMP_NTZ`` values, so no result depends on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def millis_to_seconds(col_name: str) -> Column:
    """Whole seconds of an epoch-millisecond column, truncated toward zero."""
    return F.expr(f"{_quote(col_name)} div 1000")


def seconds_to_timestamp(seconds: Column) -> Column:
    """Zoneless timestamp ``seconds`` after the epoch (interval arithmetic)."""
    zero = F.lit(0)
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(zero, zero, zero, seconds)


def epoch_seconds_to_timestamp(seconds_col_name: str) -> Column:
    return seconds_to_timestamp(F.col(seconds_col_name))


def start_time(ts_col_name: str = "ts") -> Column:
    """``TIMESTAMP_NTZ`` of an epoch-millisecond column at second precision."""
    return seconds_to_timestamp(millis_to_seconds(ts_col_name))


def millis_to_date(ts_col_name: str = "ts") -> Column:
    """Calendar date (UTC) of an epoch-millisecond column."""
    return F.to_date(start_time(ts_col_name))


def hour(c: Column) -> Column:
    return F.hour(c)


def day(c: Column) -> Column:
    return F.dayofmonth(c)


def iso_week(c: Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(c)


def month(c: Column) -> Column:
    return F.month(c)


def year(c: Column) -> Column:
    """Calendar year (not the ISO week-based year)."""
    return F.year(c)


def weekday_sunday0(c: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(c) - F.lit(1)


def calendar_fields(c: Column) -> list[Column]:
    """The time-dimension fields of a timestamp, in table order."""
    return [
        hour(c).alias("hour"),
        day(c).alias("day"),
        iso_week(c).alias("week"),
        month(c).alias("month"),
        year(c).alias("year"),
        weekday_sunday0(c).alias("weekday"),
    ]
