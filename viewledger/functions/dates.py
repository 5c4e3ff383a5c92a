"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    explode,
    floor,
    sequence,
    unix_seconds,
    weekday,
    when,
)

_SECONDS_PER_DAY = 86_400
_LAST_SECOND_OF_9999 = 253_402_300_799


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; return null after the year 9999."""
    epoch_days = floor(seconds / _SECONDS_PER_DAY)
    return when(
        seconds <= _LAST_SECOND_OF_9999, date_from_unix_date(epoch_days.cast("int"))
    )


def utc_date(timestamp: Column | str) -> Column:
    return epoch_date(unix_seconds(timestamp))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date in the inclusive range; no rows if it is reversed or a bound is null."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))
