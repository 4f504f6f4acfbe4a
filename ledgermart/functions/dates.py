"""Date and timestamp expressions. All times are UTC wall-clock values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    hour,
    lit,
    make_dt_interval,
    reverse,
    sequence,
    split,
    timestamp_seconds,
    trunc,
    when,
)

# Spark's casts also accept partial dates, time zones and year 0, so the format is validated first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_EPOCH = datetime(1970, 1, 1)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(
        text.rlike(rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a ``dd-MM-yyyy`` date, returning null if it is invalid."""
    return parse_date(array_join(reverse(split(text, "-")), "-"))


def time_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would interpret the value in the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(day_of(column), "month")


def hour_of(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return explode(sequence(lit(start_date), lit(end_date)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def as_instant(column: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_seconds(seconds_between(time_literal(_EPOCH), col(column)))
