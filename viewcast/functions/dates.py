"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_sub,
    lit,
    make_dt_interval,
    month,
    next_day,
    to_date,
    weekday,
    year,
)


def timestamp_literal(text: str | None) -> Column:
    """Return a ``timestamp_ntz`` literal. A Python ``datetime`` would use the system time zone."""
    return lit(text).cast("timestamp_ntz")


def days_before(timestamp: Column, days: int) -> Column:
    """Subtract ``days`` from a timestamp, preserving the time of day."""
    return timestamp - make_dt_interval(lit(days))


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Return the month of a timestamp as ``yyyy-MM``."""
    return date_format(day_of(timestamp), "yyyy-MM")


def next_run_day(timestamp: Column | str) -> Column:
    """Return the date of the first weekly run (Sunday at 00:00) strictly after a timestamp."""
    return next_day(day_of(timestamp), "Sunday")


def week_start(timestamp: Column | str) -> Column:
    """Return the Sunday on or before a timestamp."""
    return date_sub(next_run_day(timestamp), 7)


def calendar_features(timestamp: Column | str) -> dict[str, Column]:
    """Return ``is_weekday`` (1 for Monday to Friday, else 0), ``year`` and ``month`` columns."""
    day = day_of(timestamp)
    return {
        "is_weekday": (weekday(day) < 5).cast("int"),
        "year": year(day),
        "month": month(day),
    }
