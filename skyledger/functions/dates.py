"""Date helpers for the warehouse calendar and the date window of each run."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive date range of the calendar dimension.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2099, 1, 1)
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1

# Each run requests the run date and the four preceding days.
WINDOW_DAYS = 5

SUNDAY, SATURDAY = 0, 6


def run_window(run_date: date) -> tuple[date, date]:
    """Return the inclusive start and end dates of the window for `run_date`."""
    return run_date - timedelta(days=WINDOW_DAYS - 1), run_date


def in_calendar(column: str) -> Column:
    """Check whether the date is within the calendar dimension's full range."""
    return F.col(column).between(CALENDAR_START, CALENDAR_END)


def calendar_attributes(column: str) -> dict[str, Column]:
    """Derive the calendar dimension's attributes from a date column."""
    weekday = F.dayofweek(column) - 1
    return {
        "year": F.year(column),
        "month": F.month(column),
        "day": F.day(column),
        "weekday": weekday,
        "is_weekend": weekday.isin(SUNDAY, SATURDAY),
    }


def month_start(column: str = "full_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching warehouse timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal independent of the session and system time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
