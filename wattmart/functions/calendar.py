"""Date key arithmetic.

``date_id`` is a sequential day number, so a fact's day, month or year can be derived without joining
``dim_date``, and a date range becomes a key range that supports Parquet predicate pushdown.
"""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the warehouse calendar. Stored date keys are relative to FIRST_DAY, so it must never change.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2035, 12, 31)

_DATE_KEY_EPOCH = FIRST_DAY - timedelta(days=1)


def date_to_id(day: date) -> int:
    """Return the ``date_id`` for a date."""
    return (day - _DATE_KEY_EPOCH).days


def date_key(day: Column | str) -> Column:
    """Convert a date column to a date key, even for dates outside the calendar range."""
    return F.datediff(day, F.lit(_DATE_KEY_EPOCH))


def in_date_range(start: date, end: date) -> Column:
    """Check whether ``date_id`` is within an inclusive date range."""
    return F.col("date_id").between(date_to_id(start), date_to_id(end))


def in_month_range(start_month: str, end_month: str) -> Column:
    """Check whether ``date_id`` is within an inclusive range of ``yyyy-MM`` months."""
    start, end = (
        date.fromisoformat(f"{month}-01") for month in (start_month, end_month)
    )
    return in_date_range(start, end.replace(day=monthrange(end.year, end.month)[1]))


def in_year_range(start_year: int, end_year: int) -> Column:
    """Check whether ``date_id`` is within an inclusive range of years."""
    return in_date_range(date(start_year, 1, 1), date(end_year, 12, 31))


def in_calendar_range() -> Column:
    """Check whether ``date_id`` is within the warehouse calendar."""
    return in_date_range(FIRST_DAY, LAST_DAY)


def date_from_key(key: Column | str = "date_id") -> Column:
    return F.date_add(F.lit(_DATE_KEY_EPOCH), key)


def month_start_from_key(key: Column | str = "date_id") -> Column:
    """Return the first day of the month for a date key."""
    return F.trunc(date_from_key(key), "month")


def year_from_key(key: Column | str = "date_id") -> Column:
    return F.year(date_from_key(key))


def calendar_date_or_null() -> Column:
    """Return the date for ``date_id``, or null if the key is outside the calendar range."""
    return F.when(in_calendar_range(), date_from_key())


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    return iso_weekday(day) >= 6
