"""Date and time arithmetic on local timestamps.

Source timestamps have no time zone and are never converted to a timezone-aware type here, so results are
independent of the session time zone, even across daylight saving time transitions.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, column

# A literal date or a date column expression.
Day = date | Column


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, discarding any time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(to_day(timestamp), "month")


def year_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its year."""
    return F.trunc(to_day(timestamp), "year")


def to_date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer date key (yyyymmdd)."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def from_date_key(date_key: Column) -> Column:
    """Convert an integer date key (yyyymmdd) to a date."""
    return F.make_date(
        F.floor(date_key / 10_000), F.floor(date_key / 100) % 100, date_key % 100
    )


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the day boundaries between ``start`` and ``end``. Negative if ``end`` is on an earlier date."""
    return F.datediff(to_day(end), to_day(start))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between ``start`` and ``end``."""
    return calendar_years_between(start, end) * 12 + F.month(end) - F.month(start)


def calendar_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the year boundaries between ``start`` and ``end``."""
    return F.year(end) - F.year(start)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact wall-clock difference between ``start`` and ``end`` in seconds."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def list_months_in_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of every month that overlaps the inclusive date range."""
    start_index, end_index = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_index, end_index + 1)
    ]


def subtract_one_year(day: date) -> date:
    """Return the same date in the previous year, mapping 29 February to 28 February."""
    return (day - timedelta(days=(day.month, day.day) == (2, 29))).replace(
        year=day.year - 1
    )
