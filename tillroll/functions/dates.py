"""Extract calendar fields from timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def epoch_day(timestamp_col: str = "invoice_date") -> Column:
    """Return the number of days since the Unix epoch for a timestamp column."""
    return floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")


def utc_day(timestamp_col: str = "invoice_date") -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(epoch_day(timestamp_col))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp_col) / 3600) * 3600)


def month_start(timestamp_col: str = "invoice_date") -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return trunc(utc_day(timestamp_col), "month").alias("month_start")


def year_and_month(timestamp_col: str = "invoice_date") -> list[Column]:
    """Return ``year`` and ``month`` columns; both are null if the timestamp is null."""
    day = utc_day(timestamp_col)
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``YYYY-MM``, or return null if the year is null."""
    return when(year.isNotNull(), format_string("%04d-%02d", year, month))


def calendar_months_between(end: Column, start: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
