"""Date expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    floor,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

SECONDS_PER_DAY = 86_400


def duration_days(start: Column, end: Column) -> Column:
    """Return elapsed days, rounded down. ``datediff`` would count date boundaries instead."""
    return floor((end - start).cast("bigint") / SECONDS_PER_DAY).cast("int")


def date_key(timestamp: Column) -> Column:
    """Return the date as an integer key in YYYYMMDD format."""
    return year(timestamp) * 10_000 + month(timestamp) * 100 + dayofmonth(timestamp)


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return calendar attributes keyed by name. Weeks are ISO weeks, and Monday is day 1."""
    return {
        "year": year(timestamp),
        "quarter": quarter(timestamp),
        "month": month(timestamp),
        "month_name": date_format(timestamp.cast("date"), "MMMM"),
        "week": weekofyear(timestamp),
        "dow": weekday(timestamp) + 1,
    }
