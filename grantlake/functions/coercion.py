"""Type coercion expressions for raw strings. Invalid values become null and never fail a job."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    regexp_replace,
    trim,
    try_to_date,
    when,
    year,
)

# Spark's casts also accept values such as '2020', '1d' and 'NaN', so validate the format first.
ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"^[+-]?\d{1,18}\z"
YEAR_PATTERN = r"^\d{1,4}\z"


def to_timestamp(text: Column, date_formats: Sequence[str] = ()) -> Column:
    """Parse a valid ISO date with optional time, or a date in ``date_formats`` (Spark patterns)."""
    trimmed = trim(text)
    candidates = [
        when(trimmed.rlike(ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))
    ]
    for date_format in date_formats:
        parsed = try_to_date(trimmed, date_format)
        candidates.append(
            when(year(parsed).between(1, 9999), parsed.cast("timestamp_ntz"))
        )
    return coalesce(*candidates)


def to_amount(text: Column, decimal_mark: str | None = None) -> Column:
    """Parse a finite decimal as a double. ``decimal_mark`` may replace the point between digits."""
    cleaned = trim(text)
    if decimal_mark:
        cleaned = regexp_replace(
            cleaned, rf"^([+-]?\d++){re.escape(decimal_mark)}(\d++)\z", "$1.$2"
        )
    number = cleaned.try_cast("double")
    return when(cleaned.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to 18 digits."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_year(text: Column) -> Column:
    """Parse a year of one to four digits."""
    return when(text.rlike(YEAR_PATTERN), text.try_cast("int"))
