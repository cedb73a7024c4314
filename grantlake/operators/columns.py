"""Operators for tables whose schema varies between exports.

Column names are matched case-sensitively, although Spark itself is case-insensitive.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    every,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from grantlake.functions.coercion import to_amount, to_integer
from grantlake.functions.text import empty_to_null

# Preserves the source file's row order, which a DataFrame would otherwise lose.
LINE_NO = "line_no"

# Placeholder names that dataframe libraries, Spark and this package assign to blank headers.
UNNAMED_COLUMN_PATTERN = re.compile(r"Unnamed.*|_c\d+|unnamed_\d+", re.DOTALL)


class MissingColumnError(LookupError):
    """Raised when a required table or column is missing."""


def exact_column(name: str) -> Column:
    """Return the column with this literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``rows``, in the order given."""
    columns = set(rows.columns)
    return [name for name in names if name in columns]


def resolve_column(rows: DataFrame, *candidates: str) -> str:
    """Return the first candidate column that exists, resolved per table rather than per row."""
    for name in existing_columns(rows, candidates):
        return name
    raise MissingColumnError(f"no column {' or '.join(candidates)}")


def require_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Return ``rows`` unchanged, or raise `MissingColumnError` if any of ``names`` is missing."""
    for name in names:
        resolve_column(rows, name)
    return rows


def select_existing(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select ``names`` in order, skipping missing columns."""
    return rows.select(*map(exact_column, existing_columns(rows, names)))


def select_or_null(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema``, filling missing ones with nulls."""
    fields = StructType.fromDDL(schema)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in fields
        if field.name not in rows.columns
    }
    return rows.withColumns(missing_columns).select(*fields.names)


def drop_case_sensitive(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the columns in ``names``, matching case-sensitively."""
    to_drop = set(names)
    return select_existing(rows, [name for name in rows.columns if name not in to_drop])


def drop_unnamed(rows: DataFrame) -> DataFrame:
    """Drop the columns that had a blank header."""
    return drop_case_sensitive(
        rows, filter(UNNAMED_COLUMN_PATTERN.fullmatch, rows.columns)
    )


def drop_columns_after(rows: DataFrame, last_col: str) -> DataFrame:
    """Drop the columns after ``last_col``, if it exists."""
    if last_col not in rows.columns:
        return rows
    return select_existing(rows, rows.columns[: rows.columns.index(last_col) + 1])


def normalize_key(rows: DataFrame, key: str, aliases: Sequence[str]) -> DataFrame:
    """Rename the first matching column in ``aliases`` to ``key``, unless ``key`` already exists."""
    for source_col in existing_columns(rows, [key, *aliases]):
        return rows.toDF(
            *[key if name == source_col else name for name in rows.columns]
        )
    return rows


def with_line_no(rows: DataFrame) -> DataFrame:
    """Add a ``line_no`` column in read order, unless the stored rows already have one."""
    if LINE_NO in rows.columns:
        return rows
    return rows.withColumn(LINE_NO, monotonically_increasing_id())


def convert_existing_columns(
    rows: DataFrame, conversions: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each conversion to its named column, skipping missing columns."""
    return rows.withColumns(
        {
            name: conversions[name](exact_column(name))
            for name in existing_columns(rows, conversions)
        }
    )


def empty_cells_to_null(rows: DataFrame) -> DataFrame:
    """Convert empty strings to nulls, as the CSV reader does."""
    return convert_existing_columns(
        rows, dict.fromkeys(_text_columns(rows), empty_to_null)
    )


def infer_numeric_types(rows: DataFrame) -> DataFrame:
    """Cast string columns whose non-null values are all integers or all numbers, in one extra pass.

    The silver layer does not do this automatically, since it would strip leading zeros from ids
    and postcodes.
    """
    candidates = [
        (name, parse)
        for name in _text_columns(rows)
        for parse in (to_amount, to_integer)
    ]
    checks = [
        every(
            when(exact_column(name).isNotNull(), parse(exact_column(name)).isNotNull())
        )
        for name, parse in candidates
    ]
    passed = rows.agg(*checks).first() if checks else ()
    return convert_existing_columns(rows, dict(compress(candidates, passed)))


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, evaluating each only once per row.

    Catalyst inlines an ordinary column into later filters and lambdas, which then recompute it
    for every use or array element. It does not inline across a generator.
    """
    for name, value in columns.items():
        rows = rows.withColumn(name, explode(array(value)))
    return rows


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, tables)


def _text_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]
