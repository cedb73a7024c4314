"""Parse CSV files stored one per row in a ``content`` column, each with its own header.

Each file is parsed in the task that reads it, so there is no shuffle and malformed quoting in one
file cannot affect another. All other input columns are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from grantlake.functions.csv_text import (
    parse_csv_fields,
    detect_csv_delimiter,
    count_csv_fields,
    split_csv_records,
)
from grantlake.operators.columns import with_columns_no_inline


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's delimiter, valid columns, and kept, padded and skipped record counts."""
    field_counts = col("_widths")
    header_size = size("header")
    return _parse_files(files).select(
        *_passthrough_columns(files),
        "delimiter",
        valid_header_names(col("header")).alias("column_names"),
        size(F.filter(field_counts, lambda count: count <= header_size))
        .cast("bigint")
        .alias("kept"),
        size(F.filter(field_counts, lambda count: count < header_size))
        .cast("bigint")
        .alias("padded"),
        size(F.filter(field_counts, lambda count: count > header_size))
        .cast("bigint")
        .alias("skipped"),
    )


def scan_files(files: DataFrame) -> DataFrame:
    """Return one row per record with ``header``, ``record_no`` and header-aligned ``cells``.

    Records with more fields than the header are skipped and not numbered; short ones are padded.
    """
    header_size = size("header")
    valid_records = F.filter(
        "_records", lambda _, index: col("_widths")[index] <= header_size
    )
    cells = parse_csv_fields(col("_record"), col("delimiter"))
    return (
        _parse_files(files)
        .select(
            *_passthrough_columns(files),
            "header",
            "delimiter",
            posexplode(valid_records).alias("_at", "_record"),
        )
        .select(
            *_passthrough_columns(files),
            "header",
            (col("_at") + 1).alias("record_no"),
            zip_with(cells, "header", lambda cell, _: cell).alias("cells"),
        )
    )


def valid_header_names(header: Column) -> Column:
    """Return the distinct header names, excluding blanks and ``Unnamed`` placeholders."""
    return array_distinct(F.filter(header, lambda name: ~name.startswith("Unnamed")))


def resolve_header_name(names: Column, *candidates: str) -> Column:
    """Return the first candidate present in ``names``, or null if none is."""
    return coalesce(*(when(array_contains(names, name), name) for name in candidates))


def get_cell_by_name(name: Column) -> Column:
    """Return the cell of a `scan_files` row under the first matching header, or null if absent."""
    return get("cells", array_position("header", name).cast("int") - 1)


def _parse_files(files: DataFrame) -> DataFrame:
    lines = col("_lines")
    delimiter = col("delimiter")
    return with_columns_no_inline(
        files,
        _lines=split_csv_records(col("content")),
        delimiter=detect_csv_delimiter(get(lines, 0)),
        header=coalesce(parse_csv_fields(get(lines, 0), delimiter), array()),
        _records=F.slice(lines, 2, size(lines)),
        _widths=transform(
            "_records", lambda record: count_csv_fields(record, delimiter)
        ),
    )


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]
