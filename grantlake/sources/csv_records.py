"""Parallel record reader for CSV files of any size, with support for multiline fields.

Spark's text source splits the files into lines. Whether a line ends inside a quoted field depends
on whether it started inside one. A first pass scans each file split for both initial quote states,
so the actual state at every split boundary can be resolved. Only the lines of multiline records
are then shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    when,
    xxhash64,
)

from grantlake.functions.csv_text import has_unclosed_quote
from grantlake.operators.columns import LINE_NO
from grantlake.operators.partitioning import ROW_BITS, row_index_in_partition
from grantlake.sources.inline import create_local_dataframe

# Sentinel start rows: the open record began in an earlier split, or no record is open.
EARLIER, CLOSED = -1, -2

# ``open_from`` holds the start row of the record left open, per initial state (unquoted, quoted).
# ``first_line`` is the first non-blank line, or empty if that line is not a complete record.
SUMMARY_SCHEMA = (
    "file string, start bigint, split bigint, open_from array<bigint>, opens boolean,"
    " last_quote bigint, first_row bigint, first_line string"
)
SPLIT_SCHEMA = (
    "split bigint, base bigint, carried bigint, last_quote bigint, header_no bigint"
)


@dataclass(frozen=True)
class Records:
    """The first file's ``header``, and ``rows`` with ``line_no``, ``record`` and ``is_header``."""

    header: str
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> Records | None:
    """Read non-empty records from a file or directory in file name order; return None if empty."""
    lines_df = _read_lines(spark, path)
    summaries = lines_df.mapInArrow(_summarize_splits, SUMMARY_SCHEMA).collect()
    summaries.sort(key=lambda split: (unquote(split.file), split.start))
    non_empty_splits = [split for split in summaries if split.first_line is not None]
    if not non_empty_splits:
        return None
    # Safe to broadcast: five numbers per split is smaller than Spark's own split metadata.
    splits_df = broadcast(
        create_local_dataframe(
            spark, _resolve_split_boundaries(summaries), SPLIT_SCHEMA
        )
    )
    split_error = raise_error(
        f"{path} or the size of its splits changed while it was read"
    )
    joined_df = lines_df.join(splits_df, "split", "left").withColumn(
        "base", coalesce("base", split_error)
    )
    has_multiline_records = any(split.opens for split in summaries)
    if has_multiline_records:
        raw_records_df = _merge_multiline_records(joined_df)
    else:
        raw_records_df = joined_df.selectExpr(
            f"base + row AS {LINE_NO}", "header_no", "line"
        )
    records_df = raw_records_df.select(
        LINE_NO,
        _strip_carriage_return(col("line")).alias("record"),
        (col(LINE_NO) == col("header_no")).alias("is_header"),
    ).filter(col("record") != "")
    header = non_empty_splits[0].first_line.removesuffix("\r")
    if not header:
        header = records_df.filter("is_header").orderBy(LINE_NO).first().record
    return Records(header, records_df)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    line = col("line")
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        row_index_in_partition().alias("row"),
        make_valid_utf8("value").alias("line"),
    )
    has_quote = line.contains('"')
    return lines_df.withColumns(
        {
            "split": xxhash64("file", "start"),
            "has_text": ~line.isin("", "\r"),
            "has_quote": has_quote,
            "opens": has_quote & has_unclosed_quote(line),
            "stays_open": ~has_quote | has_unclosed_quote(concat(lit('"'), line)),
        }
    )


def _resolve_split_boundaries(summaries: list[Row]) -> Iterator[tuple]:
    """Yield one ``SPLIT_SCHEMA`` row per split. An unmatched quote is treated as a literal."""
    for _, group in groupby(enumerate(summaries), lambda item: item[1].file):
        splits = {index << ROW_BITS: split for index, split in group}
        bases_with_quotes = [
            base for base, split in splits.items() if split.last_quote is not None
        ]
        first_line_nos = (
            base + split.first_row
            for base, split in splits.items()
            if split.first_row is not None
        )
        header_no = next(first_line_nos, None)
        open_record_no = None
        for base, split in splits.items():
            has_last_quote = [base] == bases_with_quotes[-1:]
            yield split.split, base, open_record_no, (
                split.last_quote if has_last_quote else -1
            ), header_no
            start = (
                CLOSED
                if has_last_quote
                else split.open_from[open_record_no is not None]
            )
            open_record_no = {CLOSED: None, EARLIER: open_record_no}.get(
                start, base + start
            )


def _merge_multiline_records(df: DataFrame) -> DataFrame:
    can_open_quote = col("row") != col("last_quote")
    flags = [
        (col(name) & can_open_quote).alias(name) for name in ("opens", "stays_open")
    ]
    lines_df = df.select("split", "base", "carried", "row", "header_no", "line", *flags)
    numbered_df = lines_df.mapInArrow(
        _assign_record_numbers,
        f"header_no bigint, line string, {LINE_NO} bigint, place bigint, is_whole boolean",
    )
    multiline_groups = numbered_df.filter(~col("is_whole")).groupBy(
        LINE_NO, "header_no"
    )
    merged_df = multiline_groups.agg(
        expr(r"listagg(line, '\n') WITHIN GROUP (ORDER BY place)")
    )
    return (
        numbered_df.filter("is_whole")
        .select(LINE_NO, "header_no", "line")
        .union(merged_df)
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split_batches in _group_by_split(batches):
        open_starts, opens_quote, last_quote, first_row, first_line = (
            [CLOSED, EARLIER],
            False,
            *[None] * 3,
        )
        for batch in split_batches:
            open_starts = [_record_starts(batch, start)[-1] for start in open_starts]
            opens_quote = opens_quote or batch["opens"].true_count > 0
            if rows_with_quotes := batch["row"].filter(batch["has_quote"]):
                last_quote = rows_with_quotes[-1].as_py()
            if first_row is None and (
                non_blank_rows := batch.filter(batch["has_text"])[:1].to_pylist()
            ):
                first_row = non_blank_rows[0]["row"]
                first_line = (
                    "" if non_blank_rows[0]["opens"] else non_blank_rows[0]["line"]
                )
        summary = {
            "open_from": [open_starts],
            "opens": [opens_quote],
            "last_quote": pa.array([last_quote], pa.int64()),
            "first_row": pa.array([first_row], pa.int64()),
            "first_line": pa.array([first_line], pa.string()),
        }
        split_metadata = {name: batch[name][:1] for name in ("file", "start", "split")}
        yield pa.record_batch(split_metadata | summary)


def _assign_record_numbers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each line the line number at which its record starts."""
    for split_batches in _group_by_split(batches):
        open_start = None
        for batch in split_batches:
            base = batch["base"][0].as_py()
            open_record_no = batch["carried"][0].as_py()
            if open_start is None:
                open_start = CLOSED if open_record_no is None else EARLIER
            row_indices = batch["row"].to_numpy()
            starts = _record_starts(batch, open_start)
            start_rows = np.where(starts[:-1] == CLOSED, row_indices, starts[:-1])
            open_start = starts[-1]
            yield pa.record_batch(
                {
                    "header_no": batch["header_no"],
                    "line": batch["line"],
                    LINE_NO: np.where(
                        start_rows == EARLIER, open_record_no or 0, base + start_rows
                    ),
                    "place": base + row_indices,
                    "is_whole": (starts[:-1] == CLOSED) & (starts[1:] == CLOSED),
                }
            )


def _record_starts(batch: pa.RecordBatch, open_start: int) -> np.ndarray:
    """Return the start row of the open record before each line and after the last line."""
    starts = [open_start]
    columns = (
        batch[name].to_numpy(False).tolist() for name in ("row", "opens", "stays_open")
    )
    for row_index, opens_quote, stays_open in zip(*columns):
        if open_start == CLOSED:
            open_start = row_index if opens_quote else CLOSED
        elif not stays_open:
            open_start = CLOSED
        starts.append(open_start)
    return np.array(starts)


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        return (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )

    chunks = (
        chunk for batch in filter(len, batches) for chunk in slice_by_split(batch)
    )
    return (
        group for _, group in groupby(chunks, lambda chunk: chunk["split"][0].as_py())
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
