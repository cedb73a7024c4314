"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

A single suffix array would be many times the size of the corpus, so it is built in blocks. Each
substring of the given length has an anchor, a content-defined minimizer. Equal substrings have
equal anchors and are partitioned into the same block, where `suffix_sort` makes them adjacent.

Consecutive substrings that share an anchor are grouped into a segment. Segments with a unique
anchor cannot contain a duplicate and are filtered out, and identical segments are searched once.
Anchors with too many distinct segments for a block are reprocessed with longer anchors.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    crc32,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_digest

from grantlake.llm.batches import (
    CHUNK_BYTES,
    iter_utf8_bytes,
    batch_by_weight,
    rebatch_by_key,
)
from grantlake.llm.key_filter import split_by_key
from grantlake.llm.suffix_sort import find_duplicate_starts, read_uint64_windows
from grantlake.operators.joins import lookup_join
from grantlake.operators.partitioning import repartition_by_key
from grantlake.sources.scratch import materialize, materialize_and_count

MIN_LENGTH, MAX_LENGTH = 16, 16_384

# Approximate block size limit. A block may run up to a quarter over to keep its last anchor whole.
BLOCK_BYTES = 1 << 18
SEGMENTS_PER_BATCH = 1 << 14

# Each recursion level reduces the number of substrings that share an anchor by this factor.
NARROWING = 8

# Composite key of a text: a document's id and checksum, or the two hashes of a segment.
DOCUMENT_KEY = ["key", "check"]
SEGMENT_COLUMNS = ["anchor", "start", "size", "times"]
SEGMENT_SCHEMA = ", ".join(f"{name} bigint" for name in DOCUMENT_KEY + SEGMENT_COLUMNS)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = 22


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Substrings may overlap but never cross documents. They are matched against the original input,
    and all occurrences are removed, including the first. Each output row has ``doc_id``,
    ``n_bytes``, the removed ``spans`` (``start``, ``end``) and the ``kept`` bytes. ``text`` is those
    bytes decoded, with U+FFFD where a character was split.

    Null text is treated as empty. Each row counts as a separate document, so repeated rows are
    duplicates and null ids are allowed. Empty input returns no rows.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {MIN_LENGTH} to {MAX_LENGTH}")
    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("data"),
    ).withColumns({"key": coalesce("doc_id", xxhash64("data")), "check": crc32("data")})
    with _eager_shuffle_cleanup(documents.sparkSession):
        spans = _find_duplicate_spans(texts, length, length // 2, block_bytes)
        unmatched, matched = _attach_to_texts(texts, spans, "start", "end")
    spans_type = "array<struct<start: bigint, end: bigint>>"
    deduplicated = matched.select("doc_id", "data", "items").mapInArrow(
        _remove_spans, f"doc_id bigint, n_bytes bigint, spans {spans_type}, kept binary"
    )
    unchanged = unmatched.select(
        "doc_id", F.length("data"), F.array().cast(spans_type), "data"
    )
    return deduplicated.union(unchanged).withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, gram: int, block_bytes: int
) -> DataFrame:
    """Return spans covering each text's duplicate substrings, using ``gram``-byte anchors."""
    segments = _find_candidate_segments(texts, length, gram)
    distinct = materialize(
        segments.groupBy("anchor", "data").agg(F.sum("times").alias("times"))
    )
    hashes = {name: xxhash64(lit(name), "data") for name in DOCUMENT_KEY}
    distinct = distinct.withColumns(hashes)
    block_rows = max(block_bytes // (2 * length - gram), 4)
    hot_anchors, n_hot_anchors = materialize_and_count(
        distinct.groupBy("anchor")
        .count()
        .filter(col("count") > block_rows // 4)
        .select("anchor")
    )
    if n_hot_anchors and gram < length:
        hot_segments = materialize(
            lookup_join(distinct, hot_anchors, "anchor", "left_semi")
        )
        full_spans = hot_segments.filter(col("times") > 1).select(
            *DOCUMENT_KEY, lit(0), F.length("data")
        )
        next_gram = length - (length - gram) // NARROWING
        hot_spans = _find_duplicate_spans(
            hot_segments, length, next_gram, block_bytes
        ).union(full_spans)
        spans = _find_segment_duplicates(
            lookup_join(distinct, hot_anchors, "anchor", "left_anti"),
            length,
            block_rows,
        )
        spans = spans.union(
            hot_spans.groupBy(DOCUMENT_KEY).agg(F.min("start"), F.max("end"))
        )
    else:
        spans = _find_segment_duplicates(distinct, length, block_rows)

    segment_key = struct(*(value.alias(name) for name, value in hashes.items())).alias(
        "segment"
    )
    relative_spans = spans.select(
        struct(*DOCUMENT_KEY).alias("segment"), col("start").alias("skip"), "end"
    )
    occurrences = segments.select(*DOCUMENT_KEY, "start", "size", "times", segment_key)
    return lookup_join(
        occurrences, relative_spans, "segment", spread_by=["key", "start"]
    ).selectExpr(
        *DOCUMENT_KEY,
        "start + skip AS start",
        f"start + end + (times - 1) * (size - {length - 1}) AS end",
    )


def _find_candidate_segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their bytes as ``data``."""
    find_segments = partial(_find_segments, length=length, gram=gram)
    segments = materialize(
        texts.select(*DOCUMENT_KEY, "data").mapInArrow(find_segments, SEGMENT_SCHEMA)
    )
    shared_anchors = (
        segments.groupBy("anchor").agg(F.sum("times").alias("n")).filter(col("n") > 1)
    )
    candidates = lookup_join(
        segments, materialize(shared_anchors.select("anchor")), "anchor", "left_semi"
    )
    _, matched = _attach_to_texts(
        texts.select(*DOCUMENT_KEY, "data"), candidates, *SEGMENT_COLUMNS
    )
    return materialize(
        matched.mapInArrow(_read_segments, f"{SEGMENT_SCHEMA}, data binary")
    )


def _attach_to_texts(
    texts: DataFrame, rows: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return unmatched texts, unshuffled, and the rest with their matching ``rows`` as ``items``."""
    items = sort_array(collect_set(struct(*columns))).alias("items")
    items_by_text = materialize(
        rows.repartition(*DOCUMENT_KEY).groupBy(DOCUMENT_KEY).agg(items)
    )
    unmatched, matched = split_by_key(texts, col("key"), items_by_text.select("key"))
    return unmatched, matched.join(items_by_text, DOCUMENT_KEY, "left")


def _find_segment_duplicates(
    segments: DataFrame, length: int, block_rows: int
) -> DataFrame:
    """Return each distinct segment's duplicate substrings as one span, since they all overlap."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "anchor", block_rows):
            segment_bytes = block["data"].to_numpy(zero_copy_only=False)
            sizes = np.fromiter(map(len, segment_bytes), np.int64)
            ends = sizes.cumsum()
            row_indices = np.repeat(np.arange(len(block)), sizes)
            is_start = np.arange(len(row_indices)) + length <= ends[row_indices]
            is_duplicate = find_duplicate_starts(
                b"".join(segment_bytes), is_start, length
            )
            is_duplicate |= is_start & (block["times"].to_numpy() > 1)[row_indices]
            starts = np.flatnonzero(is_duplicate)
            rows, first, counts = np.unique(
                row_indices[starts], return_index=True, return_counts=True
            )
            offsets = (ends - sizes)[rows]
            spans = (
                block.select(DOCUMENT_KEY)
                .take(rows)
                .append_column("start", starts[first] - offsets)
            )
            yield spans.append_column(
                "end", starts[first + counts - 1] + length - offsets
            )

    blocks = repartition_by_key(segments, "anchor").sortWithinPartitions("anchor")
    return blocks.mapInArrow(
        search_blocks, "key bigint, check bigint, start bigint, end bigint"
    )


def _find_segments(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_segments = (
            (
                row,
                _segment_chunk(
                    data[offset : offset + CHUNK_BYTES + length - 1],
                    offset,
                    length,
                    gram,
                ),
            )
            for row, data in enumerate(iter_utf8_bytes(batch["data"]))
            for offset in range(0, len(data) - length + 1, CHUNK_BYTES)
        )
        for sub_batch in batch_by_weight(
            chunk_segments, lambda chunk: chunk[1].shape[1], SEGMENTS_PER_BATCH
        ):
            rows, tables = zip(*sub_batch)
            keys = batch.select(DOCUMENT_KEY).take(
                np.repeat(rows, [table.shape[1] for table in tables])
            )
            yield pa.record_batch(
                [*keys.columns, *np.hstack(tables)], DOCUMENT_KEY + SEGMENT_COLUMNS
            )


def _segment_chunk(data: bytes, offset: int, length: int, gram: int) -> np.ndarray:
    """Return ``SEGMENT_COLUMNS`` for a text chunk, run-length encoding identical segments."""
    n_grams = len(data) - gram + 1
    hashes = read_uint64_windows(data)[:n_grams] * _HASH_MULTIPLIER
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        n_grams, dtype=np.uint64
    )
    minima, window_size = minima.view(np.int64), 1
    while step := min(window_size, length - gram + 1 - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    bounds = np.concatenate(
        [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
    )
    starts = bounds[:-1]
    sizes = bounds[1:] - bounds[:-1] + length - 1
    anchor_positions = (minima[starts] & 2**_POSITION_BITS - 1).tolist()
    digests = b"".join(
        [xxh3_64_digest(data[pos : pos + gram]) for pos in anchor_positions]
    )
    anchors = np.frombuffer(digests, "<i8")
    table = np.array([anchors, starts + offset, sizes, np.ones_like(sizes)])

    def get_segment(i: int) -> bytes:
        return data[starts[i] : starts[i] + sizes[i]]

    same_anchor = np.flatnonzero(anchors[1:] == anchors[:-1]).tolist()
    if duplicates := [
        i + 1 for i in same_anchor if get_segment(i) == get_segment(i + 1)
    ]:
        run_starts = np.delete(np.arange(len(starts)), duplicates)
        table = table[:, run_starts]
        table[-1] = np.diff(run_starts, append=len(starts))
    return table


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_buffer() for text in batch["data"]]
        rows = batch["items"].value_parent_indices()
        items = batch["items"].flatten()
        for offset in range(0, len(items), SEGMENTS_PER_BATCH):
            parent_rows = rows.slice(offset, SEGMENTS_PER_BATCH)
            columns = dict(
                zip(SEGMENT_COLUMNS, items.slice(offset, SEGMENTS_PER_BATCH).flatten())
            )
            ranges = (
                array.to_numpy().tolist()
                for array in (parent_rows, columns["start"], columns["size"])
            )
            data = [
                texts[row].slice(start, size).to_pybytes()
                for row, start, size in zip(*ranges)
            ]
            yield pa.record_batch(
                [
                    *batch.select(DOCUMENT_KEY).take(parent_rows).columns,
                    *columns.values(),
                    pa.array(data),
                ],
                [*DOCUMENT_KEY, *SEGMENT_COLUMNS, "data"],
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_bytes": pa.int64(),
            "spans": spans_type,
            "kept": pa.binary(),
        }
    )
    for batch in batches:
        rows = map(
            _remove_spans_from_text,
            batch["doc_id"].to_pylist(),
            iter_utf8_bytes(batch["data"]),
            batch["items"],
        )
        for sub_batch in batch_by_weight(rows, lambda row: row["n_bytes"], CHUNK_BYTES):
            yield pa.RecordBatch.from_pylist(sub_batch, schema)


def _remove_spans_from_text(
    doc_id: int | None, data: bytes, items: pa.ListScalar
) -> dict:
    """Merge a text's sorted spans where they overlap or are adjacent, then remove them."""
    starts, ends = [], []
    if items.is_valid:
        raw_starts, raw_ends = (column.to_numpy() for column in items.values.flatten())
        max_ends = np.maximum.accumulate(raw_ends)
        gaps = raw_starts[1:] > max_ends[:-1]
        starts, ends = (
            raw_starts[np.append(True, gaps)].tolist(),
            max_ends[np.append(gaps, True)].tolist(),
        )
    return {
        "doc_id": doc_id,
        "n_bytes": len(data),
        "spans": list(zip(starts, ends)),
        "kept": b"".join(
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        ),
    }


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its result is materialized."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
