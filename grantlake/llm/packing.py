"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Documents are hash-partitioned by id into pools of bounded size, which also mixes their sources.
Within a pool, documents longer than the context window are first split into full windows. The
remainders are then assigned, longest first, to the open window with the smallest remaining capacity
that fits them. Documents are never split anywhere else.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from grantlake.llm.batches import (
    iter_utf8_bytes,
    chunk_at_whitespace,
    batch_by_weight,
    limit_arrow_batch_size,
)
from grantlake.llm.tokenizing import TextEncoder

POOL_BYTES = 48 << 20
ENCODE_BYTES = 4 << 20
OUTPUT_TOKENS = 1 << 20

# A task packs its buffer once it reaches this many tokens; each piece adds a fixed overhead.
MAX_PENDING_TOKENS = 20 << 20
PIECE_OVERHEAD = 100

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, stored in the smallest dtype that fits."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class OpenWindows:
    """A segment tree of open windows, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, window: int, remaining: int) -> None:
        """Add a window with the given remaining capacity."""
        self._with_room[remaining].append(window)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length``; return it and its remaining capacity, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        window = self._with_room[remaining].pop()
        self._update(remaining)
        return window, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most_room[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, int, int]]:
    """Bin-pack the items and return sorted (window, offset, index into ``lengths``) tuples."""
    open_windows = OpenWindows(capacity)
    n_windows = 0
    assignments = []
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window, remaining = open_windows.take_tightest(lengths[index]) or (
            n_windows,
            capacity,
        )
        n_windows = max(n_windows, window + 1)
        assignments.append((window, capacity - remaining, index))
        open_windows.add(window, remaining - lengths[index])
    return sorted(assignments)


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    by_word: bool = False,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one ``PIECE_SCHEMA`` row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    piece stores ``length`` tokens from ``start`` as little-endian uint32 ``ids``, and begins at
    ``offset`` in its sequence. Sequence ids are not consecutive, and are independent of input order
    and partitioning. ``tokenizer_file`` is read on the driver; for ``by_word`` see `TextEncoder`.

    A null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates
    and rows with a null id. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    limit_arrow_batch_size(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    total_bytes = (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 1
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in groupby(
            filter(len, batches), lambda batch: batch["pool"][0].as_py()
        ):
            pieces = _split_into_pieces(
                _encoded(pool_batches, tokenizer_broadcast.value, by_word),
                end_id,
                window,
            )
            assignments = _assign_to_sequences(
                pieces, window, first_sequence=pool_id << 32
            )
            yield from map(
                _to_batch,
                batch_by_weight(
                    assignments, lambda row: _piece_weight(row[0]), OUTPUT_TOKENS
                ),
            )

    return (
        documents.select(
            col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
        )
        .repartition(
            math.ceil(total_bytes / pool_bytes), coalesce("doc_id", xxhash64("text"))
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("pool", spark_partition_id())
        .mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate the pieces from `pack_sequences` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and ``ids``. The ids are padded to
    ``window`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(pad_id.to_bytes(4, "little"))
    return sequences.withColumn(
        "ids", rpad("ids", (4 * padded_length).cast("int"), padding)
    )


def _encoded(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, by_word: bool
) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """Yield each row's document id and the token ids for each chunk of its text."""
    encoder = TextEncoder(tokenizer_json, by_word)
    rows = (
        row
        for batch in batches
        for row in zip(batch["doc_id"].to_pylist(), iter_utf8_bytes(batch["text"]))
    )
    chunks = (
        ((row_index, doc_id), chunk)
        for row_index, (doc_id, data) in enumerate(rows)
        for chunk in (chunk_at_whitespace(data) if by_word and data else [data])
    )
    encoded_chunks = (
        (row_key, ids)
        for chunk_batch in batch_by_weight(
            chunks, lambda chunk: len(chunk[1]) + PIECE_OVERHEAD, ENCODE_BYTES
        )
        for (row_key, _), ids in zip(
            chunk_batch, encoder.encode([text for _, text in chunk_batch])
        )
    )
    for (_, doc_id), doc_chunks in groupby(encoded_chunks, lambda chunk: chunk[0]):
        yield doc_id, [ids for _, ids in doc_chunks]
    encoder.forget()


def _split_into_pieces(
    encoded_docs: Iterator[tuple[int | None, list[np.ndarray]]],
    end_id: int,
    window: int,
) -> Iterator[Piece]:
    end_token = np.array([end_id], np.uint32)
    for doc_id, chunks in encoded_docs:
        ids = np.concatenate([*chunks, end_token])
        ids = ids.astype(np.min_scalar_type(ids.max()))
        for start in range(0, len(ids), window):
            yield Piece(doc_id, start, len(ids), ids[start : start + window])


def _assign_to_sequences(
    pieces: Iterator[Piece], window: int, first_sequence: int
) -> Iterator[tuple[Piece, int, int]]:
    """Yield each piece with its assigned sequence id and offset."""
    for pending in batch_by_weight(pieces, _piece_weight, MAX_PENDING_TOKENS):
        assignments = best_fit_decreasing([len(piece.ids) for piece in pending], window)
        for sequence_index, offset, piece_index in assignments:
            yield pending[piece_index], first_sequence + sequence_index, offset
        first_sequence += assignments[-1][0] + 1


def _piece_weight(piece: Piece) -> int:
    return len(piece.ids) + PIECE_OVERHEAD


def _to_batch(assignments: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
    rows = (
        (
            doc_id,
            start,
            len(ids),
            doc_tokens,
            sequence_id,
            offset,
            ids.astype("<u4").tobytes(),
        )
        for (doc_id, start, doc_tokens, ids), sequence_id, offset in assignments
    )
    return pa.record_batch([list(column) for column in zip(*rows)], PIECE_SCHEMA)
