"""Utilities for processing Arrow batches in bounded-size chunks."""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from grantlake.session import get_size_in_bytes

# Very long texts are processed in chunks of roughly this size, without truncation.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 2 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_LINE_END = re.compile(rb"[\n\r]")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since both the JVM and Python hold copies of a batch.

    The setting is not restored, because DataFrames are evaluated lazily. Results are unaffected.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(
        config_key, str(min(get_size_in_bytes(spark, config_key), BATCH_BYTES))
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def make_text_udf(
    func: Callable[[bytes], object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF applying ``func`` to each text's UTF-8 bytes, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(data) for data in iter_utf8_bytes(texts)], return_type)

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, from_arrow_type(return_type))


def chunk_at_whitespace(data: bytes, chunk_size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield consecutive chunks of roughly ``chunk_size`` bytes without splitting words."""
    return _chunk_at_separator(_SPACE, data, chunk_size)


def chunk_at_newlines(data: bytes, chunk_size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield consecutive chunks of roughly ``chunk_size`` bytes without splitting lines."""
    return _chunk_at_separator(_LINE_END, data, chunk_size)


def _chunk_at_separator(
    separator: re.Pattern[bytes], data: bytes, chunk_size: int
) -> Iterator[bytes]:
    start = 0
    while start < len(data):
        match = separator.search(data, start + chunk_size)
        end = match.end() if match else len(data)
        yield data[start:end]
        start = end


def batch_by_weight[Item](
    items: Iterable[Item], weight_fn: Callable[[Item], int], target_weight: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its weight reaches ``target_weight``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, splitting at the first key change after ``target_rows``."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys, start = buffer[key].to_numpy(), 0
        while (
            start + target_rows < len(keys)
            and keys[start + target_rows - 1] != keys[-1]
        ):
            end = keys.searchsorted(keys[start + target_rows - 1], "right")
            yield buffer.slice(start, end - start)
            start = end
        buffer = buffer.slice(start)
    if buffer:
        yield buffer
