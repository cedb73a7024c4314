"""Exact text deduplication by progressive filtering, using only built-in DataFrame functions.

Documents are grouped by length, then by a hash of their prefix, and only the remaining duplicate
candidates are hashed in full. Each step is a count with partial aggregation, so even a very large
duplicate group shuffles only one row per task.

Null text is treated as empty. Matching is sensitive to case, whitespace and Unicode normalization.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from grantlake.llm.key_filter import split_by_key
from grantlake.operators.joins import lookup_join
from grantlake.operators.ranking import keep_first
from grantlake.sources.scratch import materialize

PREFIX_CHARS = 64


def text_digest() -> Column:
    """Return the lowercase hex SHA-256 of the UTF-8 ``text`` column, treating null as empty."""
    return sha2(_text_or_empty(), 256)


def find_exact_duplicates(
    documents: DataFrame,
    carry: Sequence[Column | str] = (),
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    ``keep_id`` is the largest id with the same text; null ids rank lowest. Each occurrence of a
    repeated row counts towards ``group_size`` and appears in the output. Empty input returns no
    rows.
    """
    unique_docs, candidates = _split_unique_and_candidates(documents, prefix_chars)
    row = struct(col("doc_id"), *carry).alias("row")
    hashed = materialize(
        candidates.select("doc_id", row, unhex(text_digest()).alias("digest"))
    )
    group_stats = hashed.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    joined = lookup_join(hashed, group_stats, "digest").select(
        "row", "keep_id", "group_size"
    )
    assignments = joined.union(unique_docs.select(row, "doc_id", lit(1)))
    doc_id, *passthrough_cols = (
        col("row")[name].alias(name) for name in hashed.select("row.*").columns
    )
    is_kept = doc_id.eqNullSafe(col("keep_id")).alias("kept")
    return assignments.select(
        doc_id, "keep_id", "group_size", is_kept, *passthrough_cols
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row with the largest id (nulls last).

    If several rows have the same text and id, only one is kept.
    """
    unique_docs, candidates = _split_unique_and_candidates(documents, prefix_chars)
    hashed = candidates.select(
        struct("*").alias("row"), "doc_id", text_digest().alias("digest")
    )
    return unique_docs.union(
        keep_first(hashed, ["digest"], [desc("doc_id")]).select("row.*")
    )


def _split_unique_and_candidates(
    documents: DataFrame, prefix_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those unique by length or prefix and candidates needing a full hash."""
    length = octet_length(_text_or_empty())
    prefix_hash = xxhash64(substring(_text_or_empty(), 1, prefix_chars))
    keys = materialize(
        documents.select("doc_id", length.alias("length"), prefix_hash.alias("prefix"))
    )
    same_length = lookup_join(
        keys, _find_duplicate_keys(keys, "length"), "length", "left_semi"
    )
    candidate_keys = _find_duplicate_keys(same_length, "length", "prefix").select(
        xxhash64("length", "prefix")
    )
    return split_by_key(documents, xxhash64(length, prefix_hash), candidate_keys)


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter(col("count") > 1).drop("count")


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
