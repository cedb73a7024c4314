"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced Hamming distances.

Two fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` bands,
so only those that share a band are compared (Manku et al., 2007). Oversized buckets are split
recursively on the bits that vary within them, which keeps buckets small without missing any pair.

Text is split on ASCII whitespace and only ASCII letters are lowercased. A text shorter than the
shingle size is a single shingle. Null or blank text has fingerprint 0 and is matched as usual.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    transform,
)
from xxhash import xxh64_digest

from grantlake.llm.batches import chunk_at_whitespace, make_text_udf, rebatch_by_key
from grantlake.llm.forest import merge_roots
from grantlake.llm.key_filter import split_by_key
from grantlake.operators.components import connected_components
from grantlake.operators.joins import lookup_join
from grantlake.operators.ranking import keep_first
from grantlake.sources.scratch import materialize, materialize_and_count

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_RADIUS = 10

# Buckets with more distinct fingerprints than this are split.
BUCKET_ROWS = 2048

_ALL_LANES = np.uint64(2**FINGERPRINT_BITS - 1)


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and input row count ``n_rows`` for each ``doc_id``.

    The component id is the smallest id reachable through fingerprints that differ in at most
    ``radius`` bits. Rows with a null id are dropped. Rows that share an id are treated as one
    document with their minimum fingerprint. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"shingles need a word, and the radius must be from 0 to {MAX_RADIUS}"
        )
    fingerprint_udf = make_text_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64()
    )
    fingerprints = materialize(
        documents.filter(col("doc_id").isNotNull())
        .select(
            col("doc_id").cast("bigint"), fingerprint_udf("text").alias("fingerprint")
        )
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"), count("*").alias("n_rows"))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = (
        _buckets(nodes, radius, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(
            partial(_build_spanning_forest, radius=radius), "node bigint, root bigint"
        )
    )
    labels = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    labelled = lookup_join(fingerprints, labels, "fingerprint")
    return labelled.select("doc_id", "fingerprint", "component_id", "n_rows")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each `group_by_simhash` group, with all its columns.

    Rows with a null id are dropped. Among rows that share an id, the smallest text is kept.
    """
    groups = group_by_simhash(documents, shingle_words, radius)
    is_duplicate = col("doc_id") != col("component_id")
    duplicates = materialize(groups.filter(is_duplicate | (col("n_rows") > 1)))
    doc_id = col("doc_id").cast("bigint")
    unaffected, candidates = split_by_key(
        documents.filter(doc_id.isNotNull()), doc_id, duplicates.select("doc_id")
    )
    canonical = candidates.select(struct("*").alias("row"), doc_id).join(
        duplicates.filter(is_duplicate), "doc_id", "left_anti"
    )
    return unaffected.union(
        keep_first(canonical, ["doc_id"], ["row.text"]).select("row.*")
    )


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(data, shingle_words):
        hashes = b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < ends[i]`` of unsigned fingerprints within ``radius`` bits.

    Each bit plane holds one bit of every fingerprint, packed 64 per word, so a fingerprint is
    compared with a block of 64 others at once. Hamming distances accumulate in bit-sliced counters,
    one word per binary digit, initialized to overflow as soon as the radius is exceeded.
    """
    planes = _to_bit_planes(fingerprints)
    rows, blocks, active_lanes = _find_candidate_blocks(ends)
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - radius - 1
    counters = np.array(
        [active_lanes * (bias >> digit & 1) for digit in range(counter_bits)]
    )
    for bit in range(0, FINGERPRINT_BITS, 2):
        queries = fingerprints[rows]
        diff_a, diff_b = (
            planes[i][blocks] ^ (queries >> i & 1) * _ALL_LANES for i in (bit, bit + 1)
        )
        half_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | half_sum & counters[0]
        counters[0] ^= half_sum
        for counter in counters[1:]:
            counter[:], carry = counter ^ carry, counter & carry
        active_lanes &= ~carry
        if not active_lanes.all():
            remaining = np.flatnonzero(active_lanes)
            rows, blocks, active_lanes = (
                rows[remaining],
                blocks[remaining],
                active_lanes[remaining],
            )
            counters = counters[:, remaining]
    matches, lanes = np.nonzero(_unpack_bits(active_lanes))
    return rows[matches], blocks[matches] * FINGERPRINT_BITS + lanes


def _iter_shingles(data: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of word shingles for each chunk of the text."""
    words: list[bytes] = []
    emitted = False
    for chunk in chunk_at_whitespace(data):
        words += chunk.lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[i:] for i in range(size))))
            words, emitted = words[len(words) - size + 1 :], True
    if words and not emitted:
        yield iter([b" ".join(words)])


def _buckets(nodes: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Assign fingerprints to small buckets so that any two within the radius share a bucket."""
    initial_masks = (
        nodes.sparkSession.range(1)
        .select(_split_bit_mask(lit(-1), radius + 1))
        .scalar()
    )
    pending = nodes.withColumns({"bucket": lit(0), "masks": initial_masks})
    completed = []
    while True:
        bucketed = pending.withColumn("mask", explode("masks")).selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
            "fingerprint",
            "node",
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized, n_oversized = materialize_and_count(
            bucketed.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter((col("size") > bucket_rows) & (bit_count("varying") > radius))
            .select(
                "bucket", _split_bit_mask(col("varying"), radius + 1).alias("masks")
            )
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, completed, bucketed)
        completed.append(lookup_join(bucketed, oversized, "bucket", "left_anti"))
        pending = materialize(lookup_join(bucketed, oversized, "bucket"))


def _split_bit_mask(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin into an array of ``n_bands`` masks."""
    bit_masks = lit(
        [1 << i for i in range(FINGERPRINT_BITS - 1)] + [-(1 << FINGERPRINT_BITS - 1)]
    )
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return aggregate(
            band_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_bands - 1)), build_mask)


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", BUCKET_ROWS):
        buckets = batch["bucket"].to_numpy()
        nodes = batch["node"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        pairs = find_pairs_within_radius(
            fingerprints, buckets.searchsorted(buckets, "right"), radius
        )
        roots = nodes[merge_roots(np.arange(len(nodes)), *pairs)]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _find_candidate_blocks(
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each row with the blocks holding later rows of its bucket, and those rows' lane masks."""
    starts = np.arange(1, len(ends) + 1)
    counts = np.where(
        starts < ends,
        (ends - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    rows = np.repeat(np.arange(len(ends)), counts)
    blocks = (
        np.arange(len(rows))
        - (counts.cumsum() - counts - starts // FINGERPRINT_BITS)[rows]
    )
    lanes_before = np.maximum(starts[rows] - blocks * FINGERPRINT_BITS, 0).astype(
        np.uint64
    )
    lanes_after = np.maximum((blocks + 1) * FINGERPRINT_BITS - ends[rows], 0).astype(
        np.uint64
    )
    return rows, blocks, (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)
