"""Near-duplicate detection for embeddings, prefiltered with the codes from `binary_codes`.

Vectors are hashed into LSH buckets (the ``cell`` column), keyed by bands of their code bits. This
stage shuffles only the codes. Confidence bounds select candidate pairs that may reach the
similarity threshold, and only their vectors are fetched to recompute cosine similarity in double
precision. Each task returns edge counts and a spanning forest, never the full list of pairs.

Large clusters avoid quadratic work: identical vectors are deduplicated first, and all vectors
within half the threshold angle of a common centroid are known to form a clique. Any other oversized
bucket is split into tiles, all of which are searched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from grantlake.llm.binary_codes import (
    CODE_COLUMNS,
    CODE_SCHEMA,
    QuantizedVectors,
    safe_normalize_rows,
    encode,
)
from grantlake.llm.forest import merge_roots
from grantlake.llm.labelled import bounded_sample
from grantlake.operators.components import connected_components
from grantlake.operators.joins import lookup_join
from grantlake.operators.matrices import to_matrix, to_vectors, normalize_rows
from grantlake.operators.partitioning import repartition_by_key
from grantlake.operators.ranking import keep_first
from grantlake.sources.scratch import materialize, materialize_and_count

# Target number of vectors per bucket. Buckets over four times this size are split into tiles.
CELL_ROWS = 256

# Sample size for finding the centroids of large clusters. Affects performance only.
CENTRE_SAMPLE = 1024
MIN_CENTROID_SUPPORT = 4

MIN_CODE_BITS = 128
CODE_BITS_PER_BAND_BIT = 16
CHUNK_ROWS = 2048
NO_CLIQUE = -1
TILE_KEY = ("cell", "first_block", "second_block")


@dataclass(frozen=True)
class LshBands:
    """LSH banding in which a pair at similarity ``cosine`` collides with probability ``recall``."""

    band_bits: int
    cosine: float
    recall: float
    seed: int

    def code_bits(self, dim: int) -> int:
        """Return the code length in bits for vectors of dimension ``dim``."""
        min_bits = max(dim, MIN_CODE_BITS, CODE_BITS_PER_BAND_BIT * self.band_bits)
        return 1 << (min_bits - 1).bit_length()

    def number(self, num_bits: int) -> int:
        """Return the number of bands needed to reach the target recall.

        Each bit differs with probability equal to the pair's angle divided by pi.
        """
        p_flip = max(math.acos(self.cosine) / math.pi, 1e-9)
        distances = np.arange(num_bits + 1)
        log_ratios = np.log(
            (num_bits - distances[:-1]) / distances[1:] * p_flip / (1 - p_flip)
        )
        pmf = np.exp(num_bits * math.log1p(-p_flip) + np.r_[0, log_ratios.cumsum()])
        p_miss = 1 - (1 - distances / num_bits) ** self.band_bits
        return next(
            num_bands
            for num_bands in count(1)
            if pmf @ p_miss**num_bands <= 1 - self.recall
        )

    def keys(self, signs: np.ndarray, num_bands: int) -> np.ndarray:
        """Return each code's bucket keys for the first ``num_bands`` bands."""
        draws = np.random.default_rng([self.seed, 1]).random(
            (num_bands, self.band_bits)
        )
        return signs[:, (draws * signs.shape[1]).astype(int)] @ (
            1 << np.arange(self.band_bits)
        )


def group_similar_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` per ``vec_id``.

    Pairs of ``embedding`` values with similarity below ``cosine`` are never linked. A pair exactly
    at the threshold is found with probability ``recall``, regardless of table size, and closer
    pairs are almost always found. Only vectors of the same dimension are compared. Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked. Rows with a null
    id are dropped, and duplicate ids use the vector that sorts first. Empty input returns no rows.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("cosine must be in (0, 1] and recall in (0, 1)")
    inputs = embeddings.select(col("vec_id").cast("bigint"), "embedding").dropna(
        subset="vec_id"
    )
    vectors = materialize(
        keep_first(inputs, ["vec_id"], [asc_nulls_last("embedding")]).withColumn(
            "digest",
            when(_is_valid_vector(col("embedding")), _hash_vector("embedding")),
        )
    )
    distinct_vectors, num_distinct = materialize_and_count(
        vectors.filter(col("digest").isNotNull())
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    bands = LshBands((num_distinct // cell_rows).bit_length(), cosine, recall, seed)
    encoded = _encode_vectors(distinct_vectors, bands)
    edges = materialize(
        _find_tile_edges(encoded, bands, 4 * cell_rows).union(
            _find_clique_edges(encoded)
        )
    )
    assignments = (
        distinct_vectors.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node) AS component",
        )
    )
    return lookup_join(
        vectors.select("vec_id", "digest"), assignments, "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component, vec_id) = vec_id AS kept",
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    is_nonzero = (array_min(vector) != 0) | (array_max(vector) != 0)
    return is_finite & is_nonzero & forall(vector, lambda value: value.isNotNull())


def _hash_vector(vector: str) -> Column:
    return array(*(xxhash64(lit(salt), vector) for salt in range(2)))


def _encode_vectors(distinct_vectors: DataFrame, bands: LshBands) -> DataFrame:
    """Add each vector's binary code, per-band bucket keys and clique id."""
    sample = bounded_sample(
        distinct_vectors.select("node", "embedding"), "node", CENTRE_SAMPLE
    ).toArrow()
    min_cosine = math.cos(math.acos(bands.cosine) / 2) + 1e-9
    centroids_by_dim = {
        normalized.shape[1]: _find_dense_centroids(normalized, min_cosine)
        for _, normalized in _batch_by_dimension(sample)
    }

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, normalized in (
            chunk for batch in batches for chunk in _batch_by_dimension(batch)
        ):
            dim = normalized.shape[1]
            num_bits = bands.code_bits(dim)
            for name, values in encode(normalized, num_bits, bands.seed).items():
                rows = rows.append_column(name, values)
            keys = bands.keys(QuantizedVectors.of(rows).signs, bands.number(num_bits))
            clique_ids = np.full(len(normalized), NO_CLIQUE)
            for i, centroid in enumerate(centroids_by_dim.get(dim, [])):
                clique_ids[normalized @ centroid >= min_cosine] = (
                    dim * CENTRE_SAMPLE + i
                )
            yield rows.append_column("keys", to_vectors(keys)).append_column(
                "clique", clique_ids
            )

    rows = distinct_vectors.select("node", "copies", "embedding")
    schema = f"{rows.schema.toDDL()}, {CODE_SCHEMA}, keys array<bigint>, clique bigint"
    return materialize(rows.mapInArrow(add_codes, schema))


def _batch_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows with the same dimension, along with their L2-normalized vectors."""
    dims = pc.list_value_length(rows["embedding"])
    for dim in pc.unique(dims):
        same_dim_rows = rows.filter(pc.equal(dims, dim))
        for start in range(0, len(same_dim_rows), CHUNK_ROWS):
            chunk = same_dim_rows.slice(start, CHUNK_ROWS)
            yield chunk, safe_normalize_rows(to_matrix(chunk["embedding"]))


def _find_dense_centroids(
    normalized: np.ndarray, min_cosine: float
) -> list[np.ndarray]:
    """Return the normalized centroids of the dense clusters in a sample, largest cluster last."""
    adjacency = normalized @ normalized.T >= 2 * min_cosine**2 - 1
    centroids = []
    while (
        members := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= MIN_CENTROID_SUPPORT:
        centroids.insert(
            0, normalize_rows(normalized[members].sum(axis=0, keepdims=True))[0]
        )
        adjacency[members], adjacency[:, members] = False, False
    return centroids


def _find_clique_edges(encoded: DataFrame) -> DataFrame:
    """Return edge counts and roots within cliques, as implied by the triangle inequality."""
    members = encoded.filter(col("clique") != NO_CLIQUE).select(
        "clique", "node", "copies"
    )
    clique_stats = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return lookup_join(members, clique_stats, "clique").selectExpr(
        "node", "size - copies AS links", "root"
    )


def _find_tile_edges(encoded: DataFrame, bands: LshBands, block_rows: int) -> DataFrame:
    """Return the per-tile edge count and root of each vector that has edges in that tile."""
    key_cols = [*TILE_KEY, "block", "band", "node"]
    tiles = _tiles(encoded, block_rows).select(*key_cols, "clique", *CODE_COLUMNS)

    def select_candidate_rows(tile: pa.Table) -> pa.Table:
        return tile.select(key_cols).take(
            np.union1d(*_find_candidate_pairs(tile, bands))
        )

    grouped_tiles = repartition_by_key(tiles, *TILE_KEY).groupBy(*TILE_KEY)
    candidates = grouped_tiles.applyInArrow(
        select_candidate_rows, tiles.select(key_cols).schema
    )
    grouped_candidates = candidates.join(encoded.drop("keys"), "node").groupBy(
        *TILE_KEY
    )
    schema = "node bigint, links bigint, root bigint"
    return grouped_candidates.applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, bands), schema
    )


def _tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Explode each vector into one row per tile, where a tile is a pair of blocks in one bucket.

    In an oversized bucket, members of the largest clique are assigned to the last blocks, which do
    not need to be compared with each other.
    """
    buckets = encoded.select(
        "node", "clique", *CODE_COLUMNS, array_size("embedding").alias("width"), "keys"
    ).select("*", posexplode("keys").alias("band", "key"))
    buckets = buckets.withColumn("cell", xxhash64("width", "band", "key")).drop("keys")
    clique_sizes = buckets.groupBy("cell", "clique").count()
    size_and_clique = when(col("clique") != NO_CLIQUE, struct("count", "clique"))
    oversized_buckets = (
        clique_sizes.groupBy("cell")
        .agg(F.sum("count").alias("size"), F.max(size_and_clique).alias("core"))
        .filter(col("size") > block_rows)
        .selectExpr(
            "cell",
            "core.clique AS core",
            f"ceil((size - coalesce(core.count, 0)) / {block_rows}) AS loose_blocks",
            f"ceil(coalesce(core.count, 0) / {block_rows}) AS core_blocks",
        )
    )
    joined = lookup_join(
        buckets, materialize(oversized_buckets), "cell", "left", spread_by=["node"]
    )
    in_core = col("clique").eqNullSafe(col("core"))
    non_core_blocks = coalesce("loose_blocks", lit(1))
    core_blocks = coalesce("core_blocks", lit(0))
    hash_to_block = partial(pmod, xxhash64("node"))
    num_paired_blocks = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    return (
        joined.filter(non_core_blocks > 0)
        .withColumn(
            "block",
            when(in_core, non_core_blocks + hash_to_block(core_blocks)).otherwise(
                hash_to_block(non_core_blocks)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumn("first_block", least("block", "other"))
        .withColumn("second_block", greatest("block", "other"))
    )


def _find_candidate_pairs(
    tile: pa.Table, bands: LshBands
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that pass the code prefilter and did not collide in earlier bands."""
    block_ids, node_ids, clique_ids = (
        tile[name].to_numpy() for name in ("block", "node", "clique")
    )
    block_indices = [
        np.flatnonzero(block_ids == tile[name][0].as_py()) for name in TILE_KEY[1:]
    ]
    if not all(map(len, block_indices)):
        return np.zeros(0, int), np.zeros(0, int)
    codes = QuantizedVectors.of(tile)
    is_candidate = codes.take(block_indices[0]).may_reach(
        codes.take(block_indices[1]), bands.cosine
    )
    left, right = (
        indices[offsets]
        for indices, offsets in zip(block_indices, np.nonzero(is_candidate))
    )
    is_canonical = (block_ids[left] != block_ids[right]) | (
        node_ids[left] < node_ids[right]
    )
    no_shared_clique = (clique_ids[left] == NO_CLIQUE) | (
        clique_ids[left] != clique_ids[right]
    )
    left = left[is_canonical & no_shared_clique]
    right = right[is_canonical & no_shared_clique]
    for keys in bands.keys(codes.signs, tile["band"][0].as_py()).T if len(left) else []:
        keys_differ = keys[left] != keys[right]
        left = left[keys_differ]
        right = right[keys_differ]
    return left, right


def _verify_candidate_pairs(tile: pa.Table, bands: LshBands) -> pa.Table:
    left, right = _find_candidate_pairs(tile, bands)
    normalized = safe_normalize_rows(to_matrix(tile["embedding"]))
    is_match = np.zeros(len(left), bool)
    for start in range(0, len(left), CHUNK_ROWS):
        chunk = slice(start, start + CHUNK_ROWS)
        is_match[chunk] = (
            np.vecdot(normalized[left[chunk]], normalized[right[chunk]]) >= bands.cosine
        )
    left, right = left[is_match], right[is_match]
    node_ids = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    edge_counts = np.zeros(len(tile), np.int64)
    np.add.at(edge_counts, np.r_[left, right], copy_counts[np.r_[right, left]])
    roots = node_ids[merge_roots(np.arange(len(tile)), left, right)]
    return pa.table({"node": node_ids, "links": edge_counts, "root": roots}).filter(
        edge_counts > 0
    )
