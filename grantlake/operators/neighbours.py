"""Nearest-neighbour joins. Each task multiplies blocks of vectors and emits only its top matches.

Items have an ``item_id`` and an ``embedding``. Queries have a ``query_id``, an ``embedding`` and
``k``, the number of matches to return. Results have ``query_id``, ``rank``, ``item_id`` and
``similarity``, ranked by similarity and then by id. All vectors must be valid.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from grantlake.functions.vectors import SIMILARITY_PLACES
from grantlake.operators.joins import lookup_join
from grantlake.operators.matrices import to_matrix, normalize_rows
from grantlake.operators.partitioning import ROWS_PER_TASK, repartition_by_key
from grantlake.operators.ranking import top_k_per_group
from grantlake.session import get_size_in_bytes
from grantlake.sources.scratch import materialize

METRICS = ("cosine", "l2", "dotproduct")

# Number of items and queries per cogrouped tile, and per matrix multiplication.
TILE_ROWS = 8192
BLOCK_QUERIES = 256
BLOCK_ITEMS = 2048

# Assumed size of one vector when checking the session's broadcast threshold.
VECTOR_BYTES = 4096

# Target number of vectors that each task sorts into groups.
VECTORS_PER_TASK = 65_536


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for matching queries to items.

    ``max_k`` bounds every query's ``k``. ``admits`` takes a query table and an item table and
    returns a boolean mask of eligible pairs, so filters apply before ranking. ``compare`` overrides
    the metric: given item embeddings, it returns a function that maps query embeddings to a
    similarity matrix. Set ``may_repeat`` if a pair can occur more than once and needs deduplicating.
    """

    max_k: int
    metric: str = "cosine"
    admits: Callable[[pa.Table, pa.Table], np.ndarray] | None = None
    compare: Callable[[pa.Array], Callable[[pa.Array], np.ndarray]] | None = None
    may_repeat: bool = False

    def __post_init__(self):
        if self.metric not in METRICS:
            raise ValueError(
                f"metric must be one of {', '.join(METRICS)}, not {self.metric!r}"
            )


def nearest(items: DataFrame, queries: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the exact nearest neighbours of each query.

    If the queries can be broadcast, the items are scanned once without a shuffle. Otherwise both
    sides are partitioned into tiles.
    """
    if (local_queries := collect_if_broadcastable(queries)) is None:
        return find_nearest_in_tiles(items, queries, config)
    queries_bc = items.sparkSession.sparkContext.broadcast(local_queries)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = np.full(len(queries_bc.value), -np.inf)
        for batch in batches:
            yield from find_best_matches(
                queries_bc.value, pa.table(batch), config, thresholds
            ).to_batches()

    return rank_matches(
        items.mapInArrow(match_partition, _match_schema(items, queries)), config
    )


def collect_if_broadcastable(rows: DataFrame) -> pa.Table | None:
    """Collect ``rows``, or return None if they exceed ``spark.sql.autoBroadcastJoinThreshold``."""
    max_rows = (
        get_size_in_bytes(rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
        // VECTOR_BYTES
    )
    collected = rows.limit(max_rows + 1).toArrow()
    return collected if len(collected) <= max_rows else None


def find_nearest_in_tiles(
    items: DataFrame, queries: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the exact nearest neighbours of each query without broadcasting either side."""
    single_cell_inputs = items.withColumn("cell_id", lit(0)), queries.withColumn(
        "cells", lit([0])
    )
    return find_nearest_in_cells(*single_cell_inputs, config)


def find_nearest_in_cells(
    items: DataFrame,
    queries: DataFrame,
    config: MatchConfig,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's nearest neighbours among items whose ``cell_id`` is in its ``cells``.

    Cells with many items or queries are split into tiles, so no task holds more than about
    ``tile_rows`` of either. Items in cells that no query probes are not shuffled. The task count
    scales with the number of vectors and matches, which keeps the load per task bounded.
    """
    probes = queries.withColumn("cell_id", explode("cells")).drop("cells")

    def count_tiles(rows: DataFrame, side: str) -> DataFrame:
        num_tiles = ceil(F.count("*") / tile_rows).alias(f"{side}_tiles")
        return rows.groupBy("cell_id").agg(
            F.count("*").alias(f"{side}_rows"), num_tiles
        )

    cell_sizes = materialize(
        count_tiles(items, "item").join(count_tiles(probes, "query"), "cell_id")
    )
    tile_counts = cell_sizes.drop("item_rows", "query_rows")
    shuffle_counts = cell_sizes.selectExpr(
        "sum(item_rows * query_tiles)", "sum(query_rows * item_tiles)"
    ).first()
    num_shuffled_items, num_shuffled_queries = (count or 0 for count in shuffle_counts)
    tasks = (num_shuffled_items + num_shuffled_queries) / VECTORS_PER_TASK
    tile_keys = ["cell_id", "item_tile", "query_tile"]

    def group_by_tile(rows: DataFrame, side: str, other_side: str):
        tiled = (
            lookup_join(rows, tile_counts, "cell_id")
            .withColumn(f"{side}_tile", pmod(xxhash64(f"{side}_id"), f"{side}_tiles"))
            .withColumn(
                f"{other_side}_tile", _explode_range(col(f"{other_side}_tiles"))
            )
            .drop("item_tiles", "query_tiles")
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        return repartition_by_key(
            tiled.toDF(*tiled.columns), *tile_keys, tasks=tasks
        ).groupBy(*tile_keys)

    def match_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        return find_best_matches(
            tile_queries, tile_items, config, np.full(len(tile_queries), -np.inf)
        )

    tiles = group_by_tile(probes, "query", "item").cogroup(
        group_by_tile(items, "item", "query")
    )
    matches = tiles.applyInArrow(match_tile, _match_schema(items, queries))
    return rank_matches(matches, config, num_shuffled_queries * config.max_k)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _match_schema(items: DataFrame, queries: DataFrame) -> str:
    query_type = dict(queries.dtypes)["query_id"]
    item_type = dict(items.dtypes)["item_id"]
    return f"query_id {query_type}, k int, item_id {item_type}, similarity double"


def rank_matches(
    matches: DataFrame, config: MatchConfig, estimated_rows: int = 0
) -> DataFrame:
    """Rank the output of `find_best_matches` and keep the top ``k`` for each query.

    ``estimated_rows`` is the approximate number of input matches, used to size the shuffle.
    """
    if config.may_repeat or estimated_rows > ROWS_PER_TASK:
        matches = repartition_by_key(
            matches, "query_id", tasks=estimated_rows / ROWS_PER_TASK
        )
    if config.may_repeat:
        best = F.max("similarity").alias("similarity")
        matches = matches.groupBy("query_id", "k", "item_id").agg(best)
    best = top_k_per_group(
        matches, ["query_id"], [desc("similarity"), "item_id"], config.max_k
    )
    return best.filter(col("rank") <= col("k")).select(
        "query_id", "rank", "item_id", "similarity"
    )


def find_best_matches(
    queries: pa.Table, items: pa.Table, config: MatchConfig, thresholds: np.ndarray
) -> pa.Table:
    """Return each query's top ``k`` items, pruning those below its entry in ``thresholds``.

    ``thresholds`` is raised in place to the lowest similarity that can still be in a query's top k.
    """
    items, id_order = items.combine_chunks(), pc.sort_indices(items["item_id"])
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for item_start in range(0, len(items), BLOCK_ITEMS):
        item_block = items.take(id_order.slice(item_start, BLOCK_ITEMS))
        score = (config.compare or partial(_make_similarity_scorer, config.metric))(
            item_block["embedding"]
        )
        for query_start in range(0, len(queries), BLOCK_QUERIES):
            query_block = queries.slice(query_start, BLOCK_QUERIES)
            scores = score(query_block["embedding"])
            if config.admits:
                scores[~config.admits(query_block, item_block)] = -np.inf
            k_per_row = query_block["k"].to_numpy()
            block_thresholds = thresholds[query_start : query_start + BLOCK_QUERIES]
            rows, columns, values = _top_k_dense(scores, k_per_row, block_thresholds)
            candidates.append((query_start + rows, item_start + columns, values))
    rows, columns, values = _top_k_sparse(
        *map(np.concatenate, zip(*candidates)), queries["k"].to_numpy()
    )
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "k": queries["k"].take(rows),
            "item_id": items["item_id"].take(id_order.take(columns)),
            "similarity": values,
        }
    )


def _make_similarity_scorer(
    metric: str, embeddings: pa.Array
) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that computes each query's similarity (1 - distance) to every item."""
    items = to_matrix(embeddings)
    if metric == "dotproduct":
        return lambda queries: to_matrix(queries) @ items.T
    if metric == "cosine":
        unit_vectors = normalize_rows(items)
        return lambda queries: normalize_rows(to_matrix(queries)) @ unit_vectors.T
    sq_norms = (items**2).sum(axis=1)

    def score_euclidean(vectors: pa.Array) -> np.ndarray:
        queries = to_matrix(vectors)
        sq_distances = (
            (queries**2).sum(axis=1, keepdims=True) + sq_norms - 2 * (queries @ items.T)
        )
        # Recompute distances between nearly equal vectors directly to avoid catastrophic cancellation.
        is_close = sq_distances < 1e-4 * sq_norms
        for row in np.flatnonzero(is_close.any(axis=1)):
            sq_distances[row, is_close[row]] = (
                (items[is_close[row]] - queries[row]) ** 2
            ).sum(axis=1)
        return 1 - np.sqrt(sq_distances)

    return score_euclidean


def _top_k_dense(
    scores: np.ndarray, k_per_row: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rows, columns and rounded scores of each row's top k; ties go to the lowest column."""
    max_k = k_per_row.max()
    if max_k <= scores.shape[1]:
        np.maximum(thresholds, np.partition(scores, -max_k)[:, -max_k], out=thresholds)
    # Scores just below the threshold may still tie with it after rounding.
    # A finite bound excludes filtered-out pairs, even if a query has no threshold yet.
    lower_bounds = np.maximum(
        thresholds - 2 * 10.0**-SIMILARITY_PLACES, np.finfo(np.float64).min
    )
    rows, columns = np.nonzero(scores >= lower_bounds[:, None])
    values = scores[rows, columns].round(SIMILARITY_PLACES) + 0.0
    return _top_k_sparse(rows, columns, values, k_per_row)


def _top_k_sparse(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top k entries of each row, breaking ties by input order."""
    order = np.lexsort((-values, rows))
    sorted_rows = rows[order]
    ranks = np.arange(len(rows)) - np.searchsorted(sorted_rows, sorted_rows)
    top_indices = order[(ranks < k_per_row[sorted_rows]) & np.isfinite(values[order])]
    return rows[top_indices], columns[top_indices], values[top_indices]
