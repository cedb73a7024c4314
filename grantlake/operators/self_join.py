"""Approximate k-nearest-neighbour self-join that avoids an all-pairs comparison.

Each vector is first compared with the vectors in its few nearest k-means cells. Recall is estimated
with an exact search on a sample. While it is below the target, the neighbours of each vector are
compared with each other (NN-descent; Dong et al., 2011), which shuffles a fixed number of rows per
vector in each iteration.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    desc,
    lit,
    pmod,
    xxhash64,
)

from grantlake.operators.joins import lookup_join
from grantlake.operators.kmeans import fit_cells, with_nearest_cells
from grantlake.operators.neighbours import (
    VECTORS_PER_TASK,
    MatchConfig,
    find_best_matches,
    nearest,
    find_nearest_in_cells,
    rank_matches,
)
from grantlake.operators.partitioning import repartition_by_key, deterministic_rand
from grantlake.operators.ranking import top_k_per_group
from grantlake.sources.scratch import materialize, materialize_and_count

NUM_PROBES = 3
CELL_TOLERANCE = 0.15

# Sample size for the exact search, and the recall required on that sample.
CALIBRATION_SAMPLE = 256
TARGET_RECALL = 0.94

# Minimum neighbour list length during refinement. The length doubles after an iteration that cuts
# the miss rate by a fraction smaller than MIN_IMPROVEMENT, so the target recall is always reached.
NEIGHBOUR_LIST_LENGTH = 16
MIN_IMPROVEMENT = 0.15
LISTS_PER_BLOCK = 4


def find_all_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Find each item's ``k`` nearest other items by cosine, with recall of about `TARGET_RECALL`.

    Expects ``item_id`` and a valid ``embedding``. Returns ``item_id``, ``rank``, ``neighbour_id``
    and the exact ``similarity``.
    """
    # Duplicate vectors have the same neighbours, and only the first k + 1 can be a neighbour.
    fingerprint = concat_ws(":", xxhash64("embedding"), F.hash("embedding")).alias(
        "vector"
    )
    hashed = materialize(vectors.select("item_id", "embedding", fingerprint))
    items, num_items = materialize_and_count(
        top_k_per_group(hashed, ["vector"], ["item_id"], k + 1, "copy")
    )
    if num_items == 0:
        placeholder_cols = lit(1).alias("rank"), col("item_id").alias("neighbour_id")
        return hashed.select("item_id", *placeholder_cols, lit(0.0).alias("similarity"))

    matches = _build_neighbour_lists(
        items.select("item_id", "embedding"), num_items, k + 1
    )
    representatives = items.filter(col("copy") == 1).selectExpr(
        "item_id AS query_id", "vector"
    )
    neighbours = matches.join(representatives, "query_id")
    neighbours = neighbours.selectExpr(
        "vector", "item_id AS neighbour_id", "similarity"
    )
    candidates = lookup_join(
        hashed.select("item_id", "vector"), materialize(neighbours), "vector"
    )
    non_self_matches = candidates.filter(col("item_id") != col("neighbour_id"))
    top_k = top_k_per_group(
        non_self_matches, ["item_id"], [desc("similarity"), "neighbour_id"], k
    )
    return top_k.select("item_id", "rank", "neighbour_id", "similarity")


def deterministic_sample(
    df: DataFrame, num_rows: int, size: int = CALIBRATION_SAMPLE
) -> DataFrame:
    """Sample up to ``size`` of the ``num_rows`` rows by ``item_id``, reproducibly across runs."""
    sample_key = deterministic_rand("calibration", "item_id")
    oversampled = df.filter(sample_key * num_rows <= 2 * size + 32)
    return materialize(oversampled.orderBy(sample_key, "item_id").limit(size))


def refine_neighbour_lists(
    neighbours: DataFrame, items: DataFrame, num_items: int, length: int
) -> DataFrame:
    """Run one NN-descent iteration over each item's neighbours and nearest reverse neighbours."""
    reverse_neighbours = top_k_per_group(
        neighbours.drop("rank"), ["item_id"], [desc("similarity"), "query_id"], length
    )
    edges = neighbours.select("query_id", "item_id").union(
        reverse_neighbours.select("item_id", "query_id")
    )
    block = pmod(
        xxhash64("query_id"), lit(math.ceil(num_items / LISTS_PER_BLOCK))
    ).alias("block")
    thresholds = neighbours.filter(col("rank") == length).selectExpr(
        "query_id AS item_id", "similarity"
    )
    assignments = edges.select(block, "item_id").distinct()
    block_items = lookup_join(
        assignments, items.join(thresholds, "item_id", "left"), "item_id"
    )
    block_items = block_items.withColumns(
        {"query_id": col("item_id"), "k": lit(length)}
    )
    config = MatchConfig(length, may_repeat=True)

    def match_within_block(table: pa.Table) -> pa.Table:
        min_similarities = table["similarity"].fill_null(-np.inf).to_numpy().copy()
        return find_best_matches(table, table, config, min_similarities)

    existing = neighbours.select(
        "query_id", lit(length).alias("k"), "item_id", "similarity"
    )
    estimated_rows = 2 * num_items * length
    blocks = repartition_by_key(
        block_items, "block", tasks=estimated_rows / VECTORS_PER_TASK
    ).groupBy("block")
    return rank_matches(
        existing.union(blocks.applyInArrow(match_within_block, existing.schema)),
        config,
        4 * estimated_rows,
    )


def _build_neighbour_lists(items: DataFrame, num_items: int, k: int) -> DataFrame:
    """Return ``k`` approximate neighbours per item, including itself, or all items if fewer."""
    sample = deterministic_sample(items, num_items, max(CALIBRATION_SAMPLE, k))
    exact_matches = nearest(items, _as_queries(sample, k), MatchConfig(k))
    ground_truth = materialize(
        exact_matches.groupBy("query_id").agg(F.min("similarity").alias("floor"))
    )

    def estimate_miss_rate(neighbours: DataFrame) -> float:
        sample_matches = neighbours.filter(col("rank").between(2, k)).join(
            ground_truth, "query_id"
        )
        return sample_matches.selectExpr("avg(int(similarity < floor))").first()[0] or 0

    length = max(k, NEIGHBOUR_LIST_LENGTH)
    neighbours = materialize(_init_neighbour_lists(items, num_items, sample, length))
    prev_miss_rate = math.inf
    while (miss_rate := estimate_miss_rate(neighbours)) > 1 - TARGET_RECALL:
        length *= 2 if miss_rate > (1 - MIN_IMPROVEMENT) * prev_miss_rate else 1
        neighbours, prev_miss_rate = (
            materialize(refine_neighbour_lists(neighbours, items, num_items, length)),
            miss_rate,
        )
    return neighbours.filter(col("rank") <= k)


def _init_neighbour_lists(
    items: DataFrame, num_items: int, sample: DataFrame, length: int
) -> DataFrame:
    """Build the initial neighbour lists by probing each item's nearest k-means cells.

    Every query also probes the sample as an extra cell, so even outliers get a full list.
    """
    cells = fit_cells(
        items, num_items, math.ceil(math.sqrt(num_items) / 4), CELL_TOLERANCE
    )
    items_with_cells = materialize(
        with_nearest_cells(items, cells.centres, NUM_PROBES).drop("gap")
    )
    assignments = items_with_cells.select(
        "item_id", "embedding", col("cells")[0].alias("cell_id")
    )
    return find_nearest_in_cells(
        assignments.union(sample.withColumn("cell_id", lit(-1))),
        _as_queries(items_with_cells, length).withColumn(
            "cells", array_append("cells", -1)
        ),
        MatchConfig(length, may_repeat=True),
    )


def _as_queries(items: DataFrame, k: int) -> DataFrame:
    return items.withColumnRenamed("item_id", "query_id").withColumn("k", lit(k))
