"""K-means on L2-normalized vectors, with results independent of the input partitioning.

Every iteration uses all vectors. Centroids are stored as a DataFrame of ``cell_id`` and ``centre``,
so their number is unbounded. Inputs need an ``item_id`` and a valid ``embedding``, and should be
materialized because they are scanned repeatedly.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    log,
    sort_array,
    struct,
)

from grantlake.functions.vectors import SIMILARITY_PLACES
from grantlake.operators.columns import union_all
from grantlake.operators.joins import lookup_join
from grantlake.operators.matrices import to_matrix, to_vectors, normalize_rows
from grantlake.operators.neighbours import (
    BLOCK_QUERIES,
    MatchConfig,
    collect_if_broadcastable,
    find_nearest_in_tiles,
)
from grantlake.operators.partitioning import row_index_in_partition, deterministic_rand
from grantlake.sources.scratch import materialize

# Number of sampling rounds for the initial centroids (k-means||; Bahmani et al., 2012).
SEEDING_ROUNDS = 3

# Values are quantized to multiples of this before comparison. This makes their products and sums
# exact, so identical vectors are assigned to the same cell regardless of batching.
QUANTIZATION_STEP = 2.0**-20

SUMS_SCHEMA = "cell_id int, centre array<double>, size bigint, moved bigint"


@dataclass(frozen=True)
class Cells:
    """Fitted cells. Vectors are assigned to the nearest of ``anchors``; ``centres`` are cell means."""

    anchors: DataFrame
    centres: DataFrame


def fit_cells(
    vectors: DataFrame, num_vectors: int, cells: int, tolerance: float = 0.03
) -> Cells:
    """Cluster ``num_vectors`` vectors (at least one) into at most ``cells`` cells.

    Lloyd's algorithm runs until the fraction of reassigned vectors is at most ``tolerance``. Each
    iteration reduces the within-cluster sum of squares, which guarantees termination.
    """
    vectors = vectors.select("item_id", "embedding")
    anchors = _sample_initial_centroids(vectors, cells)
    centres, _ = _run_lloyd_iteration(vectors, anchors, None)
    while True:
        next_centres, num_reassigned = _run_lloyd_iteration(vectors, centres, anchors)
        if num_reassigned <= tolerance * num_vectors:
            return Cells(anchors, centres)
        anchors, centres = centres, next_centres


def with_nearest_cells(vectors: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """Add the ``k`` nearest ``cells`` in order, and the squared distance to the first as ``gap``.

    Centroids are broadcast if they fit and joined in tiles otherwise, with identical results.
    """
    local_centres = collect_if_broadcastable(centres.select("cell_id", "centre"))
    if local_centres is None:
        queries = vectors.selectExpr("item_id AS query_id", "embedding", f"{k} AS k")
        items = centres.selectExpr("cell_id AS item_id", "centre AS embedding")
        matches = find_nearest_in_tiles(
            items, queries, MatchConfig(k, compare=_make_centroid_scorer)
        )
        ranked_cells = sort_array(collect_list(struct("rank", "item_id")))["item_id"]
        assignments = matches.groupBy("query_id").agg(
            ranked_cells, -F.max("similarity")
        )
        return vectors.join(assignments.toDF("item_id", "cells", "gap"), "item_id")
    centres_bc = vectors.sparkSession.sparkContext.broadcast(
        local_centres.sort_by("cell_id")
    )

    @arrow_udf("cells array<int>, gap double")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        find_top_centroids = _make_top_centroids_finder(centres_bc.value["centre"], k)
        cells = []
        sq_distances = []
        for start in range(0, len(embeddings), BLOCK_QUERIES):
            indices, block_sq_distances = find_top_centroids(
                embeddings.slice(start, BLOCK_QUERIES)
            )
            cells.append(centres_bc.value["cell_id"].to_numpy()[indices])
            sq_distances.append(block_sq_distances)
        columns = [to_vectors(np.concatenate(cells)), np.concatenate(sq_distances)]
        return pa.StructArray.from_arrays(columns, ["cells", "gap"])

    return vectors.withColumn("_route", assign_cells("embedding")).select(
        *vectors.columns, "_route.*"
    )


def with_cell(
    vectors: DataFrame, anchors: DataFrame, output_col: str = "cell_id"
) -> DataFrame:
    """Add the cell id of each vector's nearest anchor."""
    assigned = with_nearest_cells(vectors, anchors, 1)
    return assigned.select(*vectors.columns, col("cells")[0].alias(output_col))


def with_centroid_distance(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the ``distance`` from each normalized vector to the centroid of its ``cell_id``."""

    @arrow_udf("double")
    def distance(embeddings: pa.Array, assigned_centres: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.norm(
                normalize_rows(to_matrix(embeddings)) - to_matrix(assigned_centres),
                axis=1,
            )
        )

    joined = lookup_join(members, centres.select("cell_id", "centre"), "cell_id")
    return joined.select(
        *members.columns, distance("embedding", "centre").alias("distance")
    )


def _sample_initial_centroids(vectors: DataFrame, cells: int) -> DataFrame:
    """Sample seed centroids, weighting later rounds by squared distance to the nearest seed."""

    @arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        return to_vectors(normalize_rows(to_matrix(embeddings)))

    seeds_per_round = -(-cells // SEEDING_ROUNDS)
    seeds = []
    candidates = vectors.withColumn("gap", lit(1))
    for offset in range(0, cells, seeds_per_round):
        candidates = (
            with_nearest_cells(vectors, union_all(seeds), 1) if seeds else candidates
        )
        sampling_key = -log(deterministic_rand(f"seeds {offset}", "item_id")) / (
            col("gap") + 1e-12
        )
        sampled = candidates.orderBy(sampling_key, "item_id").limit(
            min(seeds_per_round, cells - offset)
        )
        cell_id = (row_index_in_partition() + offset).cast("int").alias("cell_id")
        seeds.append(
            materialize(sampled.select(cell_id, normalize("embedding").alias("centre")))
        )
    return union_all(seeds)


def _run_lloyd_iteration(
    vectors: DataFrame, centres: DataFrame, previous_centres: DataFrame | None
) -> tuple[DataFrame, int]:
    """Return updated centroids and the number of vectors reassigned since ``previous_centres``."""
    grouped_sums = _cell_sums(vectors, centres, previous_centres).groupBy("cell_id")
    observation = Observation()
    means = grouped_sums.applyInArrow(_merge_partial_sums, SUMS_SCHEMA).observe(
        observation, F.sum("moved").alias("moved")
    )
    return materialize(means.select("cell_id", "centre")), observation.get["moved"]


def _cell_sums(
    vectors: DataFrame, centres: DataFrame, previous_centres: DataFrame | None
) -> DataFrame:
    """Compute partial sums of the normalized vectors in each cell.

    Each Python operator in a task runs in its own process with its own copy of the batch. When the
    centroids can be broadcast, a single operator therefore assigns and sums vectors block by block.
    """
    centres_by_column = (
        {"cell_id": centres}
        if previous_centres is None
        else {"cell_id": centres, "before": previous_centres}
    )
    local_centres = [
        collect_if_broadcastable(df.select("cell_id", "centre"))
        for df in centres_by_column.values()
    ]
    if any(table is None for table in local_centres):
        for output_col, anchors in centres_by_column.items():
            vectors = with_cell(vectors, anchors, output_col)
        assigned = (
            vectors.withColumn("before", col("cell_id"))
            if previous_centres is None
            else vectors
        )
        return assigned.mapInArrow(_partial_sums, SUMS_SCHEMA)
    centres_bc = vectors.sparkSession.sparkContext.broadcast(
        [table.sort_by("cell_id") for table in local_centres]
    )

    def assign_and_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ids = [table["cell_id"].to_numpy() for table in centres_bc.value]
        assigners = [
            _make_centroid_assigner(table["centre"]) for table in centres_bc.value
        ]
        totals = np.zeros_like(to_matrix(centres_bc.value[0]["centre"]))
        sizes, reassigned_counts = np.zeros((2, len(totals)), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_QUERIES):
                unit_vectors = normalize_rows(
                    to_matrix(batch["embedding"].slice(start, BLOCK_QUERIES))
                )
                quantized = _quantize(unit_vectors)
                indices = [assign(quantized) for assign in assigners]
                for index, unit_vector in zip(indices[0].tolist(), unit_vectors):
                    totals[index] += unit_vector
                np.add.at(sizes, indices[0], 1)
                np.add.at(
                    reassigned_counts,
                    indices[0],
                    cell_ids[0][indices[0]] != cell_ids[-1][indices[-1]],
                )
        sums = {
            "cell_id": cell_ids[0],
            "centre": to_vectors(totals),
            "size": sizes,
            "moved": reassigned_counts,
        }
        yield pa.record_batch(sums).filter(pa.array(sizes > 0))

    return vectors.select("embedding").mapInArrow(assign_and_sum, SUMS_SCHEMA)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch = batch.sort_by("cell_id")
        cell_ids = batch["cell_id"].to_numpy()
        unique_ids, starts, sizes = np.unique(
            cell_ids, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(normalize_rows(to_matrix(batch["embedding"])), starts)
        reassigned_counts = np.add.reduceat(
            cell_ids != batch["before"].to_numpy(), starts
        )
        yield pa.record_batch(
            {
                "cell_id": unique_ids,
                "centre": to_vectors(totals),
                "size": sizes,
                "moved": reassigned_counts,
            }
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, size, num_reassigned = 0, 0, 0
    for batch in batches:
        total += to_matrix(batch["centre"]).sum(axis=0, keepdims=True)
        size += batch["size"].sum().as_py()
        num_reassigned += batch["moved"].sum().as_py()
    centre = to_vectors(total / size)
    yield pa.record_batch(
        {
            "cell_id": batch["cell_id"][:1],
            "centre": centre,
            "size": [size],
            "moved": [num_reassigned],
        }
    )


def _make_centroid_scorer(centres: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Return a scorer giving each normalized vector's negative squared distance to each centroid."""
    centre_matrix = _quantize(to_matrix(centres))
    sq_norms = (centre_matrix**2).sum(axis=1)

    def score(embeddings: pa.Array) -> np.ndarray:
        unit_vectors = _quantize(normalize_rows(to_matrix(embeddings)))
        return (
            2 * (unit_vectors @ centre_matrix.T)
            - sq_norms
            - (unit_vectors**2).sum(axis=1, keepdims=True)
        )

    return score


def _make_top_centroids_finder(
    centres: pa.Array, k: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that finds each vector's ``k`` nearest centroids.

    The function returns their indices and the squared distance to the nearest one.
    """
    centre_matrix = _quantize(to_matrix(centres))
    assign = _make_centroid_assigner(centres)
    score = _make_centroid_scorer(centres)

    def find_nearest(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = _quantize(normalize_rows(to_matrix(embeddings)))
        indices = assign(unit_vectors)
        sq_distances = ((unit_vectors - centre_matrix[indices]) ** 2).sum(axis=1)
        return indices[:, None], sq_distances.round(SIMILARITY_PLACES)

    def find_top_k(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sq_distances = -score(embeddings).round(SIMILARITY_PLACES)
        return sq_distances.argsort(stable=True)[:, :k], sq_distances.min(axis=1)

    return find_nearest if k == 1 else find_top_k


def _make_centroid_assigner(centres: pa.Array) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps quantized unit vectors to the index of their nearest centroid.

    Ties go to the lowest index. Scores are computed in float32, falling back to float64 when the
    margin between the top two centroids is within the rounding error.
    """
    centre_matrix = _quantize(to_matrix(centres))
    sq_norms = (centre_matrix**2).sum(axis=1)
    centres_f32 = centre_matrix.T.astype(np.float32)
    half_sq_norms = (sq_norms / 2).astype(np.float32)
    error_bound = (
        (centre_matrix.shape[1] + 4) * np.finfo(np.float32).eps * max(1, sq_norms.max())
    )

    def assign_exact(unit_vectors: np.ndarray) -> np.ndarray:
        sq_distances = (
            sq_norms
            + (unit_vectors**2).sum(axis=1, keepdims=True)
            - 2 * (unit_vectors @ centre_matrix.T)
        )
        return sq_distances.round(SIMILARITY_PLACES).argmin(axis=1)

    def assign(unit_vectors: np.ndarray) -> np.ndarray:
        scores = unit_vectors.astype(np.float32) @ centres_f32
        scores -= half_sq_norms
        rows = np.arange(len(scores))
        indices = scores.argmax(axis=1)
        best_scores = scores[rows, indices]
        scores[rows, indices] = -np.inf
        if (
            is_ambiguous := best_scores - scores.max(axis=1)
            <= error_bound + 10.0**-SIMILARITY_PLACES
        ).any():
            indices[is_ambiguous] = assign_exact(unit_vectors[is_ambiguous])
        return indices

    return assign


def _quantize(matrix: np.ndarray) -> np.ndarray:
    return np.rint(matrix / QUANTIZATION_STEP) * QUANTIZATION_STEP
