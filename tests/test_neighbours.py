"""Tests comparing nearest-neighbour joins with a brute-force similarity matrix."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from grantlake.operators import kmeans, neighbours
from grantlake.operators.kmeans import fit_cells, with_nearest_cells
from grantlake.operators.matrices import to_vectors, normalize_rows
from grantlake.operators.neighbours import (
    METRICS,
    MatchConfig,
    find_best_matches,
    nearest,
    find_nearest_in_cells,
)
from grantlake.operators.self_join import find_all_neighbours
from grantlake.sources.scratch import materialize
from tests.support import physical_plan, rows

# Small integers produce many duplicate vectors and tied similarities.
POINTS = np.random.default_rng(0).integers(1, 4, (200, 4)).astype(float)
TARGETS = np.random.default_rng(1).integers(-3, 4, (300, 4)) + 0.5


@pytest.fixture(scope="module")
def items(frame):
    items_df = frame(
        "item_id bigint, embedding array<float>", *enumerate(POINTS.tolist())
    )
    return items_df.repartition(3)


@pytest.fixture(scope="module")
def queries(frame):
    data = [(i, target, 1 + i % 7) for i, target in enumerate(TARGETS.tolist())]
    return frame("query_id bigint, embedding array<float>, k int", *data)


def brute_force(metric, pair_filter=lambda query, item: True):
    scores = {
        "cosine": normalize_rows(TARGETS) @ normalize_rows(POINTS).T,
        "dotproduct": TARGETS @ POINTS.T,
        "l2": 1 - np.linalg.norm(TARGETS[:, None] - POINTS, axis=2),
    }[metric].round(6)
    expected = []
    for query, row in enumerate(scores):
        ranked = [
            item for item in np.argsort(-row, kind="stable") if pair_filter(query, item)
        ]
        expected += [
            (query, rank, item, row[item])
            for rank, item in enumerate(ranked[: 1 + query % 7], 1)
        ]
    return expected


@pytest.mark.parametrize("metric", METRICS)
def test_exact_search_over_many_batches(setting, items, queries, metric):
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        assert rows(nearest(items, queries, MatchConfig(7, metric))) == brute_force(
            metric
        )


def test_l2_self_distance_is_zero_for_large_norm_vectors(frame):
    embeddings = 1000 * np.random.default_rng(0).standard_normal((50, 384))
    items_df = frame(
        "item_id int, embedding array<float>", *enumerate(embeddings.tolist())
    )
    queries_df = items_df.toDF("query_id", "embedding").withColumn("k", lit(1))
    assert rows(nearest(items_df, queries_df, MatchConfig(1, "l2"))) == [
        (i, 1, i, 1) for i in range(50)
    ]


def test_queries_too_large_to_broadcast_use_tiled_join(items, queries, no_broadcast):
    matches_df = nearest(items, queries, MatchConfig(7))
    assert "CoGroups" in physical_plan(matches_df)
    assert rows(matches_df) == brute_force("cosine")


def test_cell_search_covers_all_tiles(items, queries):
    items_df = items.withColumn("cell_id", (col("item_id") % 3).cast("int"))
    queries_df = queries.withColumn(
        "cells", array((col("query_id") % 2).cast("int"), lit(9))
    )
    matches_df = find_nearest_in_cells(
        items_df, queries_df, MatchConfig(7), tile_rows=20
    )
    assert rows(matches_df) == brute_force(
        "cosine", lambda query, item: item % 3 == query % 2
    )


@pytest.mark.parametrize("may_repeat", [False, True])
def test_ranking_partitions_scale_with_match_count(
    items, queries, monkeypatch, may_repeat
):
    monkeypatch.setattr(neighbours, "ROWS_PER_TASK", 100)
    single_cell_dfs = items.withColumn("cell_id", lit(0)), queries.withColumn(
        "cells", lit([0])
    )
    matches_df = find_nearest_in_cells(
        *single_cell_dfs, MatchConfig(7, may_repeat=may_repeat)
    )
    assert matches_df.rdd.getNumPartitions() == 7 * len(TARGETS) / 100
    assert rows(matches_df) == brute_force("cosine")


def match_with_peak_memory(targets, points, config):
    query_columns = {
        "query_id": np.arange(len(targets)),
        "k": np.full(len(targets), config.max_k),
    }
    query_table = pa.table({**query_columns, "embedding": to_vectors(targets)})
    item_table = pa.table(
        {"item_id": np.arange(len(points))[::-1], "embedding": to_vectors(points)}
    )
    tracemalloc.start()
    try:
        matches = find_best_matches(
            query_table, item_table, config, np.full(len(query_table), -np.inf)
        )
        return matches["item_id"].to_pylist(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_full_tile_matching_bounds_memory_and_breaks_ties_by_id():
    distinct = np.random.default_rng(0).standard_normal((1024, 384), np.float32)
    item_ids, peak_mb = match_with_peak_memory(
        distinct[:256], np.tile(distinct, (8, 1)), MatchConfig(5)
    )
    assert item_ids == [1023 - i + 1024 * copy for i in range(256) for copy in range(5)]
    assert peak_mb < 30


def test_matching_memory_does_not_grow_with_batch_size():
    points = np.random.default_rng(0).standard_normal((20_000, 384), np.float32)
    _, small_peak_mb = match_with_peak_memory(
        points[:256], points[:5000], MatchConfig(5)
    )
    _, large_peak_mb = match_with_peak_memory(points[:256], points, MatchConfig(5))
    assert large_peak_mb < 1.1 * small_peak_mb


def test_selective_filter_keeps_peak_memory_low():
    def allow_first_three(query_table, item_table):
        return np.tile(item_table["item_id"].to_numpy() < 3, (len(query_table), 1))

    config = MatchConfig(5, admits=allow_first_three)
    item_ids, peak_mb = match_with_peak_memory(
        np.ones((256, 4)), np.ones((2048, 4)), config
    )
    assert item_ids == [0, 1, 2] * 256
    assert peak_mb < 12


def test_rejects_unknown_metric():
    with pytest.raises(ValueError, match="manhattan"):
        MatchConfig(1, "manhattan")


def test_centroids_converge_to_cluster_means_on_large_table(spark):
    cluster_id = col("id") % 2
    embedding = array(cluster_id, 1 - cluster_id, col("id") % 5 / 100).cast(
        "array<float>"
    )
    items_df = spark.range(20_000).select(
        col("id").alias("item_id"), embedding.alias("embedding")
    )
    centroids = np.array(rows(fit_cells(items_df, 20_000, 2).centres, "centre"))[:, 0]
    expected = [
        normalize_rows(np.array([[x, 1 - x, z / 100] for z in range(5)]))
        for x in (0, 1)
    ]
    assert np.allclose(
        centroids[np.argsort(centroids[:, 0])], np.mean(expected, axis=1)
    )


def test_cell_assignments_match_with_and_without_broadcast(frame, setting, items):
    centroids_df = frame(
        "cell_id int, centre array<double>", *enumerate((TARGETS / 4).tolist())
    )
    broadcast_rows = rows(with_nearest_cells(items, centroids_df, 3))
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = with_nearest_cells(items, centroids_df, 3)
        assert "CoGroups" in physical_plan(joined_df)
        assert rows(joined_df) == broadcast_rows


def test_kmeans_iteration_serializes_vectors_to_python_once(items, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(kmeans, "materialize", materialize_spy)
    fit_cells(items, len(POINTS), 2, tolerance=1)
    assert plans[-1].count("MapInArrow") == 1 and "ArrowEvalPython" not in plans[-1]


def test_fitted_centroids_match_with_and_without_broadcast(setting, items):
    def fit_centroids():
        return [
            mean
            for _, mean in rows(fit_cells(items, len(POINTS), 2, tolerance=1).centres)
        ]

    broadcast_centroids = fit_centroids()
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert np.allclose(fit_centroids(), broadcast_centroids, rtol=0, atol=1e-12)


def test_distinguishes_centroids_too_close_for_float32():
    rng = np.random.default_rng(0)
    centroids = normalize_rows(np.repeat(rng.standard_normal((50, 384)), 4, axis=0))
    centroids = to_vectors(centroids + 3e-7 * rng.standard_normal(centroids.shape))
    points = rng.standard_normal((2000, 384))
    exact = -kmeans._make_centroid_scorer(centroids)(to_vectors(points)).round(6)
    indices, distances = kmeans._make_top_centroids_finder(centroids, 1)(
        to_vectors(points)
    )
    assert (indices[:, 0] == exact.argmin(axis=1)).all() and (
        distances == exact.min(axis=1)
    ).all()


def shapeless():
    return np.random.default_rng(0).standard_normal((600, 32))


def a_third_copies():
    return np.vstack([shapeless()[:400], np.ones((200, 32))])


def clusters_with_outliers():
    points = np.repeat(np.eye(32)[:3], 200, axis=0) + 0.01 * shapeless()
    return np.vstack([points, -np.eye(32)[4:8]])


def check_self_join(frame, points):
    points, k = points.astype(np.float32).astype(float), min(5, len(points) - 1)
    scores = normalize_rows(points) @ normalize_rows(points).T - 3 * np.eye(len(points))
    items_df = frame("item_id int, embedding array<float>", *enumerate(points.tolist()))
    matches = rows(find_all_neighbours(items_df, 5))
    assert [row[:2] for row in matches] == list(
        product(range(len(points)), range(1, k + 1))
    )
    assert all(
        abs(score - scores[item, neighbour]) < 6e-7
        for item, _, neighbour, score in matches
    )
    top_k_hits = sum(
        score >= np.sort(scores[item])[-k] - 1e-6 for item, _, _, score in matches
    )
    assert top_k_hits >= 0.9 * len(matches)


@pytest.mark.parametrize("make", [shapeless, a_third_copies, clusters_with_outliers])
def test_self_join_maintains_recall_across_distributions(frame, make):
    check_self_join(frame, make())


@pytest.mark.parametrize("count", [1, 3])
def test_self_join_returns_all_neighbours_when_fewer_than_k(frame, count):
    check_self_join(frame, np.eye(count))
