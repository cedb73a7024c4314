"""Filtered vector search: exact k-NN, or approximate using an inverted file (IVF) index."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    percentile,
    posexplode,
)

from grantlake.functions.vectors import DIMS, is_valid_vector
from grantlake.operators.columns import existing_columns
from grantlake.operators.joins import lookup_join
from grantlake.operators.kmeans import (
    fit_cells,
    with_cell,
    with_centroid_distance,
    with_nearest_cells,
)
from grantlake.operators.neighbours import MatchConfig, nearest, find_nearest_in_cells
from grantlake.operators.partitioning import repartition_by_key
from grantlake.operators.self_join import deterministic_sample
from grantlake.search.requests import (
    FILTER_COLUMNS,
    MAX_K,
    filter_matrix,
    passes_filter,
)
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.scratch import materialize, materialize_and_count
from grantlake.sources.tables import Table

FACETS = ("country", "year")

# Probe depth is calibrated to reach TARGET_RECALL on the top CALIBRATED_HITS hits. A search for
# more hits keeps probing until it has scanned CANDIDATES_PER_HIT candidates per hit.
TARGET_RECALL = 0.97
CALIBRATED_HITS = 10
CANDIDATES_PER_HIT = 10


def vector_search(
    documents: DataFrame, requests: DataFrame, metric: str = "cosine", dims: int = DIMS
) -> DataFrame:
    """Return the exact ``k`` nearest documents for each valid request, skipping invalid vectors."""
    items = to_items(documents, "project_id", metric, dims)
    return to_hits(
        nearest(items, to_queries(requests, metric, dims), filtered_matching(metric))
    )


class IvfIndex:
    """A persisted IVF index (Jegou et al., 2011) that clusters vectors into cells by direction.

    Its three tables are written sequentially, not atomically. Pass an earlier result of `versions`
    as ``at`` to read that snapshot, regardless of any partial writes since.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        dims: int = DIMS,
        at: Mapping | None = None,
    ):
        self._tables = {
            name: Table(spark, f"{base_path}/cell_{name}", at=(at or {}).get(name))
            for name in ("centres", "members", "facets")
        }
        self.centres, self.members, self.facets = self._tables.values()
        self.dims = dims

    def versions(self) -> dict[str, int]:
        """Return the version number of each of the three tables."""
        return {name: table.version().number for name, table in self._tables.items()}

    def build(self, vectors: DataFrame, id_column: str) -> DataFrame:
        """Fit about sqrt(n) cells, write their centroids and members, and return the members.

        Members are the valid vectors, with ``item_id``, ``embedding``, any facet columns,
        ``cell_id`` and ``distance``.
        """
        valid_items = to_items(vectors, id_column, dims=self.dims)
        items, item_count = materialize_and_count(
            repartition_by_key(valid_items, "item_id")
        )
        if item_count:
            cells = fit_cells(items, item_count, math.ceil(math.sqrt(item_count)))
            assignment_centroids = cells.anchors
            centroids = cells.centres
        else:
            zero_centroid = (0, [0.0] * self.dims)
            schema = "cell_id int, centre array<double>"
            assignment_centroids = centroids = create_local_dataframe(
                items.sparkSession, [zero_centroid], schema
            )
        self.centres.replace(centroids)
        self.members.replace(
            with_cell(items, assignment_centroids).sortWithinPartitions("cell_id")
        )
        return with_centroid_distance(self.members.read(), centroids)

    def build_for_search(
        self, documents: DataFrame, sample_queries: DataFrame | None = None
    ) -> None:
        """Index the documents and calibrate the fraction of them that a search must scan.

        ``sample_queries`` holds a few representative requests, with ``item_id`` and ``embedding``
        columns. It defaults to a sample of the documents.
        """
        members = self.build(documents, "project_id").select(
            "item_id", "embedding", "cell_id"
        )
        member_count = members.count()
        sample_queries = (
            deterministic_sample(members, member_count)
            if sample_queries is None
            else sample_queries
        )
        queries = to_items(sample_queries, "item_id", dims=self.dims).selectExpr(
            "item_id AS query_id", "embedding", f"{CALIBRATED_HITS} AS k"
        )
        exact_hits = nearest(members, queries, MatchConfig(CALIBRATED_HITS)).join(
            members, "item_id"
        )
        cell_sizes = members.groupBy("cell_id").agg(count("*").alias("candidates"))
        probes = _with_cumulative_candidates(
            self._ranked_cells(queries).join(cell_sizes, "cell_id")
        )
        hit_depths = exact_hits.join(probes, ["query_id", "cell_id"])
        probe_depth = hit_depths.agg(percentile("seen", TARGET_RECALL)).first()[0]
        self._count_facets(
            share=1.0 if probe_depth is None else (probe_depth + 1) / member_count
        )

    def upsert(self, documents: DataFrame) -> None:
        """Upsert documents into the existing cells, removing those without a valid vector."""
        assigned_items = with_cell(
            to_items(documents, "project_id", dims=self.dims), self.centres.read()
        )
        invalid_documents = documents.filter(
            ~is_valid_vector(col("embedding"), dims=self.dims)
        )
        tombstones = invalid_documents.selectExpr("project_id AS item_id")
        self.members.upsert(
            assigned_items.unionByName(tombstones, allowMissingColumns=True),
            ["item_id"],
        )
        self._count_facets(self.facets.version().notes["share"])

    def search(self, requests: DataFrame) -> DataFrame:
        """Approximate a cosine `vector_search` by probing only each request's nearest cells.

        Cells are probed until a fixed budget of documents passing the filter is reached. Selective
        filters therefore probe more cells, so a request gets ``k`` hits if enough candidates exist.
        """
        queries = to_queries(requests, dims=self.dims)
        facets = self.facets.read()
        candidate_budget = self.facets.version().notes["share"] * (
            facets.agg(F.sum("count")).first()[0] or 0
        )
        candidate_counts = (
            lookup_join(
                self._ranked_cells(repartition_by_key(queries, "query_id")),
                facets,
                "cell_id",
            )
            .filter(passes_filter())
            .groupBy("query_id", "k", "position", "cell_id")
            .agg(F.sum("count").alias("candidates"))
        )
        probes = (
            _with_cumulative_candidates(candidate_counts)
            .filter(
                col("seen")
                < greatest(lit(candidate_budget), col("k") * CANDIDATES_PER_HIT)
            )
            .groupBy("query_id")
            .agg(collect_list("cell_id").alias("cells"))
        )
        routed_queries = materialize(queries.join(probes, "query_id"))
        return to_hits(
            find_nearest_in_cells(
                self.members.read(), routed_queries, filtered_matching()
            )
        )

    def _ranked_cells(self, queries: DataFrame) -> DataFrame:
        cell_count = sum(self.centres.version().folders.values())
        routed_queries = with_nearest_cells(
            queries.withColumn("item_id", col("query_id")),
            self.centres.read(),
            cell_count,
        )
        query_columns = queries.drop("embedding").columns
        return routed_queries.select(
            *query_columns, posexplode("cells").alias("position", "cell_id")
        )

    def _count_facets(self, share: float) -> None:
        assigned_items = self.members.read().dropna(subset="cell_id")
        self.facets.replace(
            assigned_items.groupBy("cell_id", *FACETS).count(), {"share": share}
        )


def to_items(
    vectors: DataFrame, id_column: str, metric: str = "cosine", dims: int = DIMS
) -> DataFrame:
    """Convert rows with a valid vector to k-NN join items, keeping any facet columns."""
    return _filter_usable_vectors(
        vectors,
        col(id_column).alias("item_id"),
        existing_columns(vectors, FACETS),
        metric,
        dims,
    )


def to_queries(
    requests: DataFrame, metric: str = "cosine", dims: int = DIMS
) -> DataFrame:
    """Convert requests with a valid vector to k-NN join queries, keeping their filter columns."""
    return _filter_usable_vectors(
        requests,
        col("request_id").alias("query_id"),
        ["k", *FILTER_COLUMNS],
        metric,
        dims,
    )


def filtered_matching(metric: str = "cosine") -> MatchConfig:
    """Return a `MatchConfig` that restricts each request to the documents passing its filter."""
    return MatchConfig(MAX_K, metric, filter_matrix)


def to_hits(matches: DataFrame) -> DataFrame:
    """Rename the output columns of a k-NN join to the search hit schema."""
    return matches.toDF("request_id", "rank", "project_id", "similarity")


def _filter_usable_vectors(
    df: DataFrame,
    id_column: Column,
    extra_columns: Sequence[str],
    metric: str,
    dims: int,
) -> DataFrame:
    return df.filter(is_valid_vector(col("embedding"), metric, dims)).select(
        id_column, "embedding", *extra_columns
    )


def _with_cumulative_candidates(probes: DataFrame) -> DataFrame:
    """Add ``seen``: a query's running total of ``candidates`` in cells nearer than this one."""
    probe_window = Window.partitionBy("query_id").orderBy("position")
    return probes.withColumn(
        "seen", F.sum("candidates").over(probe_window) - col("candidates")
    )
