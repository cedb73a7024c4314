"""Compute each member's exact top-k co-occurrences without enumerating pairs in large groups.

Pairs are enumerated only within small groups. Members that belong to the same set of large groups
are interchangeable, so only the few with the lowest ids can be a top partner through those groups
alone. These representatives are compared in tiles by multiplying binary incidence matrices, and
each tile emits only the top partners per member. A single huge group reduces to a few rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from grantlake.operators.columns import union_all
from grantlake.operators.joins import lookup_join
from grantlake.operators.neighbours import MatchConfig, find_nearest_in_cells
from grantlake.operators.partitioning import (
    ROWS_PER_TASK,
    get_shuffle_partitions,
    repartition_by_key,
)
from grantlake.operators.ranking import top_k_per_group
from grantlake.sources.scratch import materialize

# Pairs are enumerated for groups up to this size. It also caps the members or groups in one row.
MAX_SMALL_GROUP_SIZE = 128
GROUP_BATCH_SIZE = 1024

# Groups are hashed into about this many buckets per task to balance the load.
BUCKETS_PER_TASK = 16


def find_top_partners(
    memberships: DataFrame, k: int, small_group: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each member's top ``k`` partners, ranked by number of shared groups, then by id.

    The input must have distinct ``group`` and ``member`` rows. The output columns are ``member``,
    ``rank``, ``partner`` and ``shared``.
    """
    top_pairs = _top_cooccurrences(materialize(memberships), k + 1, small_group)
    non_self_pairs = top_pairs.filter(col("member") != col("partner"))
    return top_k_per_group(non_self_pairs, ["member"], _partner_sort_order(), k).select(
        "member", "rank", "partner", "shared"
    )


def _top_cooccurrences(memberships: DataFrame, k: int, limit: int) -> DataFrame:
    """Return the ``k`` members that share the most groups with each member, including itself."""
    group_sizes = memberships.groupBy("group").count()
    large_groups = group_sizes.filter(col("count") > limit).select("group")
    candidate_count = col("count") * when(col("count") > limit, k).otherwise(
        col("count")
    )
    max_group_size, total_candidates = (
        value or 0
        for value in group_sizes.agg(F.max("count"), F.sum(candidate_count)).first()
    )
    tasks = max(
        get_shuffle_partitions(memberships.sparkSession),
        -(-total_candidates // ROWS_PER_TASK),
    )
    if max_group_size <= limit:
        pair_counts = _count_pairs(memberships, tasks)
    else:
        large_groups = materialize(large_groups)
        large_memberships = materialize(
            lookup_join(memberships, large_groups, "group", "left_semi")
        )
        small_memberships = lookup_join(memberships, large_groups, "group", "left_anti")
        pairs = materialize(_count_pairs(small_memberships, tasks).drop("piece"))
        profiles = materialize(_build_member_profiles(large_memberships))
        partial_counts = pairs.unionByName(
            _find_shared_large_groups(pairs, large_memberships, profiles)
        )
        large_group_pairs = _top_cooccurrences_in_large_groups(
            large_memberships, profiles, k, limit
        )
        candidate_dfs = [
            partial_counts.withColumn("listed", lit(0)),
            large_group_pairs.withColumn("shared", lit(0)),
        ]
        pair_counts = _aggregate_pairs(
            union_all(candidate_dfs), greatest(F.sum("shared"), F.max("listed")), tasks
        )
    partial_top_k = top_k_per_group(
        pair_counts, ["member", "piece"], _partner_sort_order(), k
    ).drop("piece", "rank")
    return top_k_per_group(
        repartition_by_key(partial_top_k, "member", tasks=tasks),
        ["member"],
        _partner_sort_order(),
        k,
    ).drop("rank")


def _count_pairs(memberships: DataFrame, tasks: int) -> DataFrame:
    """Count the groups shared by each pair of members. Group sizes must be bounded.

    Counts are pre-aggregated per bucket, so even a very frequent pair shuffles few rows.
    """
    bucket = pmod(xxhash64("group"), lit(BUCKETS_PER_TASK * tasks))
    partial_counts = (
        repartition_by_key(memberships.withColumn("lot", bucket), "lot", tasks=tasks)
        .groupBy("lot", "group")
        .agg(collect_list("member").alias("partners"))
        .select("lot", explode("partners").alias("member"), "partners")
        .select("lot", "member", explode("partners").alias("partner"))
        .groupBy("lot", "member", "partner")
        .count()
    )
    return _aggregate_pairs(partial_counts, F.sum("count"), tasks)


def _aggregate_pairs(pairs: DataFrame, agg_expr: Column, tasks: int) -> DataFrame:
    """Aggregate each pair, salting by partner to avoid skew from members with many partners."""
    salt = pmod(xxhash64("partner"), lit(get_shuffle_partitions(pairs.sparkSession)))
    salted_pairs = repartition_by_key(
        pairs.withColumn("piece", salt), "member", "piece", tasks=tasks
    )
    return salted_pairs.groupBy("member", "piece", "partner").agg(
        agg_expr.alias("shared")
    )


def _build_member_profiles(large_memberships: DataFrame) -> DataFrame:
    """Return each member's large-group count and a 128-bit signature of that set of groups."""
    hashes = [bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2)]
    signature = concat_ws(":", *hashes).alias("signature")
    return large_memberships.groupBy("member").agg(
        count("*").alias("groups"), signature
    )


def _top_cooccurrences_in_large_groups(
    large_memberships: DataFrame, profiles: DataFrame, k: int, limit: int
) -> DataFrame:
    """Compute `_top_cooccurrences` over large groups using representatives of each signature.

    Results are joined back to every member with the same signature. Hubs (members of more than
    ``limit`` groups) have too many groups for one row, so their pairs are counted with a join.
    """
    representatives = materialize(
        top_k_per_group(profiles, ["signature"], ["member"], k)
    )
    reduced = materialize(
        lookup_join(large_memberships, representatives.drop("signature"), "member")
    )
    hubs = reduced.filter(col("groups") > limit)
    non_hubs = reduced.filter(col("groups") <= limit)
    hub_pairs = lookup_join(
        reduced, hubs.selectExpr("group", "member AS partner"), "group"
    )
    hub_pairs = materialize(hub_pairs.groupBy("member", "partner").count())
    candidates = hub_pairs.union(
        hub_pairs.select("partner", "member", "count")
    ).distinct()
    candidates = candidates.toDF("member", "partner", "shared").union(
        _top_cooccurrences_in_tiles(non_hubs, k)
    )
    partners_by_signature = materialize(
        top_k_per_group(candidates, ["member"], _partner_sort_order(), k)
        .join(representatives.filter(col("rank") == 1), "member")
        .select("signature", "partner", col("shared").alias("listed"))
    )
    return lookup_join(profiles, partners_by_signature, "signature").select(
        "member", "partner", "listed"
    )


def _top_cooccurrences_in_tiles(memberships: DataFrame, k: int) -> DataFrame:
    group_list = collect_list("group").alias("embedding")
    members = materialize(memberships.groupBy("member", "rank").agg(group_list))
    items = members.selectExpr(
        "member AS item_id", "embedding", "explode(embedding) AS cell_id"
    )
    queries = members.filter(col("rank") == 1).selectExpr(
        "member AS query_id", "embedding", "embedding AS cells", f"{k} AS k"
    )
    matches = find_nearest_in_cells(
        items, queries, MatchConfig(k, compare=_make_overlap_scorer, may_repeat=True)
    )
    return matches.select("query_id", "item_id", col("similarity").cast("bigint"))


def _make_overlap_scorer(item_groups: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that counts the groups each query shares with each item."""

    def build_incidence_matrix(group_lists: pa.Array, groups: pa.Array) -> np.ndarray:
        columns = pc.index_in(pc.list_flatten(group_lists), groups).fill_null(
            len(groups)
        )
        matrix = np.zeros((len(group_lists), len(groups) + 1), np.float32)
        matrix[pc.list_parent_indices(group_lists).to_numpy(), columns.to_numpy()] = 1
        return matrix[:, :-1]

    def count_overlaps(query_groups: pa.Array) -> np.ndarray:
        groups = pc.unique(pc.list_flatten(query_groups))
        batches = (
            groups.slice(start, GROUP_BATCH_SIZE)
            for start in range(0, len(groups), GROUP_BATCH_SIZE)
        )
        return sum(
            build_incidence_matrix(query_groups, batch)
            @ build_incidence_matrix(item_groups, batch).T
            for batch in batches
        )

    return count_overlaps


def _find_shared_large_groups(
    pairs: DataFrame, large_memberships: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per large group a pair shares, probing from the member with fewer groups."""
    group_counts = profiles.select("member", "groups")
    pairs_with_counts = lookup_join(
        pairs.select("member", "partner"), group_counts, "member"
    )
    pairs_with_counts = lookup_join(
        pairs_with_counts, group_counts.toDF("partner", "partner_groups"), "partner"
    )
    has_fewer_groups = col("groups") <= col("partner_groups")
    oriented_pairs = pairs_with_counts.select(
        "member",
        "partner",
        when(has_fewer_groups, col("member")).otherwise(col("partner")).alias("rarer"),
        when(has_fewer_groups, col("partner"))
        .otherwise(col("member"))
        .alias("commoner"),
    )
    candidates = lookup_join(
        materialize(oriented_pairs),
        large_memberships.withColumnRenamed("member", "rarer"),
        "rarer",
    )
    other_memberships = large_memberships.withColumnRenamed("member", "commoner")
    return lookup_join(
        candidates, other_memberships, ["commoner", "group"], "left_semi"
    ).select("member", "partner", lit(1).alias("shared"))


def _partner_sort_order() -> list[Column]:
    return [desc("shared"), asc("partner")]
