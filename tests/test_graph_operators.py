"""Test connected components, co-occurrence and centrality against brute-force results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from grantlake.operators import cooccurrence
from grantlake.operators.centrality import membership_rank
from grantlake.operators.components import connected_components
from grantlake.operators.cooccurrence import find_top_partners
from tests.support import rows, count_shuffled_rows


def random_groups(seed, sizes):
    """Sample groups of the given sizes from members 0-118, then add 119 to every second group."""
    rng = random.Random(seed)
    groups = [set(rng.sample(range(119), size)) for size in sizes]
    return [members | {119} if i % 2 else members for i, members in enumerate(groups)]


def build_membership_frame(create_df, groups):
    pairs = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    return create_df("group int, member int", *pairs)


def test_connected_components_handles_long_chains_and_large_stars(frame):
    nodes = random.Random(0).sample(range(1000), 1000)
    chain = nodes[:500]
    star = nodes[500:900]
    cycle = nodes[900:903]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (nodes[-1], nodes[-1]),
        (nodes[-2], None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert rows(connected_components(frame("a int, b int", *edges))) == sorted(expected)


@pytest.mark.parametrize(
    "sizes",
    [
        [1, 2, 3] * 20,
        [119, *[2, 3] * 30],
        [100, 90, 40, 30, 12, 10, 9, 6, *[1, 2, 3] * 30],
    ],
    ids=["small groups", "one giant", "overlapping giants"],
)
def test_top_partners_match_brute_force(frame, sizes):
    groups = random_groups(len(sizes), sizes)
    pair_counts = defaultdict(Counter)
    for members in groups:
        for member in members:
            pair_counts[member].update(members - {member})
    expected = [
        (member, rank, partner, count)
        for member in sorted(pair_counts)
        for rank, (partner, count) in enumerate(
            sorted(pair_counts[member].items(), key=lambda item: (-item[1], item[0]))[
                :3
            ],
            1,
        )
    ]
    assert (
        rows(find_top_partners(build_membership_frame(frame, groups), 3, small_group=4))
        == expected
    )


def test_top_partners_scales_to_group_with_forty_billion_pairs(spark):
    memberships_df = spark.range(200_000).select(
        lit(0).alias("group"), col("id").alias("member")
    )
    partners_df = find_top_partners(memberships_df, 2)
    assert rows(partners_df.groupBy("partner", "shared").count()) == [
        (0, 1, 199_999),
        (1, 1, 199_999),
        (2, 1, 2),
    ]


def test_shuffle_size_scales_linearly_for_large_overlapping_groups(spark):
    def measure_shuffle(member_count):
        candidates_df = spark.range(20 * member_count).selectExpr(
            "id % 20 AS group", "id div 20 AS member"
        )
        memberships_df = candidates_df.filter("pmod(xxhash64(group, member), 2) = 0")
        return count_shuffled_rows(spark, lambda: find_top_partners(memberships_df, 5))

    assert measure_shuffle(2000) / measure_shuffle(1000) == pytest.approx(2, abs=0.2)


@pytest.mark.parametrize("members", [100, 200])
def test_partition_count_scales_with_pair_count(spark, monkeypatch, members):
    monkeypatch.setattr(cooccurrence, "ROWS_PER_TASK", 100)
    memberships_df = spark.range(members).selectExpr(
        "id div 10 AS group", "id AS member"
    )
    partners_df = find_top_partners(memberships_df, 1)
    assert partners_df.rdd.getNumPartitions() == members / 10
    assert rows(partners_df) == [
        (i, 1, i - i % 10 + (i % 10 == 0), 1) for i in range(members)
    ]


def test_membership_rank_matches_power_iteration(frame):
    groups = random_groups(0, [60, *[1, 2, 5] * 15])
    degree = Counter(member for members in groups for member in members)
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(7):
        contributions = Counter()
        for members in groups:
            share = sum(scores[member] / degree[member] for member in members) / len(
                members
            )
            contributions.update(dict.fromkeys(members, share))
        scores = {
            member: 0.2 / len(degree) + 0.8 * contributions[member] for member in degree
        }
    ranks_df = membership_rank(
        build_membership_frame(frame, groups), 7, 0.8, rows_per_salt=4
    )
    assert rows(ranks_df) == [
        (member, degree[member], pytest.approx(scores[member], rel=1e-12))
        for member in sorted(degree)
    ]
