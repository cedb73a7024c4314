"""Tests for column, ranking, join and sequence operators with skew and multiple partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from grantlake.operators import columns
from grantlake.operators.joins import fits_broadcast, lookup_join, salted_join
from grantlake.operators.ranking import first_occurrences, keep_first
from grantlake.operators.sequences import (
    with_preceding_max,
    number_rows,
    number_distinct_values,
)
from grantlake.sources.scratch import materialize
from tests.support import physical_plan, rows


def with_columns(spark, *names):
    return spark.range(1).select(*(lit(1).alias(name) for name in names))


def test_column_operators_match_exact_names(spark):
    df = with_columns(
        spark, "Unnamed: 0", "id", "_c2", "a.b`c", "Name", "keywords", "junk"
    )
    clean_df = columns.drop_columns_after(columns.drop_unnamed(df), "keywords")
    assert clean_df.columns == ["id", "a.b`c", "Name", "keywords"]
    assert columns.select_existing(clean_df, ["keywords", "name", "id"]).columns == [
        "keywords",
        "id",
    ]
    assert columns.drop_case_sensitive(clean_df, ["name", "id"]).columns == [
        "a.b`c",
        "Name",
        "keywords",
    ]
    assert columns.resolve_column(clean_df, "name", "keywords", "id") == "keywords"
    with pytest.raises(columns.MissingColumnError):
        columns.require_columns(clean_df, "id", "name")


@pytest.mark.parametrize(
    ("given", "expected"),
    [(["b", "a"], ["b", "key"]), (["a", "key"], ["a", "key"]), (["A"], ["A"])],
)
def test_normalize_key_renames_first_matching_alias(spark, given, expected):
    assert (
        columns.normalize_key(with_columns(spark, *given), "key", ["a", "b"]).columns
        == expected
    )


def test_infers_numeric_type_only_if_all_non_null_values_are_numeric(frame):
    schema = "whole string, `a.b` string, mixed string, none string"
    typed_df = columns.infer_numeric_types(
        frame(schema, ("007", "1", "1", None), (None, "2.5", "x", None))
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert rows(typed_df) == [(7, 1.0, "1", None), (None, 2.5, "x", None)]


def test_keep_first_uses_partial_aggregation_before_shuffle(frame):
    df = frame("line_no bigint, key string", (9, "a"), (2, None), (4, "a"), (7, None))
    deduped_df = keep_first(df.repartition(3), ["key"])
    assert "Partial" in physical_plan(deduped_df).split("Exchange hashpartitioning")[1]
    assert rows(deduped_df) == rows(first_occurrences(df)) == [(2, None), (4, "a")]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame split equally between key 0, null keys and unique keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(9000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, skewed, no_broadcast, how):
    lookup_df = frame(
        "key int, label string", (0, "a"), (0, "b"), (4, "c"), (None, "d"), (-1, "e")
    )
    salted_df = salted_join(skewed, [lookup_df], ["key"], how, rows_per_salt=100)
    assert rows(salted_df) == rows(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(
    spark, skewed, no_broadcast, many_partitions
):
    joined_df = salted_join(
        skewed, [spark.range(9000).toDF("key")], ["key"], "left", rows_per_salt=20
    )
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.2 * sum(sizes)


def test_lookup_is_broadcast_only_within_size_threshold(spark, setting, skewed):
    narrow_df = spark.range(100).toDF("key")
    wide_df = materialize(
        narrow_df.selectExpr("key", "array(sha2(string(key), 512)) AS texts")
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "10k"):
        assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
        assert "_salt" not in physical_plan(lookup_join(skewed, narrow_df, "key"))
        assert "_salt" in physical_plan(lookup_join(skewed, wide_df, "key"))


def test_size_estimation_does_not_evaluate_lookup(spark, skewed):
    failing_df = spark.range(5).select(
        raise_error("computed").cast("bigint").alias("key")
    )
    assert "BroadcastHashJoin" in physical_plan(lookup_join(skewed, failing_df, "key"))


def test_row_numbers_are_consecutive_across_partitions(frame, many_partitions):
    positions = random.Random(0).sample(range(-(2**61), 2**61), 3000)
    numbered_df = number_rows(
        frame("at bigint", *zip(positions)), ["at"], "number", start=5
    )
    assert rows(numbered_df, "number", "at") == list(enumerate(sorted(positions), 5))
    assert rows(number_rows(frame("at bigint"), ["at"], "number")) == []


def test_values_are_numbered_by_first_appearance(frame, many_partitions):
    df = frame(
        "line_no bigint, code string", (8, "a"), (3, "z"), (1, None), (5, "a"), (9, "m")
    )
    assert rows(number_distinct_values(df, "code", "id")) == [
        ("a", 2),
        ("m", 3),
        ("z", 1),
    ]


def test_running_max_spans_partitions_within_group(frame, many_partitions):
    rng = random.Random(0)
    groups = {
        "hot": [rng.randrange(i + 9) for i in range(900)],
        "single": [4],
        "pair": [2, 1],
    }
    data = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    result_df = with_preceding_max(
        frame("key string, at int, value int", *data), ["key"], ["at"], "value", "max"
    )
    assert rows(result_df, "key", "at", "max") == [
        (key, i, preceding_max)
        for key, values in sorted(groups.items())
        for i, preceding_max in enumerate([None, *accumulate(values[:-1], max)])
    ]


def test_rows_exploded_from_small_table_are_not_broadcast(spark, setting):
    exploded_df = spark.range(10).selectExpr(
        "explode(sequence(id * 2000, id * 2000 + 1999)) AS key"
    )
    lookup_df = spark.range(200_000).selectExpr("id AS key", "-id AS value")
    with setting("spark.sql.autoBroadcastJoinThreshold", "10k"):
        joined_df = lookup_join(exploded_df, lookup_df, "key")
        assert rows(joined_df) == [(key, -key) for key in range(20_000)]
    assert "SortMergeJoin" in physical_plan(joined_df).split("== Initial Plan ==")[0]
