"""Test each deterministic query against its reference SQL in DuckDB."""

import inspect

import pytest
from pyspark.sql import DataFrameWriter

from grantlake.plans.lineage import TABLE_DEPENDENCIES
from grantlake.queries import landing, star
from grantlake.queries.statements import statement
from tests.support import assert_same_result, physical_plan

# Together these queries cover every join with a fallback for tables too large to broadcast.
JOINING_QUERIES = [
    "star_join",
    "project_catalog_filtered",
    "bridge_project_status",
    "funding_by_country_year",
    "science_field_rollup",
    "organization_identity_groups",
    "land_uploads",
    "facet_counts",
    "search_funding_summary",
    "search_hits",
]


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every table and intermediate result written during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_wide_fact_has_unique_ids(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact_df = star.wide_funding_fact(spark, data_dir)
    assert_same_result(fact_df.drop("fact_id"), data_dir, statement("wide_fact_rows"))
    assert fact_df.select("fact_id").dropna().distinct().count() == fact_df.count()


def test_refresh_plan_is_topologically_sorted(spark, data_dir):
    plan_df = landing.refresh_plan(spark, data_dir)
    assert_same_result(plan_df.drop("step"), data_dir, statement("refresh_targets"))
    for _, folder_plan in plan_df.toPandas().groupby("folder_id"):
        steps = dict(zip(folder_plan.table_name, folder_plan.step))
        assert sorted(steps.values()) == list(range(1, len(steps) + 1))
        assert all(
            steps.get(upstream, 0) < steps[table]
            for table in steps
            for upstream in TABLE_DEPENDENCIES[table]
        )
