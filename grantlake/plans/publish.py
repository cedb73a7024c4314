"""Publish the gold star schema to a SQL warehouse and read slices of it back."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantlake.operators.columns import existing_columns
from grantlake.operators.concurrency import map_concurrently
from grantlake.operators.joins import lookup_join
from grantlake.plans.gold import GOLD_TABLES
from grantlake.plans.lake import TableProvider
from grantlake.sources.scratch import materialize
from grantlake.sources.warehouse import Warehouse, batch_rows

# Columns to index: each dimension's expected unique key, and the other join keys and filter
# columns.
UNIQUE_KEYS = {
    "dim_organization": "org_sk",
    "dim_time": "date_key",
    "dim_country": "country_key",
    "dim_program": "program_id",
    "dim_topic": "topic_id",
    "dim_status": "status_id",
}
INDEXED_COLUMNS = {
    "dim_project": ("project_id", "year"),
    "dim_organization": ("organisation_id",),
    "fact_funding": ("project_id", "org_sk", "year"),
    "bridge_project_program": ("project_id", "program_id"),
    "bridge_project_topic": ("project_id", "topic_id"),
    "bridge_project_status": ("project_id", "status_id"),
}

LOAD_REPORT_SCHEMA = (
    "table_name string, row_count bigint, batch_rows int, status string"
)


class LoadResult(NamedTuple):
    """Result of loading one table: OK with its row count in the database, or SKIPPED."""

    table_name: str
    row_count: int
    batch_rows: int | None
    status: str


def sync_gold(
    gold: TableProvider, warehouse: Warehouse, tables: Iterable[str] | None = None
) -> list[LoadResult]:
    """Overwrite the named gold tables (default: all) in the warehouse, skipping empty ones."""
    gold_dfs = {
        name: gold[name] for name in (GOLD_TABLES if tables is None else tables)
    }
    empty_flags = map_concurrently(
        warehouse.spark, lambda df: df.isEmpty(), gold_dfs.values()
    )
    non_empty = {
        name: df
        for (name, df), is_empty in zip(gold_dfs.items(), empty_flags)
        if not is_empty
    }
    row_counts = warehouse.replace_tables(non_empty) if non_empty else {}
    for name, df in non_empty.items():
        for column in existing_columns(
            df, [UNIQUE_KEYS.get(name), *INDEXED_COLUMNS.get(name, ())]
        ):
            warehouse.create_index(name, column, unique=column == UNIQUE_KEYS.get(name))
    return [
        (
            LoadResult(name, row_counts[name], batch_rows(df), "OK")
            if name in non_empty
            else LoadResult(name, 0, None, "SKIPPED")
        )
        for name, df in gold_dfs.items()
    ]


def read_funding_slice(warehouse: Warehouse, country: str, year: int) -> DataFrame:
    """Read funding from the warehouse, filtered by organisation country and project year.

    Filters are pushed down to use the database indexes. Tables are read once and joined in Spark.
    """
    year_filter = col("year") == year
    country_filter = col("country") == country
    slices = [
        warehouse.read("fact_funding", split_by="org_sk")
        .filter(year_filter)
        .select("project_id", "org_sk", "ec_contribution"),
        warehouse.read_by_id("dim_project", "project_id")
        .filter(year_filter)
        .select("project_id", "title", "abstract", "start_date"),
        warehouse.read("dim_organization", split_by="org_sk")
        .filter(country_filter)
        .select("org_sk", "name", "country"),
    ]
    facts, projects, organizations = map_concurrently(
        warehouse.spark, materialize, slices
    )
    # The database collation may ignore case or trailing spaces, so reapply the filter in Spark.
    org_names = organizations.filter(country_filter).drop("country")
    joined = lookup_join(
        lookup_join(facts, org_names, "org_sk"), projects, "project_id"
    )
    return joined.select(*projects.columns, *org_names.columns, "ec_contribution")
