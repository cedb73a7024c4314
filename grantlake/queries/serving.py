"""Serving layer for the gold tables: the catalogue, a denormalised table and the SQL warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantlake.operators.columns import union_all
from grantlake.operators.concurrency import map_concurrently
from grantlake.plans import catalog
from grantlake.plans.gold import GOLD_TABLES
from grantlake.plans.publish import LOAD_REPORT_SCHEMA, read_funding_slice, sync_gold
from grantlake.queries.extracts import Extracts
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.warehouse import Warehouse

# Spark config key for the warehouse's JDBC URL.
WAREHOUSE_SETTING = "spark.grantlake.warehouse.url"

# Example (country, year) filters that show how the catalogue normalises its arguments.
EXAMPLE_FILTERS = ((" de ", 2023), ("ar", None), (" ", 2023), (None, 0))

FUNDING_SLICE_SCHEMA = (
    "project_id string, title string, abstract string, start_date timestamp_ntz,"
    " org_sk bigint, name string, ec_contribution double"
)


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 project-programme entries, with participant countries."""
    return catalog.build_project_catalog(_store_catalog_tables(spark, data_dir))


def project_catalog_filtered(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[tuple[str | None, int | None]] = EXAMPLE_FILTERS,
) -> DataFrame:
    """Return a catalogue page per (participant country, year) filter, numbered by ``call_no``."""
    gold = _store_catalog_tables(spark, data_dir)
    pages = map_concurrently(
        spark, lambda args: catalog.build_project_catalog(gold, *args), filters
    )
    return union_all(
        page.select(lit(call_no).alias("call_no"), "*")
        for call_no, page in enumerate(pages, 1)
    )


def project_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the complete catalogue."""
    gold = _store_catalog_tables(spark, data_dir)
    return gold.store(
        "project_catalog", catalog.build_project_catalog(gold, limit=None)
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise projects, programmes, funding and organisations into one table for BI tools."""
    return catalog.star_join(_store_catalog_tables(spark, data_dir))


def get_warehouse(spark: SparkSession) -> Warehouse:
    """Return the warehouse configured for the session, falling back to a new embedded one."""
    url = spark.conf.get(WAREHOUSE_SETTING, None)
    return Warehouse(spark, url) if url else Warehouse.embedded(spark)


def warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all gold tables to the warehouse and return the load report."""
    lake = Extracts(spark, data_dir).store_gold(GOLD_TABLES).lake
    return create_local_dataframe(
        spark, sync_gold(lake, get_warehouse(spark)), LOAD_REPORT_SCHEMA
    )


def warehouse_scan(
    spark: SparkSession, data_dir: str, country: str = "DE", year: int = 2023
) -> DataFrame:
    """Publish the funding tables, then read back the funding for one country and year."""
    tables = ["dim_project", "dim_organization", "fact_funding"]
    warehouse = get_warehouse(spark)
    loads = sync_gold(
        Extracts(spark, data_dir).store_gold(tables).lake, warehouse, tables
    )
    if not all(load.row_count for load in loads):
        return create_local_dataframe(spark, [], FUNDING_SLICE_SCHEMA)
    return read_funding_slice(warehouse, country, year)


def _store_catalog_tables(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(spark, data_dir).store_gold(catalog.CATALOG_TABLES)
