"""Gold table queries. Each query writes its table to the lake and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from grantlake.operators.columns import select_or_null
from grantlake.plans import history
from grantlake.plans.gold import GOLD_TABLES
from grantlake.plans.inspection import row_counts
from grantlake.plans.refresh import refresh_gold
from grantlake.plans.silver import SILVER_TABLES
from grantlake.plans.wide import WIDE_TABLES
from grantlake.queries.extracts import Extracts


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema from stored silver tables, and return each table's row count."""
    inputs = {source for table in GOLD_TABLES.values() for source in table.inputs}
    lake = Extracts(spark, data_dir).store_silver(
        sorted(inputs.intersection(SILVER_TABLES))
    )
    refresh_gold(lake)
    return row_counts(lake, GOLD_TABLES).drop("layer")


def gold_from_partial_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from ``organizations_project`` alone, and count fact rows per organisation."""
    lake = Extracts(spark, data_dir).store_silver(["organizations_project"])
    refresh_gold(lake)
    organizations = select_or_null(
        lake["dim_organization"], "org_sk bigint, organisation_id string"
    )
    fact_keys = select_or_null(lake["fact_funding"], "org_sk bigint")
    counts = fact_keys.groupBy("org_sk").agg(count("*").alias("fact_rows"))
    return organizations.join(counts, "org_sk", "left").fillna({"fact_rows": 0})


def dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the project dimension, with typed columns and the start year."""
    return _store_gold_table(spark, data_dir, "dim_project")


def dim_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the organisation dimension, with gapless surrogate keys ordered by first appearance."""
    return _store_gold_table(spark, data_dir, "dim_organization")


def fact_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funding fact: amounts per organisation and project, with keys and project year."""
    return _store_gold_table(spark, data_dir, "fact_funding")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from project start and end times, with calendar attributes."""
    return _store_gold_table(spark, data_dir, "dim_time")


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of distinct organisation country values, with a case-insensitive key."""
    return _store_gold_table(spark, data_dir, "dim_country")


def dim_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of topic codes and labels, numbered by first appearance."""
    return _store_gold_table(spark, data_dir, "dim_topic")


def bridge_project_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between projects and topics."""
    return _store_gold_table(spark, data_dir, "bridge_project_topic")


def dim_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of programme codes and labels, numbered by first appearance."""
    return _store_gold_table(spark, data_dir, "dim_program")


def bridge_project_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between projects and programmes."""
    return _store_gold_table(spark, data_dir, "bridge_project_program")


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of project statuses, numbered by first appearance."""
    return _store_gold_table(spark, data_dir, "dim_status")


def bridge_project_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table mapping every project to its status id (null if it has no status)."""
    return _store_gold_table(spark, data_dir, "bridge_project_status")


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 project history: one row per version, with its validity period."""
    extracts = Extracts(spark, data_dir)
    versions = history.build_project_history(
        extracts["dim_project"], extracts.records("project_updates")
    )
    return extracts.store("project_history", versions)


def dim_project_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide schema's project dimension, with a surrogate key and one programme per row."""
    return _store_wide_table(Extracts(spark, data_dir), "dim_project_keyed")


def dim_organization_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide schema's deduplicated organisation dimension, with activity types."""
    return _store_wide_table(Extracts(spark, data_dir), "dim_organization_keyed")


def dim_topic_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide schema's topic dimension, with one row and one label per code."""
    return _store_wide_table(Extracts(spark, data_dir), "dim_topic_keyed")


def dim_legal_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide schema's programme dimension, with one row and one label per code."""
    return _store_wide_table(Extracts(spark, data_dir), "dim_legal_basis")


def dim_policy_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide schema's policy priority dimension, with one row and one key per code."""
    return _store_wide_table(Extracts(spark, data_dir), "dim_policy_priority")


def wide_funding_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide schema's fact table, with amounts additive across all five dimensions."""
    inputs = ["dim_organization", "bridge_project_topic", "bridge_project_program"]
    return _store_wide_table(
        Extracts(spark, data_dir).store_gold(inputs), "wide_funding_fact"
    )


def _store_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Extracts(spark, data_dir).store_gold([name])[name]


def _store_wide_table(extracts: Extracts, name: str) -> DataFrame:
    return extracts.store(name, WIDE_TABLES[name](extracts))
