"""Silver table queries, and data quality audits of the cleaning and modelling steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantlake.plans import audits
from grantlake.queries.extracts import EXTRACT_BY_FILE, Extracts


def silver_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per project, with typed dates and amounts and a duration."""
    return Extracts(spark, data_dir).store("project")


def silver_org_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct organisation records."""
    return Extracts(spark, data_dir).store("organizations_info")


def silver_org_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct organisation-project links, with typed amounts."""
    return Extracts(spark, data_dir).store("organizations_project")


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates and amounts that cleaning coerces to null, and report the first example."""
    extracts = Extracts(spark, data_dir)
    names = ("raw_project", "raw_organization")
    return audits.audit_coercions({name: extracts.records(name) for name in names})


def coerce_local_formats(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = ("dd/MM/yyyy",),
    decimal_mark: str = ",",
) -> DataFrame:
    """Parse project dates and amounts, also accepting day-first dates and decimal commas."""
    records = Extracts(spark, data_dir).records("raw_project")
    return audits.coerce_local_formats(records, date_formats, decimal_mark)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in the seven child extracts that have no matching project."""
    extracts = Extracts(spark, data_dir)
    records = {name: extracts.records(name) for name in EXTRACT_BY_FILE.values()}
    return audits.audit_orphan_keys(records.pop("raw_project"), records)


def unique_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension keys that would violate a unique index or fan out fact rows."""
    return audits.audit_unique_keys(
        Extracts(spark, data_dir).store_gold(dict(audits.AUDITED_KEYS))
    )
