"""Reports on funding, the project portfolio and the organisation network."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.plans import funding, network, portfolio, wide
from grantlake.queries.extracts import Extracts


def fact_funding_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an additive funding fact that does not double-count organisation name variants."""
    return funding.fact_funding_once(Extracts(spark, data_dir))


def budget_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each project's total participant contributions against its maximum grant."""
    return funding.reconcile_budgets(Extracts(spark, data_dir))


def funding_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total funding, projects and organisations by participant country and year, with subtotals."""
    return funding.funding_by_country_year(Extracts(spark, data_dir))


def funding_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding by programme and year, as full amounts and as additive allocations."""
    return funding.funding_by_program(Extracts(spark, data_dir))


def top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organisations by funding in each country."""
    return funding.top_organizations(Extracts(spark, data_dir))


def topic_funding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year project counts and funding for each topic."""
    return funding.topic_funding_trend(Extracts(spark, data_dir))


def approx_distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per programme and year, and use them to estimate distinct organisations."""
    extracts = Extracts(spark, data_dir)
    sketches = extracts.store(
        "participant_sketches", funding.build_participant_sketches(extracts)
    )
    return funding.estimate_participants(sketches)


def approx_contribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of participant grants by country."""
    return funding.contribution_quantiles(Extracts(spark, data_dir))


def status_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starting, ending and ongoing projects by status and quarter."""
    return portfolio.status_by_quarter(Extracts(spark, data_dir)["dim_project"])


def science_field_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up projects and grants to every node of the science field hierarchy."""
    extracts = Extracts(spark, data_dir)
    return portfolio.science_field_rollup(
        extracts["dim_project"], extracts["euroSciVoc"]
    )


def project_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects inserted or modified by the updates, with their changed columns."""
    extracts = Extracts(spark, data_dir)
    return portfolio.snapshot_diff(
        extracts["dim_project"], extracts.records("project_updates")
    )


def project_web_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web items and web links per project."""
    return wide.project_web_counts(Extracts(spark, data_dir))


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the projects shared by each pair of countries."""
    return network.country_collaboration(Extracts(spark, data_dir))


def organization_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's five most frequent partners."""
    return network.organization_partners(
        Extracts(spark, data_dir)["organizations_project"]
    )


def organization_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's centrality in the project collaboration graph."""
    return network.organization_network_rank(
        Extracts(spark, data_dir)["organizations_project"]
    )


def organization_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve organisation ids transitively linked by shared VAT numbers to a single entity."""
    return network.organization_identity_groups(
        Extracts(spark, data_dir)["organizations_info"]
    )
