"""The project catalogue and the denormalized reporting table, built from the gold star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    lit,
    sort_array,
)

from grantlake.operators.columns import select_or_null
from grantlake.operators.joins import lookup_join
from grantlake.plans.lake import TableProvider
from grantlake.sources.scratch import materialize

# Read schema per gold table. A missing table is treated as empty and a missing column as null.
CATALOG_TABLES = {
    "dim_project": "project_id string, title string, year int",
    "dim_organization": "org_sk bigint, name string, country string",
    "fact_funding": "project_id string, org_sk bigint, ec_contribution double, year int",
    "dim_program": "program_id bigint, program_code string, program_name string",
    "bridge_project_program": "project_id string, program_id bigint",
}
PAGE_SIZE = 1000


def build_project_catalog(
    gold: TableProvider,
    country: str | None = None,
    year: int | None = None,
    limit: int | None = PAGE_SIZE,
) -> DataFrame:
    """Return one row per project and programme with the participants' countries, newest first.

    ``country`` is trimmed and upper-cased, and filters to projects with a participant there;
    ``countries`` then contains only that country. ``limit=None`` returns all rows, unsorted.
    """
    projects, organizations, facts, programs, bridge = _select_catalog_tables(gold)
    facts = facts.drop("ec_contribution")
    organizations = organizations.drop("name").dropna()
    newest_first = [desc_nulls_last("year"), asc_nulls_last("project_id")]

    if year is not None:
        projects, facts = projects.filter(col("year") == year), facts.filter(
            col("year") == year
        )
    if country := (country or "").strip().upper():
        country_facts = lookup_join(
            facts, organizations.filter(col("country") == country), "org_sk"
        )
        projects = projects.join(
            country_facts.select("project_id").distinct(), "project_id", "left_semi"
        )
    if limit is not None:
        # Every project yields at least one row, so the limit can be pushed down to projects. Only
        # their years are read from the fact table, and only their rows are joined.
        projects = materialize(projects.orderBy(*newest_first).limit(limit))
        years = list({row.year for row in projects.select("year").collect()})
        facts = facts.filter(
            col("year").isin(years) | (col("year").isNull() & (None in years))
        )
        facts = facts.join(projects.select("project_id"), "project_id", "left_semi")
        bridge = bridge.join(projects.select("project_id"), "project_id", "left_semi")

    # Aggregate countries per project before the join, not per project and programme after it.
    if country:
        projects_with_countries = projects.withColumn("countries", array(lit(country)))
    else:
        countries = (
            lookup_join(facts, organizations, "org_sk")
            .groupBy("project_id")
            .agg(sort_array(collect_set("country")).alias("countries"))
        )
        projects_with_countries = projects.join(countries, "project_id", "left")
    programs = programs.drop("program_name").distinct()
    catalog = projects_with_countries.join(
        lookup_join(bridge, programs, "program_id"), "project_id", "left"
    ).select(
        "project_id",
        "title",
        col("program_code").alias("program"),
        "year",
        coalesce("countries", array()).alias("countries"),
    )
    if limit is None:
        return catalog
    return catalog.orderBy(*newest_first, asc_nulls_last("program")).limit(limit)


def star_join(gold: TableProvider) -> DataFrame:
    """Join each project to every combination of its programme labels and funding rows."""
    projects, organizations, facts, programs, bridge = _select_catalog_tables(gold)
    facts = facts.drop("year")
    project_programs = lookup_join(bridge, programs, "program_id")

    # The fact table has the skewed keys, so it is the left side of the joins and the one that gets
    # split. Projects without funding are added back with null funding columns.
    unfunded = projects.join(
        facts.select("project_id").distinct(), "project_id", "left_anti"
    )
    funded = lookup_join(
        facts, organizations, "org_sk", "left", spread_by=facts.columns
    )
    project_funding = lookup_join(
        funded, projects, "project_id", spread_by=facts.columns
    ).unionByName(unfunded, allowMissingColumns=True)
    return lookup_join(
        project_funding, project_programs, "project_id", "left", spread_by=facts.columns
    ).select(
        *projects.columns,
        col("program_code").alias("program"),
        "program_name",
        *organizations.columns,
        "ec_contribution",
    )


def _select_catalog_tables(gold: TableProvider) -> list[DataFrame]:
    return [
        select_or_null(gold[name], schema) for name, schema in CATALOG_TABLES.items()
    ]
