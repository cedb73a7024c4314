"""The gold layer: a star schema of dimensions, bridge tables and the funding fact table.

Builders keep the columns present in their inputs, and raise `MissingColumnError` if a required one
is missing. Surrogate keys follow file order, so a dimension and the tables that reference its keys
are always rebuilt together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from grantlake.functions.coercion import to_timestamp, to_year
from grantlake.functions.dates import calendar_parts, date_key
from grantlake.functions.text import country_key, trim_space
from grantlake.operators.columns import (
    LINE_NO,
    convert_existing_columns,
    normalize_key,
    resolve_column,
    existing_columns,
    require_columns,
    select_existing,
    with_line_no,
)
from grantlake.operators.joins import lookup_join
from grantlake.operators.ranking import first_occurrences
from grantlake.operators.sequences import number_rows, number_distinct_values
from grantlake.plans.silver import PARTICIPATION_AMOUNTS, PROJECT_DATES

# The columns of the two wide dimensions, in their published order.
PROJECT_COLUMNS = (
    "project_id",
    "acronym",
    "title",
    "abstract",
    "start_date",
    "end_date",
    "duration_days",
    "total_cost",
    "ec_max_contribution",
    "country",
    "status",
    "year",
)
ORGANIZATION_COLUMNS = (
    "org_sk",
    "organisation_id",
    "name",
    "short_name",
    "country",
    "vat_number",
    "street",
    "post_code",
    "city",
    "organization_url",
    "nuts_code",
    "geolocation",
)

# Alternative export headers for the project key, in priority order.
PROJECT_KEY_ALIASES = ("id", "projectId")


def with_project_key(
    df: DataFrame, aliases: Sequence[str] = PROJECT_KEY_ALIASES
) -> DataFrame:
    """Normalize the project key to a trimmed string column named ``project_id``."""
    normalized = require_columns(normalize_key(df, "project_id", aliases), "project_id")
    return normalized.withColumn("project_id", trim_space(col("project_id")))


def with_start_year(projects: DataFrame) -> DataFrame:
    """Parse string date and year columns, and derive ``year`` unless the export provides it."""
    conversions = {**dict.fromkeys(PROJECT_DATES, to_timestamp), "year": to_year}
    string_cols = [
        name
        for name, dtype in projects.dtypes
        if dtype == "string" and name in conversions
    ]
    typed = convert_existing_columns(
        projects, {name: conversions[name] for name in string_cols}
    )
    if "year" in typed.columns:
        return typed
    year = (
        F.year("start_date") if "start_date" in typed.columns else lit(None).cast("int")
    )
    return typed.withColumn("year", year)


def with_project_year(df: DataFrame, projects: DataFrame, **options) -> DataFrame:
    """Add the project's ``year``, null if unmatched. ``options`` are passed to `lookup_join`."""
    return lookup_join(
        df, projects.select("project_id", "year"), "project_id", "left", **options
    )


def dim_project(projects: DataFrame) -> DataFrame:
    """Build the project dimension: one row per project, with its start year."""
    resolve_column(projects, *PROJECT_COLUMNS, *PROJECT_KEY_ALIASES)
    if {"project_id", LINE_NO} <= set(projects.columns):
        return select_existing(with_start_year(projects), PROJECT_COLUMNS)
    # The silver table has no key or comes from another tool, so these columns may hold duplicates.
    has_key = existing_columns(projects, ["project_id", *PROJECT_KEY_ALIASES])
    normalized = with_project_key(projects) if has_key else projects
    return select_existing(with_start_year(normalized), PROJECT_COLUMNS).distinct()


def dim_organization(org_info: DataFrame, links: DataFrame) -> DataFrame:
    """Build one row per organisation variant, with consecutive surrogate keys by first occurrence.

    Falls back to the organisation ids in ``links`` if the ``org_info`` table is missing.
    """
    if not org_info.columns:
        ids = with_line_no(require_columns(links, "organisation_id")).select(
            LINE_NO, "organisation_id"
        )
        org_info = first_occurrences(ids)
    elif LINE_NO not in org_info.columns:
        org_info = first_occurrences(with_line_no(org_info))
    return select_existing(
        number_rows(org_info, [LINE_NO], "org_sk"), ORGANIZATION_COLUMNS
    )


def distinct_participations(links: DataFrame) -> DataFrame:
    """Deduplicate participations by project, organisation and amounts, ignoring role."""
    key_cols = ["project_id", "organisation_id"]
    valid_links = require_columns(links, *key_cols).dropna(subset=key_cols)
    return select_existing(valid_links, [*key_cols, *PARTICIPATION_AMOUNTS]).distinct()


def fact_funding(
    links: DataFrame, organizations: DataFrame, projects: DataFrame
) -> DataFrame:
    """Build one row per participation and matching ``org_sk``, with the project's year.

    Amounts are repeated for each spelling variant of an organisation; use
    `funding.fact_funding_once` to sum them without double counting.
    """
    org_keys = require_columns(organizations, "organisation_id").select(
        "organisation_id", "org_sk"
    )
    facts = distinct_participations(links)
    participation_cols = facts.columns
    if {"project_id", "year"} <= set(projects.columns):
        facts = with_project_year(facts, projects, spread_by=participation_cols)
    facts = lookup_join(
        facts, org_keys, "organisation_id", spread_by=participation_cols
    )
    return select_existing(
        facts, ["project_id", "org_sk", *PARTICIPATION_AMOUNTS, "year"]
    )


def dim_time(projects: DataFrame) -> DataFrame:
    """Return the distinct project start and end timestamps, sorted, with calendar attributes."""
    resolve_column(projects, *PROJECT_DATES)
    timestamps = projects.select(
        explode(array(*existing_columns(projects, PROJECT_DATES))).alias("date")
    )
    attributes = {"date_key": date_key(col("date")), **calendar_parts(col("date"))}
    return timestamps.dropna().distinct().withColumns(attributes).orderBy("date")


def dim_country(organizations: DataFrame) -> DataFrame:
    """Build one row per distinct country value; values that differ only in case share a key."""
    countries = (
        require_columns(organizations, "country").select("country").dropna().distinct()
    )
    return countries.select(country_key(col("country")).alias("country_key"), "country")


def dim_status(projects: DataFrame) -> DataFrame:
    """Return the distinct statuses of the silver projects, numbered by first occurrence."""
    statuses = number_distinct_values(
        with_line_no(require_columns(projects, "status")), "status", "status_id"
    )
    return statuses.withColumnRenamed("status", "status_name")


def bridge_project_status(projects: DataFrame, statuses: DataFrame) -> DataFrame:
    """Map each project to a nullable ``status_id``; return no rows if no project has a status."""
    project_statuses = require_columns(projects, "project_id", "status").select(
        "project_id", col("status").alias("status_name")
    )
    bridge = lookup_join(
        project_statuses, require_columns(statuses, "status_id"), "status_name", "left"
    )
    if project_statuses.dropna(subset="status_name").isEmpty():
        bridge = bridge.limit(0)
    return bridge.select("project_id", "status_id")


@dataclass(frozen=True)
class Classification:
    """A project classification scheme, with candidate export columns for its codes and labels."""

    name: str
    code_columns: tuple[str, ...]
    label_columns: tuple[str, ...]

    def dimension(self, df: DataFrame) -> DataFrame:
        """Build one row per code and label. Ids follow first occurrence; a null code gets id 0."""
        code_records = self.coded(df)
        id_col = f"{self.name}_id"
        code_col = f"{self.name}_code"
        code_labels = code_records.drop(LINE_NO, "project_id").distinct()
        numbered = lookup_join(
            code_labels,
            number_distinct_values(code_records, code_col, id_col),
            code_col,
            "left",
        )
        return numbered.fillna({id_col: 0}).select(id_col, *code_labels.columns)

    def project_codes(self, df: DataFrame) -> DataFrame:
        """Return the distinct (project, code) pairs."""
        return (
            self.coded(df).select("project_id", f"{self.name}_code").dropna().distinct()
        )

    def bridge(self, df: DataFrame, dimension: DataFrame) -> DataFrame:
        """Return the distinct (project, dimension id) pairs. Project ids are not validated."""
        id_col = f"{self.name}_id"
        code_col = f"{self.name}_code"
        id_lookup = (
            require_columns(dimension, id_col).select(code_col, id_col).distinct()
        )
        return lookup_join(self.project_codes(df), id_lookup, code_col).select(
            "project_id", id_col
        )

    def coded(self, df: DataFrame) -> DataFrame:
        """Select ``line_no``, the project key, the code and, if present, the label."""
        normalized = with_line_no(with_project_key(df))
        code = col(resolve_column(normalized, *self.code_columns)).alias(
            f"{self.name}_code"
        )
        labels = [
            col(column).alias(f"{self.name}_name")
            for column in existing_columns(normalized, self.label_columns)
        ]
        return normalized.select(LINE_NO, "project_id", code, *labels[:1])


# Candidate code and label columns, in priority order.
TOPICS = Classification(
    "topic",
    code_columns=("topic_code", "topic", "code", "id"),
    label_columns=("topic_name", "name", "title", "label", "description"),
)
PROGRAMS = Classification(
    "program",
    code_columns=("legal_basis", "code", "id"),
    label_columns=("name", "title", "label", "description"),
)


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table built from the silver and gold tables named in ``inputs``.

    By default an empty result leaves the stored table unchanged. With ``may_be_empty`` it
    overwrites the table if the first input has rows, since the old rows would reference stale keys.
    Each output file is sorted by ``sorted_by``, so filters on those columns skip most Parquet pages.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    may_be_empty: bool = False
    sorted_by: tuple[str, ...] = ()


# Listed in dependency order: every table comes after its inputs.
GOLD_TABLES = {
    "dim_project": GoldTable(dim_project, ("project",), sorted_by=("year",)),
    "dim_organization": GoldTable(
        dim_organization, ("organizations_info", "organizations_project")
    ),
    "fact_funding": GoldTable(
        fact_funding,
        ("organizations_project", "dim_organization", "dim_project"),
        may_be_empty=True,
        sorted_by=("year",),
    ),
    "dim_time": GoldTable(dim_time, ("dim_project",), may_be_empty=True),
    "dim_country": GoldTable(dim_country, ("dim_organization",), may_be_empty=True),
    "dim_program": GoldTable(PROGRAMS.dimension, ("legalBasis",)),
    "bridge_project_program": GoldTable(
        PROGRAMS.bridge, ("legalBasis", "dim_program"), may_be_empty=True
    ),
    "dim_topic": GoldTable(TOPICS.dimension, ("topics",)),
    "bridge_project_topic": GoldTable(
        TOPICS.bridge, ("topics", "dim_topic"), may_be_empty=True
    ),
    "dim_status": GoldTable(dim_status, ("project",)),
    "bridge_project_status": GoldTable(
        bridge_project_status, ("dim_project", "dim_status")
    ),
}
