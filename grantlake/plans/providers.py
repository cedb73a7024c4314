"""Build a silver layer and a gold star schema for each data provider from its landing folder.

All providers share each Parquet table, which is bucketed by ``folder_id``. A refresh replaces
only the rows that depend on changed files. Missing columns are treated as null. A provider's
table comes from a single upload, so no window partition is larger than one upload.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, row_number, struct

from grantlake.functions.dates import calendar_parts, date_key
from grantlake.functions.text import country_key
from grantlake.operators.columns import union_all
from grantlake.operators.concurrency import map_concurrently
from grantlake.operators.csv_files import describe_files
from grantlake.operators.ranking import first_occurrences
from grantlake.plans import conform
from grantlake.plans.lineage import TABLE_DEPENDENCIES, get_downstream_tables, get_layer
from grantlake.plans.silver import ORGANIZATION_ATTRIBUTES, PARTICIPATION_AMOUNTS
from grantlake.sources.parquet import BucketedTable
from grantlake.sources.scratch import materialize

STAR_FILES = ("project.csv", "organization.csv", *conform.CODE_FILES)

_PROJECT_SCHEMA = (
    "project_id string, title string, status string, start_date timestamp_ntz,"
    " end_date timestamp_ntz, duration_days int, total_cost double, year int"
)
_ATTRIBUTES_SCHEMA = ", ".join(f"{name} string" for name in ORGANIZATION_ATTRIBUTES)
_AMOUNTS_SCHEMA = ", ".join(f"{name} double" for name in PARTICIPATION_AMOUNTS)
_CODES_SCHEMA = "code_id bigint, code string, label string"
_CALENDAR_SCHEMA = (
    "date timestamp_ntz, date_key int, year int, quarter int, month int, month_name string,"
    " week int, dow int"
)


@dataclass(frozen=True)
class ProviderTable:
    """A table's schema, excluding ``folder_id``, and the builder applied to its lineage inputs."""

    schema: str
    build: Callable[..., DataFrame]


class ProviderStars:
    """Star schemas for all providers, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {
            name: BucketedTable(
                spark, f"{root}/{get_layer(name)}/{name}", "folder_id", spec.schema
            )
            for name, spec in PROVIDER_TABLES.items()
        }

    def refresh(self, files: DataFrame) -> None:
        """Rebuild rows downstream of `filter_usable_files` output, one file per folder and name."""
        files = materialize(files)
        changed_files = [row.name for row in files.select("name").distinct().collect()]

        def rebuild_table(name: str) -> None:
            upstream_files = [
                file for file in changed_files if name in get_downstream_tables([file])
            ]
            folders = files.filter(col("name").isin(upstream_files)).select("folder_id")
            inputs = [
                (
                    self.tables[source].read(folders)
                    if source in self.tables
                    else files.filter(col("name") == source)
                )
                for source in TABLE_DEPENDENCIES[name]
            ]
            self.tables[name].replace_keys(
                PROVIDER_TABLES[name].build(*inputs), folders
            )

        pending = [
            name for name in get_downstream_tables(changed_files) if name in self.tables
        ]
        while ready := [
            name
            for name in pending
            if set(TABLE_DEPENDENCIES[name]).isdisjoint(pending)
        ]:
            map_concurrently(self.spark, rebuild_table, ready)
            pending = [name for name in pending if name not in ready]

    def summary(self, folders: DataFrame) -> DataFrame:
        """Return gold table row counts and total funding for each ``folder_id`` in ``folders``."""
        metric_tables = {
            "projects": "dim_project",
            "organisations": "dim_organization",
            "countries": "dim_country",
            "fact_rows": "fact_funding",
            "topic_links": "bridge_project_topic",
            "program_links": "bridge_project_program",
        }
        dfs = [folders.selectExpr("folder_id", "'' AS figure", "0D AS amount")]
        for metric, name in metric_tables.items():
            amount = col("ec_contribution") if name == "fact_funding" else lit(0.0)
            metric_cols = lit(metric).alias("figure"), amount.alias("amount")
            dfs.append(self.tables[name].read().select("folder_id", *metric_cols))
        counts = [
            count_if(col("figure") == metric).alias(metric) for metric in metric_tables
        ]
        funding = F.sum("amount").alias("funding")
        return (
            union_all(dfs).groupBy("folder_id").agg(*counts[:4], funding, *counts[4:])
        )


def filter_usable_files(uploads: DataFrame) -> DataFrame:
    """Return non-empty star schema source files. Code files must have key and code columns."""
    known_files = uploads.filter(col("name").isin(*STAR_FILES))
    file_stats = describe_files(
        known_files.select(struct("*").alias("upload"), "name", "content")
    )
    key, code, _ = conform.code_columns(col("column_names"))
    has_required_cols = (
        ~col("name").isin(*conform.CODE_FILES) | key.isNotNull() & code.isNotNull()
    )
    return file_stats.filter((col("kept") > 0) & has_required_cols).select("upload.*")


def _conform_per_folder(
    conform_files: Callable[[DataFrame], DataFrame], files: DataFrame
) -> DataFrame:
    """Apply a per-upload transform to one file per folder, using ``folder_id`` as the upload id."""
    cleaned = conform_files(files.withColumnRenamed("folder_id", "upload_id"))
    return cleaned.withColumnRenamed("upload_id", "folder_id")


def _distinct_participations(columns: list[str], files: DataFrame) -> DataFrame:
    records = _conform_per_folder(
        partial(conform.participation_records, columns=columns), files
    )
    return first_occurrences(records, "record_no")


def _surrogate_key() -> Column:
    return (
        row_number()
        .over(Window.partitionBy("folder_id").orderBy("record_no"))
        .cast("bigint")
    )


def _fact_funding(
    links: DataFrame, organizations: DataFrame, projects: DataFrame
) -> DataFrame:
    org_keys = organizations.select("folder_id", "organisation_id", "org_sk")
    project_years = projects.select("folder_id", "project_id", "year").dropna()
    facts = links.dropna(subset="project_id").join(
        org_keys, ["folder_id", "organisation_id"]
    )
    return facts.join(project_years, ["folder_id", "project_id"], "left")


def _dim_time(projects: DataFrame) -> DataFrame:
    date_col = explode(array("start_date", "end_date")).alias("date")
    attributes = {"date_key": date_key(col("date")), **calendar_parts(col("date"))}
    return (
        projects.select("folder_id", date_col)
        .dropna()
        .distinct()
        .withColumns(attributes)
    )


def _dim_country(organizations: DataFrame) -> DataFrame:
    countries = organizations.select("folder_id", "country").dropna().distinct()
    return countries.withColumn("country_key", country_key(col("country")))


def _dim_status(projects: DataFrame) -> DataFrame:
    statuses = projects.select("folder_id", "record_no", "status").dropna()
    return first_occurrences(statuses, "record_no").withColumn(
        "status_id", _surrogate_key()
    )


_PROJECT_CODES = ProviderTable(
    f"project_id string, {_CODES_SCHEMA}",
    partial(_conform_per_folder, conform.conform_code_files),
)
_CODE_DIMENSION = ProviderTable(
    _CODES_SCHEMA, lambda codes: codes.drop("project_id").distinct()
)
_CODE_BRIDGE = ProviderTable(
    "project_id string, code_id bigint",
    lambda codes, _: codes.drop("code", "label").distinct(),
)

PROVIDER_TABLES = {
    "project": ProviderTable(
        f"record_no int, {_PROJECT_SCHEMA}",
        partial(_conform_per_folder, conform.conform_project_files),
    ),
    "organizations_info": ProviderTable(
        f"record_no int, {_ATTRIBUTES_SCHEMA}",
        partial(_distinct_participations, ORGANIZATION_ATTRIBUTES),
    ),
    "organizations_project": ProviderTable(
        f"record_no int, project_id string, organisation_id string, {_AMOUNTS_SCHEMA}",
        partial(
            _distinct_participations,
            ["project_id", "organisation_id", *PARTICIPATION_AMOUNTS],
        ),
    ),
    "topics": _PROJECT_CODES,
    "legalBasis": _PROJECT_CODES,
    "dim_project": ProviderTable(_PROJECT_SCHEMA, lambda projects: projects),
    "dim_organization": ProviderTable(
        f"org_sk bigint, {_ATTRIBUTES_SCHEMA}",
        lambda organizations, _: organizations.withColumn("org_sk", _surrogate_key()),
    ),
    "fact_funding": ProviderTable(
        f"project_id string, org_sk bigint, {_AMOUNTS_SCHEMA}, year int", _fact_funding
    ),
    "dim_time": ProviderTable(_CALENDAR_SCHEMA, _dim_time),
    "dim_country": ProviderTable("country_key string, country string", _dim_country),
    "dim_program": _CODE_DIMENSION,
    "bridge_project_program": _CODE_BRIDGE,
    "dim_topic": _CODE_DIMENSION,
    "bridge_project_topic": _CODE_BRIDGE,
    "dim_status": ProviderTable("status string, status_id bigint", _dim_status),
    "bridge_project_status": ProviderTable(
        "project_id string, status_id bigint",
        lambda projects, statuses: projects.join(
            statuses, ["folder_id", "status"], "left"
        ),
    ),
}
