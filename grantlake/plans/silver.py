"""Silver layer: clean, cast and deduplicate each export.

Inputs have string columns, with nulls for empty values, and a ``line_no``. Each step applies only
if its columns exist, and unknown columns pass through.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc

from grantlake.functions.coercion import to_amount, to_timestamp
from grantlake.functions.dates import duration_days
from grantlake.functions.text import trim_space
from grantlake.operators.columns import (
    LINE_NO,
    convert_existing_columns,
    drop_columns_after,
    drop_case_sensitive,
    drop_unnamed,
    normalize_key,
    resolve_column,
    select_existing,
)
from grantlake.operators.ranking import first_occurrences, keep_first
from grantlake.sources.bronze import normalize_column_names

PROJECT_DATES = ("start_date", "end_date")
PROJECT_AMOUNTS = ("total_cost", "ec_max_contribution")
PARTICIPATION_AMOUNTS = ("ec_contribution", "net_ec_contribution", "total_cost")

# The columns of the participation export that describe the organisation itself.
ORGANIZATION_ATTRIBUTES = (
    "organisation_id",
    "vat_number",
    "name",
    "short_name",
    "street",
    "post_code",
    "city",
    "country",
    "nuts_code",
    "geolocation",
    "organization_url",
)

PROJECT_CLEANING = {
    "project_id": trim_space,
    **dict.fromkeys(PROJECT_DATES, to_timestamp),
    **dict.fromkeys(PROJECT_AMOUNTS, to_amount),
}
PARTICIPATION_CLEANING = {
    **dict.fromkeys(("project_id", "organisation_id", "country"), trim_space),
    **dict.fromkeys(PARTICIPATION_AMOUNTS, to_amount),
}


@dataclass(frozen=True)
class ExportFormat:
    """Provider-specific overrides of the default export format.

    ``date_formats`` are Spark patterns such as ``dd/MM/yyyy``.
    """

    null_tokens: Sequence[str] = ()
    date_formats: Sequence[str] = ()
    decimal_mark: str | None = None

    def standardize(self, records: DataFrame) -> DataFrame:
        """Convert locale-specific dates and amounts to the standard strings cleaning expects."""

        def normalize_date(col: Column) -> Column:
            return coalesce(to_timestamp(col, self.date_formats).cast("string"), col)

        def normalize_amount(col: Column) -> Column:
            return coalesce(to_amount(col, self.decimal_mark).cast("string"), col)

        dates = PROJECT_DATES if self.date_formats else ()
        amounts = PROJECT_AMOUNTS + PARTICIPATION_AMOUNTS if self.decimal_mark else ()
        return convert_existing_columns(
            records,
            dict.fromkeys(dates, normalize_date)
            | dict.fromkeys(amounts, normalize_amount),
        )


def latest_update_order() -> list[Column]:
    """Return the sort order for a project's updates: latest first, then lowest ``update_id``."""
    return [desc("modified_at"), asc("update_id")]


def clean_project_records(records: DataFrame) -> DataFrame:
    """Cast project columns and add the duration. Columns after ``keywords`` are dropped as junk."""
    pruned = drop_columns_after(
        normalize_key(drop_unnamed(records), "project_id", ["id"]), "keywords"
    )
    typed = convert_existing_columns(pruned, PROJECT_CLEANING)
    if not set(PROJECT_DATES) <= set(typed.columns):
        return typed
    return typed.withColumn(
        "duration_days", duration_days(F.col("start_date"), F.col("end_date"))
    )


def clean_participation_records(records: DataFrame) -> DataFrame:
    """Trim the ids and country of each participation record and cast its amounts."""
    normalized = normalize_key(drop_unnamed(records), "project_id", ["projectId"])
    return convert_existing_columns(normalized, PARTICIPATION_CLEANING)


def conform_external_table(df: DataFrame) -> DataFrame:
    """Normalize column names, trim ids and cast amounts in a silver table from an external tool."""
    renamed = df.toDF(*normalize_column_names(df.columns))
    string_cols = {name for name, dtype in renamed.dtypes if dtype == "string"}
    amount_rules = dict.fromkeys(
        string_cols.intersection(PROJECT_AMOUNTS + PARTICIPATION_AMOUNTS), to_amount
    )
    id_rules = dict.fromkeys(("project_id", "organisation_id"), trim_space)
    return convert_existing_columns(renamed, id_rules | amount_rules)


def project(records: DataFrame) -> DataFrame:
    """Return the first record per project, or the distinct records if there is no key column."""
    cleaned = clean_project_records(records)
    if "project_id" in cleaned.columns:
        return keep_first(cleaned, ["project_id"])
    return first_occurrences(cleaned)


def organizations_info(records: DataFrame) -> DataFrame:
    """Return deduplicated organisation attributes. Spelling variants remain separate rows."""
    resolve_column(records, *ORGANIZATION_ATTRIBUTES)
    cleaned = clean_participation_records(records)
    return first_occurrences(
        select_existing(cleaned, [LINE_NO, *ORGANIZATION_ATTRIBUTES])
    )


def organizations_project(records: DataFrame) -> DataFrame:
    """Return deduplicated organisation-project links, without the descriptive attributes."""
    attribute_cols = set(ORGANIZATION_ATTRIBUTES) - {"organisation_id"}
    return first_occurrences(
        drop_case_sensitive(clean_participation_records(records), attribute_cols)
    )


@dataclass(frozen=True)
class SilverTable:
    """Definition of a silver table: its source export and build function."""

    source_file: str
    build: Callable[[DataFrame], DataFrame] = drop_unnamed


SILVER_TABLES = {
    "project": SilverTable("project.csv", project),
    "organizations_info": SilverTable("organization.csv", organizations_info),
    "organizations_project": SilverTable("organization.csv", organizations_project),
    "topics": SilverTable("topics.csv"),
    "legalBasis": SilverTable("legalBasis.csv"),
    "policyPriorities": SilverTable("policyPriorities.csv"),
    "euroSciVoc": SilverTable("euroSciVoc.csv"),
    "webItem": SilverTable("webItem.csv"),
    "webLink": SilverTable("webLink.csv"),
}

SOURCE_FILES = tuple(
    dict.fromkeys(table.source_file for table in SILVER_TABLES.values())
)
