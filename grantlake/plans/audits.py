"""Data quality checks for silent data loss or duplication during cleaning and modelling."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from grantlake.functions.coercion import to_amount, to_timestamp
from grantlake.operators.columns import LINE_NO, existing_columns, union_all
from grantlake.plans.gold import with_project_key
from grantlake.plans.lake import TableProvider
from grantlake.plans.publish import UNIQUE_KEYS
from grantlake.plans.silver import PARTICIPATION_AMOUNTS, PROJECT_AMOUNTS, PROJECT_DATES

# Duplicate organisation ids violate no unique index, but they fan out rows of the funding fact.
AUDITED_KEYS = (*UNIQUE_KEYS.items(), ("dim_organization", "organisation_id"))

TYPED_COLUMNS = {
    **dict.fromkeys(PROJECT_DATES, to_timestamp),
    **dict.fromkeys(PROJECT_AMOUNTS + PARTICIPATION_AMOUNTS, to_amount),
}


def audit_unique_keys(gold: TableProvider) -> DataFrame:
    """Return duplicate dimension key values with their row counts."""
    key_values = union_all(
        gold[table].select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("key_value"),
        )
        for table, column in AUDITED_KEYS
        if column in gold[table].columns
    )
    counts = (
        key_values.dropna()
        .groupBy(*key_values.columns)
        .agg(count("*").alias("occurrences"))
    )
    return counts.filter(col("occurrences") > 1)


def audit_orphan_keys(
    projects: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the project ids in ``child_tables`` that are null or match no project."""
    references = union_all(
        with_project_key(df).select(
            lit(name).alias("table_name"), "project_id", LINE_NO
        )
        for name, df in child_tables.items()
    )
    project_ids = with_project_key(projects).select("project_id").distinct()
    return (
        references.groupBy("table_name", "project_id")
        .agg(count("*").alias("records"), F.min(LINE_NO).alias("first_line_no"))
        .join(project_ids, "project_id", "left_anti")
        .select("table_name", "project_id", "records", "first_line_no")
    )


def audit_coercions(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing, parsed and unparseable values in each export's date and amount columns."""
    return union_all(
        _count_coercions(df).select(lit(name).alias("table_name"), "*")
        for name, df in exports.items()
    )


def coerce_local_formats(
    df: DataFrame, date_formats: Sequence[str], decimal_mark: str | None
) -> DataFrame:
    """Parse project dates and amounts, allowing local formats, and count the values recovered."""
    lenient_cols = {
        **{name: to_timestamp(col(name), date_formats) for name in PROJECT_DATES},
        **{name: to_amount(col(name), decimal_mark) for name in PROJECT_AMOUNTS},
    }
    recovered_flags = [
        (col(f"{name}_lost") & col(name).isNotNull()).cast("int")
        for name in lenient_cols
    ]
    return df.select(
        LINE_NO,
        *(value.alias(name) for name, value in lenient_cols.items()),
        *(
            TYPED_COLUMNS[name](col(name)).isNull().alias(f"{name}_lost")
            for name in lenient_cols
        ),
    ).select(LINE_NO, *lenient_cols, reduce(add, recovered_flags).alias("recovered"))


def _count_coercions(df: DataFrame) -> DataFrame:
    column_names = existing_columns(df, TYPED_COLUMNS)
    typed = df.withColumns(
        {f"{name}_typed": TYPED_COLUMNS[name](col(name)) for name in column_names}
    )
    summaries = []
    for name in column_names:
        raw_value = col(name)
        parsed_value = col(f"{name}_typed")
        parse_failed = raw_value.isNotNull() & parsed_value.isNull()
        summary = struct(
            lit(name).alias("column_name"),
            count_if(raw_value.isNull()).alias("missing"),
            count(parsed_value).alias("parsed"),
            count_if(parse_failed).alias("lost"),
            min_by(raw_value, when(parse_failed, col(LINE_NO))).alias("first_lost"),
        )
        summaries.append(summary)
    return typed.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
