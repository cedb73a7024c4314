"""A type 2 slowly changing dimension (SCD2) of projects, for point-in-time reporting.

Versions are derived with distributed row numbering and a self-join on adjacent rows, rather than a
window per project, so a project with very many updates does not cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from grantlake.operators.joins import lookup_join
from grantlake.operators.ranking import keep_first
from grantlake.operators.sequences import number_rows
from grantlake.plans.portfolio import COMPARED_COLUMNS
from grantlake.plans.silver import clean_project_records

HISTORY_SORT_COLUMNS = ["project_id", "valid_from"]


def build_project_history(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per project ``version``, with ``valid_from``, ``valid_to`` and ``is_current``.

    A new version starts at a project's first record and at each record that differs from the
    previous one. The stored project comes first, with a null ``valid_from``. Updates with the same
    timestamp are deduplicated, keeping the lowest id. Records without a project id are dropped.
    """
    tracked_values = struct(*COMPARED_COLUMNS).alias("values")
    cleaned_updates = clean_project_records(updates).withColumnRenamed(
        "modified_at", "valid_from"
    )
    records = (
        keep_first(cleaned_updates, HISTORY_SORT_COLUMNS, ["update_id"])
        .select(*HISTORY_SORT_COLUMNS, tracked_values)
        .union(projects.select("project_id", lit(None), tracked_values))
        .dropna(subset="project_id")
    )
    numbered = number_rows(records, HISTORY_SORT_COLUMNS, "number")
    with_previous = _with_offset_value(numbered, "values", -1)
    changed_records = with_previous.filter(~col("values").eqNullSafe(col("neighbour")))
    versions = number_rows(
        changed_records.select(*records.columns), HISTORY_SORT_COLUMNS, "number"
    )
    first_row_numbers = versions.groupBy("project_id").agg(
        F.min("number").alias("first")
    )
    return lookup_join(
        _with_offset_value(versions, "valid_from", 1), first_row_numbers, "project_id"
    ).selectExpr(
        "project_id",
        "int(number - first + 1) AS version",
        "valid_from",
        "neighbour AS valid_to",
        "neighbour IS NULL AS is_current",
        "values.*",
    )


def _with_offset_value(numbered: DataFrame, column: str, offset: int) -> DataFrame:
    """Add ``neighbour``: the per-project lead of ``column`` by ``offset`` rows (lag if negative)."""
    shifted = numbered.select(
        "project_id",
        (col("number") - offset).alias("number"),
        col(column).alias("neighbour"),
    )
    return numbered.join(shifted, ["project_id", "number"], "left")
