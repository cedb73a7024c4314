"""Load arbitrary landed CSV files into silver, inferring column types per file.

There may be millions of files, each with its own schema, so all share one long-format Parquet
table with one row per cell. Each value is stored in the column matching its ``data_type``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    left,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from grantlake.functions.coercion import to_amount
from grantlake.operators.columns import with_columns_no_inline
from grantlake.operators.csv_files import (
    get_cell_by_name,
    scan_files,
    valid_header_names,
)
from grantlake.operators.joins import lookup_join
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.parquet import BucketedTable
from grantlake.sources.scratch import materialize

# Type inference order: a column gets the first type that all its non-null values can be cast to.
DATA_TYPES = ("bigint", "double", "boolean", "string")

TABLE_KEY = ["folder_id", "table_name"]
CELL_SCHEMA = (
    "table_name string, record_no int, position int, column_name string, data_type string, "
    + ", ".join(f"{dtype}_value {dtype}" for dtype in DATA_TYPES)
)


class InferredTables:
    """Tables with inferred schemas for all landing folders, stored under the silver path."""

    def __init__(self, spark: SparkSession, silver_path: str):
        self.cells = BucketedTable(
            spark, f"{silver_path}/inferred_cells", "folder_id", CELL_SCHEMA
        )

    def load(self, files: DataFrame) -> None:
        """Load files given as ``folder_id``, ``name`` and ``content`` rows, skipping empty ones."""
        table_name = left("name", length("name") - len(".csv")).alias("table_name")
        records = scan_files(files.select("folder_id", table_name, "content"))
        candidates = materialize(
            with_columns_no_inline(records, names=valid_header_names(col("header")))
            .select("*", posexplode("names").alias("position", "column_name"))
            .withColumns(
                {
                    "position": col("position") + 1,
                    **_cast_candidates(col("column_name")),
                }
            )
            .drop("header", "cells", "names")
        )
        value_cols = {dtype: f"{dtype}_value" for dtype in DATA_TYPES}
        required_count = greatest(count("string_value"), lit(1))
        valid_types = (
            when(count(name) == required_count, dtype)
            for dtype, name in value_cols.items()
        )
        data_type = coalesce(*valid_types, lit("string")).alias("data_type")
        column_key = [*TABLE_KEY, "position"]
        inferred_types = materialize(candidates.groupBy(column_key).agg(data_type))
        typed_cells = lookup_join(candidates, inferred_types, column_key).withColumns(
            {
                name: when(col("data_type") == dtype, col(name))
                for dtype, name in value_cols.items()
            }
        )
        table_keys = materialize(candidates.select(TABLE_KEY).distinct())
        self.cells.replace_keys(typed_cells, table_keys)

    def table(self, folder_id: int, table_name: str) -> DataFrame:
        """Pivot one table's cells back into typed columns, preserving file order."""
        folder = create_local_dataframe(
            self.cells.spark, [(folder_id,)], "folder_id bigint"
        )
        cells = self.cells.read(folder).filter(col("table_name") == table_name)
        columns = sorted(
            cells.select("position", "column_name", "data_type").distinct().collect()
        )
        if not columns:
            raise LookupError(f"folder {folder_id} has no table {table_name}")
        pivot_exprs = [
            F.max(when(col("position") == position, col(f"{dtype}_value"))).alias(name)
            for position, name, dtype in columns
        ]
        records = cells.groupBy("record_no").agg(struct(*pivot_exprs).alias("record"))
        return records.orderBy("record_no").select("record.*")

    def profile(self) -> DataFrame:
        """Return each column's type, its row, non-null and distinct counts, and numeric min/max."""
        numeric_value = coalesce("double_value", col("bigint_value").cast("double"))
        value = coalesce(
            *(col(f"{dtype}_value").cast("string") for dtype in DATA_TYPES)
        )
        return (
            self.cells.read()
            .groupBy(*TABLE_KEY, "column_name", "position", "data_type")
            .agg(
                count("*").alias("row_count"),
                count(value).alias("filled"),
                count_distinct(value).alias("distinct_values"),
                F.min(numeric_value).alias("minimum"),
                F.max(numeric_value).alias("maximum"),
            )
        )


def _cast_candidates(column_name: Column) -> dict[str, Column]:
    """Cast a cell to each type, with null on failure. Adding zero normalizes -0.0 to 0.0."""
    cell = get_cell_by_name(column_name)
    return {
        "bigint_value": when(
            cell.rlike(r"\A *[+-]?[0-9]+ *\z"), cell.try_cast("bigint")
        ),
        "double_value": to_amount(cell) + 0.0,
        "boolean_value": when(
            cell.rlike(r"(?i)\A(true|false)\z"), cell.try_cast("boolean")
        ),
        "string_value": cell,
    }
