"""DataFrames built from small driver-side data, such as reports and user-entered requests."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow.

    Unlike a DataFrame created from a list, it has a known size and needs no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_dataframe(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with no columns or rows, representing a missing table or export."""
    return spark.range(0).select()
