"""Operators over a total order that avoid shuffling all rows, or a whole group, to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, spark_partition_id

from grantlake.operators.columns import LINE_NO
from grantlake.operators.partitioning import row_index_in_partition
from grantlake.operators.ranking import first_occurrences
from grantlake.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, which must be unique per row."""
    partitioned = _range_partition(df, order_by)
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_start = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_slice")
    ]
    return partitioned.withColumn(output_col, partition_start + col("_offset")).drop(
        "_slice", "_offset"
    )


def number_distinct_values(
    df: DataFrame, column: str, output_col: str, order_by: str = LINE_NO
) -> DataFrame:
    """Return the distinct non-null values of ``column``, numbered from 1 by first occurrence."""
    distinct_values = first_occurrences(
        df.select(order_by, column).filter(col(column).isNotNull()), order_by
    )
    return number_rows(distinct_values, [order_by], output_col).select(
        column, output_col
    )


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``column`` over the preceding rows in each group; null for the first."""
    partitioned = _range_partition(df, [*group_by, *order_by])
    partition_keys = [*group_by, "_slice"]
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    partition_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_offset")
        .rowsBetween(*preceding_frame)
    )
    prior_partition_max = partitioned.groupBy(*partition_keys).agg(
        F.max(F.max(column)).over(group_window).alias("_carried")
    )
    return (
        partitioned.join(prior_partition_max, partition_keys)
        .withColumn(
            output_col, greatest("_carried", F.max(column).over(partition_window))
        )
        .drop("_slice", "_offset", "_carried")
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition id and offset within it.

    The result is materialized because range boundaries are sampled and would change if recomputed.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumn("_offset", row_index_in_partition())
    )
