"""Top-k selection and deduplication for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from grantlake.operators.columns import LINE_NO, MissingColumnError, exact_column


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies a constant limit on ``row_number`` before the shuffle, so each task shuffles
    at most ``k`` rows even for a very large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = (LINE_NO,)
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Null keys form one group. ``dropDuplicates`` would keep an arbitrary row instead.
    """
    return top_k_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def first_occurrences(df: DataFrame, order_col: str = LINE_NO) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its minimum for each distinct row."""
    value_cols = [exact_column(name) for name in df.columns if name != order_col]
    if not value_cols:
        raise MissingColumnError(f"no column besides {order_col}")
    return (
        df.groupBy(*value_cols)
        .agg(F.min(order_col).alias(order_col))
        .select(order_col, *value_cols)
    )
