"""Partitioning and sampling helpers that are deterministic across task retries."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, xxhash64

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
ROW_BITS = 33

# Number of narrow rows that a task can sort or group in a few hundred MB of memory.
ROWS_PER_TASK = 500_000


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, *keys: str, tasks: float = 0) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, using the shuffle partition count or ``tasks`` if larger.

    Adaptive query execution coalesces partitions by byte size, which would leave row-expanding or
    compute-heavy stages with too few tasks. An explicit partition count prevents that.
    """
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), math.ceil(tasks)), *keys
    )


def deterministic_rand(seed: str, *columns: str) -> Column:
    """Return a pseudorandom number from 0 to 1 determined only by ``seed`` and ``columns``.

    Different seeds give independent values. Unlike ``sample``, a filter on this value is pushed
    down through aggregations and joins.
    """
    return xxhash64(lit(seed), *columns) / 2.0**64 + 0.5
