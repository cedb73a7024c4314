"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from grantlake.operators.partitioning import get_shuffle_partitions, deterministic_rand
from grantlake.session import get_size_in_bytes

# Keys with more than ROWS_PER_SALT rows are salted into buckets of about that size, capped at the
# number needed to cover all partitions evenly. Row counts are estimated from SAMPLES_PER_SALT
# sampled rows per bucket.
ROWS_PER_SALT = 50_000
SALTS_PER_PARTITION = 8
SAMPLES_PER_SALT = 50

# Cap the number of salted keys to bound the broadcast size. Any key beyond the cap holds less than
# 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 100_000


def lookup_join(
    rows: DataFrame,
    lookups: DataFrame | Sequence[DataFrame],
    key: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to lookup tables with few rows per key.

    The lookup tables are broadcast if all are small enough. Otherwise hot keys in ``rows`` are
    salted with a hash of ``spread_by`` (by default all string and integer columns), and matching
    lookup rows are replicated for each salt. ``how`` is inner, left, left_semi or left_anti.
    """
    lookups = [lookups] if isinstance(lookups, DataFrame) else lookups
    keys = [key] if isinstance(key, str) else list(key)
    if all(map(fits_broadcast, lookups)):
        return reduce(
            lambda left, right: left.join(broadcast(right), keys, how), lookups, rows
        )
    return salted_join(rows, lookups, keys, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join with salted hot keys. This is the shuffle path of `lookup_join`.

    ``rows`` is shuffled once, regardless of the number of lookup tables.
    """
    spread_by = spread_by or _deterministic_columns(rows)
    hot_keys = broadcast(_find_hot_keys(rows, keys, spread_by, rows_per_salt))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_hot", xxhash64(*keys)).join(
            hot_keys, "_hot", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hot", "_salts")

    joined = with_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    # Spark's size estimate ignores rows added by ``explode``, so it might broadcast a large table.
    force_merge_join = how == "inner" and fits_broadcast(rows)
    for lookup in lookups:
        cast_lookup = lookup.withColumns(
            {key: col(key).cast(dict(rows.dtypes)[key]) for key in keys}
        )
        replicated = with_salt(cast_lookup, explode(sequence(lit(0), num_salts - 1)))
        joined = joined.join(
            replicated.hint("merge") if force_merge_join else replicated,
            [*keys, "_salt"],
            how,
        )
    return joined.drop("_salt")


def prefilter_by_keys(rows: DataFrame, filter_df: DataFrame, *key: str) -> DataFrame:
    """Drop rows whose key is not in ``filter_df``, provided its keys can be broadcast.

    Use this before an outer join from a small batch to avoid shuffling a large stored table.
    """
    keys = filter_df.select(*key).distinct()
    return (
        rows.join(broadcast(keys), list(key), "left_semi")
        if fits_broadcast(keys)
        else rows
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size is estimated from source file statistics, so no Spark job runs.
    """
    threshold = get_size_in_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the hash of each hot key and the number of salts it needs.

    Frequencies are estimated with a sampling filter that Spark pushes down to the scans, so
    ``rows`` is not computed twice. Estimation errors affect only the balance, never the result.
    """
    max_salts = lit(SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession))
    return (
        rows.filter(
            deterministic_rand("frequency", *spread_by)
            < SAMPLES_PER_SALT / rows_per_salt
        )
        .groupBy(xxhash64(*keys).alias("_hot"))
        .agg(least(ceil(count("*") / SAMPLES_PER_SALT), max_salts).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_hot")
        .limit(MAX_HOT_KEYS)
    )


def _deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are safe to salt by. Floating-point sums may differ on task retry."""
    stable_types = (StringType, IntegralType)
    return [
        field.name for field in rows.schema if isinstance(field.dataType, stable_types)
    ]
