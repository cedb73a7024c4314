"""Bloom-style key filter that keeps irrelevant documents out of a step's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from grantlake.sources.scratch import materialize

# Size of the broadcast bitmap in bits. It takes at most 2**20 rows, regardless of the key count.
FILTER_BITS = 1 << 26


def split_by_key(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` is definitely not in ``keys`` and possible matches.

    ``keys`` has a single column. Both results are filters on a scan. The second may contain false
    positives from hash collisions, so it still needs an exact check. The false positive rate grows
    as the bitmap fills.
    """
    key_slots = keys.select(_bit_index(keys[0]).alias("slot"))
    word_index = shiftright("slot", 6)
    bitmap = key_slots.groupBy(word_index.alias("word")).agg(
        expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")
    )
    joined = rows.select(struct("*").alias("row"), _bit_index(key).alias("slot")).join(
        broadcast(materialize(bitmap)), word_index == col("word"), "left"
    )
    is_set = expr("getbit(bits, int(slot & 63)) <=> 1")
    return joined.filter(~is_set).select("row.*"), joined.filter(is_set).select("row.*")


def _bit_index(key: Column) -> Column:
    return pmod(xxhash64(key), lit(FILTER_BITS))
