"""Expressions over embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    bround,
    coalesce,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

DIMS = 384
SIMILARITY_PLACES = 6


def vector_validation_error(vector: Column, dims: int = DIMS) -> Column:
    """Return an error code if a vector is invalid for cosine search, otherwise null."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # With no match, ``array_contains`` returns null instead of false if the array contains a null.
    has_nan_or_null = coalesce(
        array_contains(vector, lit(math.nan).cast("float")), lit(True)
    )
    return (
        when(vector.isNull(), "no_vector")
        .when(size(vector) != dims, "wrong_width")
        .when(
            has_nan_or_null | (min_value == -math.inf) | (max_value == math.inf),
            "not_finite",
        )
        .when((min_value == 0) & (max_value == 0), "zero")
    )


def is_valid_vector(vector: Column, metric: str = "cosine", dims: int = DIMS) -> Column:
    """Check whether a vector is valid for ``metric``. Only cosine rejects zero vectors."""
    valid_statuses = ["sound"] if metric == "cosine" else ["sound", "zero"]
    return coalesce(vector_validation_error(vector, dims), lit("sound")).isin(
        valid_statuses
    )


def cosine_distance(left: Column, right: Column) -> Column:
    """Compute cosine distance in double precision; null if either input is a zero vector."""
    return 1 - try_divide(
        _dot(left, right), sqrt(_dot(left, left) * _dot(right, right))
    )


def distance_to_similarity(distance: Column) -> Column:
    """Return ``1 - distance``, rounded half to even."""
    return bround(1 - distance, SIMILARITY_PLACES)


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
