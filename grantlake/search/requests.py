"""Validate search requests and apply their filters.

A request has a ``request_id``, the query text ``q`` and optionally ``k``, ``vector_only``,
``country``, ``year_min`` and ``year_max``. For vector search it also has the ``embedding`` of
``q``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, desc, least, lit

from grantlake.functions.text import empty_to_null, tokens
from grantlake.operators.ranking import top_k_per_group

DEFAULT_K = 5
MAX_K = 50

REQUEST_SCHEMA = (
    "request_id bigint, q string, k int, vector_only boolean,"
    " country string, year_min int, year_max int"
)
FILTER_COLUMNS = ("in_country", "year_min", "year_max")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Fill in default values and drop invalid requests.

    The country filter is renamed to ``in_country`` to distinguish it from a document's ``country``.
    """
    with_defaults = requests.fillna({"k": DEFAULT_K, "vector_only": False})
    no_negative_year = least("year_min", "year_max", lit(0)) == 0
    return (
        with_defaults.filter(
            col("q").isNotNull() & col("k").between(1, MAX_K) & no_negative_year
        )
        .withColumn("in_country", empty_to_null(col("country")))
        .drop("country")
    )


def query_terms() -> Column:
    """Return the distinct tokens of a request's query text."""
    return array_distinct(tokens(col("q")))


def passes_filter() -> Column:
    """Return a predicate on joined request-document rows, true if all specified filters match."""
    country, year_min, year_max = map(col, FILTER_COLUMNS)
    return (
        (country.isNull() | (col("country") == country))
        & (year_min.isNull() | (col("year") >= year_min))
        & (year_max.isNull() | (col("year") <= year_max))
    )


def filter_matrix(requests: pa.Table, documents: pa.Table) -> np.ndarray:
    """Evaluate `passes_filter` as a request-by-document boolean mask for block matrix products."""
    countries = requests["in_country"].unique().drop_null()
    request_country, document_country = (
        pc.index_in(column, countries).fill_null(-1).to_numpy()
        for column in (requests["in_country"], documents["country"])
    )
    year_min, year_max, year = (
        column.cast(pa.float64()).to_numpy()
        for column in (requests["year_min"], requests["year_max"], documents["year"])
    )
    request_country = request_country[:, None]
    year_min = year_min[:, None]
    year_max = year_max[:, None]
    return (
        ((request_country < 0) | (document_country == request_country))
        & (np.isnan(year_min) | (year >= year_min))
        & (np.isnan(year_max) | (year <= year_max))
    )


def top_k_hits(scored: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return each request's top ``k`` documents by ``score``, breaking ties by lower project id."""
    ranked = top_k_per_group(
        scored, ["request_id"], [desc("score"), "project_id"], MAX_K
    )
    hits = ranked.filter(col("rank") <= col("k"))
    return hits.select("request_id", "rank", "project_id", "score", *extra_columns)
