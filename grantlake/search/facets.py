"""Facet counts and aggregates over all documents matching a request, not just its top-k hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
)

from grantlake.operators.joins import lookup_join
from grantlake.search.keywords import PostingsSource, matching_documents
from grantlake.search.requests import FILTER_COLUMNS, passes_filter, valid_requests
from grantlake.sources.scratch import materialize

# Wildcard join key for "any country". It cannot collide, as empty document countries become null.
ANY_COUNTRY = ""


def filter_report(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Report each raw request's validity, its ``k`` and how many documents pass its filter."""
    validated = valid_requests(requests)
    candidate_count = F.sum("matches").alias("candidates")
    request_counts = (
        _count_filtered_documents(documents, validated)
        .groupBy("request_id")
        .agg(candidate_count)
    )
    request_stats = (
        validated.select("request_id", "k")
        .join(request_counts, "request_id", "left")
        .fillna(0)
    )
    return (
        requests.select("request_id")
        .join(request_stats, "request_id", "left")
        .select("request_id", col("k").isNotNull().alias("valid"), "k", "candidates")
    )


def facet_counts(
    documents: DataFrame, postings_source: PostingsSource, requests: DataFrame
) -> DataFrame:
    """Count each valid request's matching documents by country and by year.

    A document matches if it passes the filter and contains a query term. Vector-only requests
    apply just the filter.
    """
    vector_only_counts = _count_filtered_documents(
        documents, requests.filter("vector_only")
    )
    keyword_matches = matching_documents(
        postings_source, requests.filter(~col("vector_only"))
    )
    facets = create_map(
        lit("country"), "country", lit("year"), col("year").cast("string")
    )
    return (
        keyword_matches.groupBy("request_id", "country", "year")
        .agg(count("*").alias("matches"))
        .unionByName(vector_only_counts)
        .select("request_id", explode(facets).alias("facet", "value"), "matches")
        .filter(col("value").isNotNull())
        .groupBy("request_id", "facet", "value")
        .agg(F.sum("matches").alias("matches"))
    )


def funding_summary(
    postings_source: PostingsSource, participations: DataFrame, requests: DataFrame
) -> DataFrame:
    """Aggregate participation and funding over projects containing all terms of a valid request."""
    matches = materialize(
        matching_documents(postings_source, requests)
        .filter("has_all")
        .select("request_id", col("project_id").cast("string"))
    )
    project_counts = matches.groupBy("request_id").agg(count("*").alias("projects"))
    # Each organisation has one country, so the per-country counts sum to the distinct count.
    participation_totals = (
        lookup_join(participations, matches, "project_id")
        .groupBy("request_id", "country_key")
        .agg(
            count_distinct("organisation_id").alias("organisations"),
            F.sum("ec_contribution").alias("funding"),
        )
        .groupBy("request_id")
        .agg(
            F.sum("organisations").alias("organisations"),
            count("country_key").alias("countries"),
            F.sum("funding").alias("funding"),
        )
    )
    summary = project_counts.join(participation_totals, "request_id", "left")
    return requests.select("request_id").join(summary, "request_id", "left").fillna(0)


def _count_filtered_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the documents that pass each request's filter, by country and year.

    Requests are joined to pre-aggregated facet counts rather than to individual documents.
    """
    country_keys = explode(array("country", lit(ANY_COUNTRY)))
    counts = documents.groupBy("country", "year").agg(count("*").alias("matches"))
    filters = requests.select(
        "request_id",
        *FILTER_COLUMNS,
        coalesce("in_country", lit(ANY_COUNTRY)).alias("scope")
    )
    request_counts = lookup_join(
        filters, materialize(counts).withColumn("scope", country_keys), "scope"
    )
    return request_counts.filter(passes_filter()).select(
        "request_id", "country", "year", "matches"
    )
