"""Batch jobs that process the table of search requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from grantlake.functions.vectors import is_valid_vector
from grantlake.operators.columns import union_all
from grantlake.operators.self_join import find_all_neighbours
from grantlake.plans.funding import participations_with_country
from grantlake.queries.extracts import Extracts
from grantlake.search import facets, hybrid, keywords, typos, vectors
from grantlake.search.collection import SearchCollection, embedding_actions
from grantlake.search.documents import build_search_documents, updated_documents
from grantlake.search.graph import GraphIndex
from grantlake.search.keywords import KeywordIndex, postings_of
from grantlake.search.requests import valid_requests
from grantlake.sources.scratch import materialize


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, apply the default ``k`` and count documents matching its filter."""
    extracts = Extracts(spark, data_dir)
    return facets.filter_report(
        _read_documents(extracts), extracts.read("search_requests")
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all matches for each request by country and by year."""
    extracts = Extracts(spark, data_dir)
    documents = _read_documents(extracts)
    return facets.facet_counts(
        documents, partial(postings_of, documents), _read_valid_requests(extracts)
    )


def search_funding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise funding and organisations for the projects matching all terms of each request."""
    extracts = Extracts(spark, data_dir)
    get_postings = partial(postings_of, _read_documents(extracts))
    return facets.funding_summary(
        get_postings,
        participations_with_country(extracts),
        _read_valid_requests(extracts),
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top projects for each request, ranked by BM25 over title and abstract."""
    extracts = Extracts(spark, data_dir)
    return keywords.keyword_search(
        _build_corpus(extracts).keywords, _read_valid_requests(extracts)
    )


def typo_tolerant_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top projects for each request, using fuzzy and prefix keyword matching."""
    extracts = Extracts(spark, data_dir)
    return typos.typo_tolerant_search(
        _build_corpus(extracts).keywords, _read_valid_requests(extracts)
    )


def misspelt_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `typo_tolerant_search` on the keyword requests in ``misspelt_requests``."""
    extracts = Extracts(spark, data_dir)
    requests = extracts.read("misspelt_requests").withColumn("vector_only", lit(False))
    return typos.typo_tolerant_search(
        _build_corpus(extracts).keywords, valid_requests(requests)
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a filtered exact nearest-neighbour search for each request, by cosine similarity."""
    extracts = Extracts(spark, data_dir)
    return vectors.vector_search(
        _with_vectors(extracts, _read_documents(extracts)),
        _read_valid_requests(extracts),
    )


def vector_search_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact vector search with both the Euclidean distance and dot product metrics."""
    extracts = Extracts(spark, data_dir)
    documents = _with_vectors(extracts, _read_documents(extracts))
    requests = _read_valid_requests(extracts)
    hits = union_all(
        vectors.vector_search(documents, requests, metric).withColumn(
            "metric", lit(metric)
        )
        for metric in ("l2", "dotproduct")
    )
    return hits.select("request_id", "metric", "rank", "project_id", "similarity")


def approx_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an IVF index and run the filtered cosine searches against it."""
    extracts = Extracts(spark, data_dir)
    index = vectors.IvfIndex(spark, extracts.lake.search)
    index.build_for_search(_with_vectors(extracts, _read_documents(extracts)))
    return index.search(_read_valid_requests(extracts))


def vector_graph_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nearest-neighbour graph index and run the filtered cosine searches against it."""
    extracts = Extracts(spark, data_dir)
    index = GraphIndex(spark, extracts.lake.search)
    index.build(_with_vectors(extracts, _read_documents(extracts)), "project_id")
    return index.search(_read_valid_requests(extracts))


def vector_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an IVF index of the projects, upsert their updates, and search the updated index."""
    extracts = Extracts(spark, data_dir)
    collection = SearchCollection(spark, extracts.lake.search)
    collection.index(_read_documents(extracts))
    collection.build_vector_index()
    previous_docs = collection.documents.read()
    collection.index(
        materialize(updated_documents(extracts.records("project_updates")))
    )
    actions = embedding_actions(previous_docs, collection.documents.read()).select(
        "project_id", "action"
    )
    hits = collection.nearest(extracts.read("search_requests"))
    return hits.join(actions, "project_id").select(*hits.columns, "action")


def similar_projects(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` most similar other projects for each project with a valid embedding."""
    extracts = Extracts(spark, data_dir)
    valid_docs = _with_vectors(extracts, _read_documents(extracts)).filter(
        is_valid_vector(col("embedding"))
    )
    neighbours = find_all_neighbours(
        valid_docs.withColumnRenamed("project_id", "item_id"), top_k
    )
    return neighbours.toDF("project_id", "rank", "similar_id", "similarity")


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each request's keyword and vector hits into one ranking."""
    extracts = Extracts(spark, data_dir)
    return hybrid.hybrid_search(_build_corpus(extracts), _read_valid_requests(extracts))


def search_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title and abstract snippets for hybrid hits, with matching terms highlighted."""
    extracts = Extracts(spark, data_dir)
    return hybrid.search_highlights(
        _build_corpus(extracts), _read_valid_requests(extracts)
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each valid request in its own search mode, returning documents and highlights."""
    extracts = Extracts(spark, data_dir)
    return hybrid.search_hits(_build_corpus(extracts), _read_valid_requests(extracts))


def search_mode_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between vector, keyword and hybrid results for each request."""
    extracts = Extracts(spark, data_dir)
    return hybrid.mode_overlap(_build_corpus(extracts), _read_valid_requests(extracts))


def collection_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the projects, then search by query text without precomputed embeddings."""
    extracts = Extracts(spark, data_dir)
    collection = SearchCollection(spark, extracts.lake.search)
    collection.index(_read_documents(extracts))
    return collection.search(extracts.read("search_requests"))


def _read_valid_requests(extracts: Extracts) -> DataFrame:
    return valid_requests(extracts.read("search_requests"))


def _read_documents(extracts: Extracts) -> DataFrame:
    return build_search_documents(extracts["project"])


def _with_vectors(extracts: Extracts, documents: DataFrame) -> DataFrame:
    return documents.join(extracts.read("project_vectors"), "id")


def _build_corpus(extracts: Extracts) -> hybrid.Corpus:
    documents = materialize(_read_documents(extracts))
    return hybrid.Corpus(
        documents, _with_vectors(extracts, documents), KeywordIndex.of(documents)
    )
