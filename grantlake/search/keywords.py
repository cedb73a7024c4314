"""An inverted index over titles and abstracts, and BM25 ranking (Robertson and Zaragoza, 2009)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    log1p,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from grantlake.functions.text import tokens, words
from grantlake.operators.columns import with_columns_no_inline
from grantlake.operators.joins import lookup_join
from grantlake.operators.partitioning import repartition_by_key
from grantlake.search.requests import (
    FILTER_COLUMNS,
    top_k_hits,
    passes_filter,
    query_terms,
)
from grantlake.sources.scratch import materialize
from grantlake.sources.tables import Table

# BM25 parameters: term frequency saturation (K1) and document length normalisation (B).
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6

# Up to this many query terms are pushed down as an IN filter, so Parquet skips most of the index.
MAX_PUSHED_TERMS = 2000

# Document columns denormalised onto every posting so that filtering needs no join.
DOCUMENT_METADATA_COLUMNS = ("project_id", "country", "year")

POSTINGS_SCHEMA = "term string, project_id bigint, country string, year int, doc_length bigint, term_count bigint"

# Returns the postings for the given terms, or all postings when passed None.
PostingsSource = Callable[[list[str] | None], DataFrame]


def postings_of(
    documents: DataFrame,
    terms: list[str] | None = None,
    carried: Sequence[str] = DOCUMENT_METADATA_COLUMNS,
) -> DataFrame:
    """Build one posting per document and ``term``, with its ``term_count`` and ``doc_length``."""
    return _build_index_entries(documents, terms, carried).filter(
        col("term").isNotNull()
    )


def fetch_postings(postings_source: PostingsSource, terms: DataFrame) -> DataFrame:
    """Fetch and materialize the postings for the values in the ``term`` column of ``terms``."""
    distinct_terms = terms.select("term").distinct()
    collected_terms = [row.term for row in distinct_terms.take(MAX_PUSHED_TERMS + 1)]
    if len(collected_terms) <= MAX_PUSHED_TERMS:
        return materialize(postings_source(collected_terms))
    return materialize(
        lookup_join(postings_source(None), distinct_terms, "term", "left_semi")
    )


def document_frequencies(postings: DataFrame) -> DataFrame:
    """Count the documents that contain each term."""
    return postings.groupBy("term").agg(count("*").alias("doc_count"))


def request_terms(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per distinct query term.

    Rows keep the request's filter columns, and ``terms`` holds its number of distinct terms.
    """
    tokenized = requests.withColumn("tokens", query_terms()).withColumn(
        "terms", size("tokens")
    )
    return tokenized.select(
        "request_id", "k", *FILTER_COLUMNS, "terms", explode("tokens").alias("term")
    )


@dataclass(frozen=True)
class KeywordIndex:
    """Postings and corpus-wide statistics. The statistics include documents with no tokens."""

    source: PostingsSource
    documents: int
    total_length: int

    @classmethod
    def of(cls, documents: DataFrame) -> Self:
        """Create a non-persistent index that builds postings on demand for the queried terms."""
        document_count, total_length = documents.agg(
            count("*"), F.sum(size(words(_document_text())))
        ).first()
        return cls(partial(postings_of, documents), document_count, total_length or 0)

    @property
    def postings(self) -> DataFrame:
        """All postings in the index."""
        return self.source(None)

    @property
    def mean_length(self) -> float:
        """The mean number of tokens in a document."""
        return self.total_length / self.documents if self.documents else 0.0

    def term_score(self) -> Column:
        """Return a posting's contribution to the BM25 score, given its term's ``doc_count``."""
        doc_freq = col("doc_count")
        term_freq = col("term_count")
        idf = log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5))
        length_ratio = try_divide("doc_length", lit(self.mean_length))
        return (
            idf * term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * length_ratio))
        )


class StoredKeywordIndex:
    """A table-backed keyword index, updated incrementally from changed documents.

    Every document also has a marker row with a null term. It stores the document length and
    ensures that an upsert replaces the old postings even when the new text has no tokens.
    """

    def __init__(self, spark: SparkSession, path: str, at: int | None = None):
        self.table = Table(spark, path, POSTINGS_SCHEMA, at)

    def load(self) -> KeywordIndex:
        """Load the current index, or an empty one if the table has never been written."""
        version = self.table.version()
        postings = self.table.read(version).filter(col("term").isNotNull())

        def read_postings(terms: list[str] | None) -> DataFrame:
            return (
                postings if terms is None else postings.filter(col("term").isin(terms))
            )

        metadata = version.notes
        return KeywordIndex(
            read_postings, metadata.get("documents", 0), metadata.get("total_length", 0)
        )

    def update(self, documents: DataFrame) -> KeywordIndex:
        """Upsert new and changed documents, writing postings and statistics in one commit."""
        current_index = self.load()
        markers = self.table.read().filter(col("term").isNull())
        replaced_markers = markers.join(
            documents.select("project_id"), "project_id", "left_semi"
        )
        added_stats = documents.select(
            lit(1).alias("count"), size(words(_document_text())).alias("length")
        )
        deltas = added_stats.union(replaced_markers.select(lit(-1), -col("doc_length")))
        count_delta, length_delta = deltas.agg(F.sum("count"), F.sum("length")).first()
        updated_index = replace(
            current_index,
            documents=current_index.documents + (count_delta or 0),
            total_length=current_index.total_length + (length_delta or 0),
        )
        metadata = {
            name: getattr(updated_index, name)
            for name in ("documents", "total_length", "mean_length")
        }
        entries = _build_index_entries(
            documents, None, DOCUMENT_METADATA_COLUMNS
        ).sortWithinPartitions("term")
        self.table.upsert(entries, ["project_id"], metadata)
        return self.load()


def keyword_search(index: KeywordIndex, requests: DataFrame) -> DataFrame:
    """Return the top ``k`` documents by BM25 for each valid request, matching any query term."""
    terms = request_terms(requests)
    postings = fetch_postings(index.source, terms)
    # Partition by document so that each task can sum scores and prune to the top hits locally.
    return top_k_hits(
        lookup_join(
            repartition_by_key(postings, "project_id"),
            [document_frequencies(postings), terms],
            "term",
        )
        .filter(passes_filter())
        .groupBy("request_id", "k", "project_id")
        .agg(F.round(F.sum(index.term_score()), SCORE_DECIMALS).alias("score"))
    )


def matching_documents(
    postings_source: PostingsSource, requests: DataFrame
) -> DataFrame:
    """Return the documents that pass each request's filter and contain any of its terms.

    ``has_all`` flags the documents that contain every term.
    """
    terms = request_terms(requests)
    postings = repartition_by_key(fetch_postings(postings_source, terms), "project_id")
    return (
        lookup_join(postings, terms, "term")
        .filter(passes_filter())
        .groupBy("request_id", "project_id", "country", "year")
        .agg((count("*") == F.max("terms")).alias("has_all"))
    )


def term_changes(old_index: KeywordIndex, new_index: KeywordIndex) -> DataFrame:
    """Return the old and new document frequency and new occurrence count of every term."""
    is_after = col("is_after")
    return (
        old_index.postings.withColumn("is_after", lit(False))
        .unionByName(new_index.postings.withColumn("is_after", lit(True)))
        .groupBy("term")
        .agg(
            count_if(~is_after).alias("docs_before"),
            count_if(is_after).alias("docs_after"),
            F.sum(when(is_after, col("term_count")).otherwise(0)).alias(
                "occurrences_after"
            ),
        )
    )


def _build_index_entries(
    documents: DataFrame, terms: list[str] | None, carried: Sequence[str]
) -> DataFrame:
    """Build a null-term marker row for each document, followed by its postings.

    Term counts come from run-length encoding each document's sorted tokens, avoiding a shuffle.
    """
    all_tokens, sorted_tokens, run_index, run_end = map(
        col, ("tokens", "ordered", "run", "end")
    )

    def is_run_end(at: Column) -> Column:
        return (at == 0) | ~get(sorted_tokens, at).eqNullSafe(
            get(sorted_tokens, at - 1)
        )

    selected_tokens = (
        all_tokens
        if terms is None
        else F.filter(all_tokens, lambda token: token.isin(terms))
    )
    tokenized = with_columns_no_inline(
        documents,
        tokens=tokens(_document_text()),
        ordered=sort_array(selected_tokens),
        ends=F.filter(sequence(lit(0), size(sorted_tokens)), is_run_end),
    )
    return tokenized.select("*", posexplode("ends").alias("run", "end")).select(
        get(sorted_tokens, run_end - 1).alias("term"),
        *carried,
        size(all_tokens).cast("bigint").alias("doc_length"),
        (run_end - get("ends", run_index - 1)).cast("bigint").alias("term_count"),
    )


def _document_text() -> Column:
    return concat_ws(" ", "title", "abstract")
