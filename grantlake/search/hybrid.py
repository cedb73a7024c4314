"""End-to-end hybrid search: vector and keyword retrieval, rank fusion and highlighting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    transform,
    when,
)

from grantlake.functions.snippets import snippet
from grantlake.functions.vectors import DIMS
from grantlake.operators.concurrency import run_concurrently
from grantlake.search.documents import DOCUMENT_COLUMNS
from grantlake.search.keywords import KeywordIndex, keyword_search
from grantlake.search.requests import top_k_hits, query_terms
from grantlake.search.vectors import IvfIndex, vector_search
from grantlake.sources.scratch import materialize

# Rank constant for reciprocal rank fusion (Cormack et al., 2009).
RRF_RANK_CONSTANT = 60
RRF_SCORE_DECIMALS = 9

HIGHLIGHTED_FIELDS = ("title", "abstract")


@dataclass(frozen=True)
class Corpus:
    """Search inputs: the documents, the same rows with an ``embedding``, and a keyword index."""

    documents: DataFrame
    vectors: DataFrame
    keywords: KeywordIndex
    metric: str = "cosine"
    dims: int = DIMS
    cells: IvfIndex | None = None

    def nearest(self, requests: DataFrame) -> DataFrame:
        """Return vector hits from the IVF index if available (cosine only), or by exact search."""
        if self.cells and self.metric == "cosine":
            return self.cells.search(requests)
        return vector_search(self.vectors, requests, self.metric, self.dims)


def candidate_ranks(
    corpus: Corpus, requests: DataFrame, keyword_requests: DataFrame
) -> DataFrame:
    """Fuse the vector hits for ``requests`` with the keyword hits for ``keyword_requests``.

    Returns one row per request and document, with both ranks and the fused ``score``. A rank is
    null if that search did not return the document.
    """
    vector_hits, keyword_hits = run_concurrently(
        requests.sparkSession,
        lambda: materialize(corpus.nearest(requests)),
        lambda: materialize(
            keyword_search(corpus.keywords, keyword_requests).drop("score")
        ),
    )
    vector_hits = vector_hits.withColumn("vector_rank", col("rank"))
    keyword_hits = keyword_hits.withColumn("keyword_rank", col("rank"))
    return (
        vector_hits.unionByName(keyword_hits, allowMissingColumns=True)
        .groupBy("request_id", "project_id")
        .agg(
            F.round(
                F.sum(1 / (RRF_RANK_CONSTANT + col("rank"))), RRF_SCORE_DECIMALS
            ).alias("score"),
            *(
                F.max(name).alias(name)
                for name in ("vector_rank", "keyword_rank", "similarity")
            ),
        )
        .join(requests.select("request_id", "k"), "request_id")
    )


def hybrid_search(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return the top ``k`` documents per valid request, fusing its vector and keyword rankings."""
    candidates = candidate_ranks(corpus, requests, requests)
    return top_k_hits(candidates, ["vector_rank", "keyword_rank", "similarity"])


def search_hits(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return ranked documents with ``highlights`` for each valid request, using its search mode.

    Fusing a single ranking preserves its order, so vector-only requests just skip keyword search.
    """
    candidates = candidate_ranks(corpus, requests, requests.filter(~col("vector_only")))
    terms = when(~col("vector_only"), query_terms()).alias("terms")
    hits = materialize(
        top_k_hits(candidates, ["similarity"]).join(
            requests.select("request_id", terms), "request_id"
        )
    )
    snippets = map_from_arrays(
        lit(list(HIGHLIGHTED_FIELDS)),
        transform(array(*HIGHLIGHTED_FIELDS), lambda text: snippet(text, col("terms"))),
    )
    highlights = map_filter(snippets, lambda _, text: text.isNotNull()).alias(
        "highlights"
    )
    return hits.join(corpus.documents, "project_id").select(
        "request_id", "rank", *DOCUMENT_COLUMNS, "similarity", highlights
    )


def search_highlights(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return one ``snippet`` row per hybrid hit and field that contains a query term."""
    hits = search_hits(corpus, requests.filter(~col("vector_only")))
    return hits.select(
        "request_id", "project_id", explode("highlights").alias("field", "snippet")
    )


def mode_overlap(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Report the overlap between the vector, keyword and hybrid hits of each valid request."""
    candidates = candidate_ranks(corpus, requests, requests)
    is_shared_hit = col("vector_rank").isNotNull() & col("keyword_rank").isNotNull()
    candidate_stats = candidates.groupBy("request_id").agg(
        count("vector_rank").cast("int").alias("vector_hits"),
        count("keyword_rank").cast("int").alias("keyword_hits"),
        count_if(is_shared_hit).cast("int").alias("shared_hits"),
        avg(is_shared_hit.cast("int")).alias("overlap"),
    )
    hybrid_stats = (
        top_k_hits(candidates, ["vector_rank", "keyword_rank"])
        .groupBy("request_id")
        .agg(
            count("vector_rank").cast("int").alias("hybrid_vector_hits"),
            count("keyword_rank").cast("int").alias("hybrid_keyword_hits"),
        )
    )
    report = requests.select("request_id").join(
        candidate_stats.join(hybrid_stats, "request_id"), "request_id", "left"
    )
    return report.fillna(0, [name for name in report.columns if name.endswith("_hits")])
