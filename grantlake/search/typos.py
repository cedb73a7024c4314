"""Typo-tolerant keyword search with fuzzy and prefix matching.

Query words are matched to the vocabulary with equi-joins. Each term is split into three segments,
and two edits must leave one of them intact at nearly the same offset in the word (Li et al., 2011).
This finds every term within the edit distance limit without a cross join against the vocabulary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    exists,
    explode,
    greatest,
    left,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
)

from grantlake.functions.text import tokens
from grantlake.operators.joins import lookup_join
from grantlake.operators.partitioning import repartition_by_key
from grantlake.search.keywords import (
    SCORE_DECIMALS,
    KeywordIndex,
    document_frequencies,
    fetch_postings,
)
from grantlake.search.requests import (
    FILTER_COLUMNS,
    top_k_hits,
    passes_filter,
    query_terms,
)
from grantlake.sources.scratch import materialize

# Minimum word lengths at which one and two typos are allowed.
ONE_TYPO_MIN_LENGTH = 4
TWO_TYPOS_MIN_LENGTH = 7

# Maximum number of leading characters used as the join key for prefix matching.
PREFIX_LENGTH = 3

MAX_TYPOS = 2
SEGMENTS = MAX_TYPOS + 1

# Multiplier applied to a term's score for each typo or prefix completion.
TYPO_DISCOUNT = 0.5


def typo_tolerant_search(index: KeywordIndex, requests: DataFrame) -> DataFrame:
    """Return the top ``k`` documents per valid request by BM25 over its expanded query words.

    A word expands to the terms at the smallest edit distance, so an in-vocabulary word expands only
    to itself. The last word also expands to the terms that start with it. A document is scored on
    the best expansion of each word; ``matched_terms`` lists these expansions and ``corrections``
    sums their costs.
    """
    last_word = try_element_at(tokens(col("q")), lit(-1))
    query_words = (
        requests.withColumn("last_word", last_word)
        .select(
            "request_id",
            "k",
            *FILTER_COLUMNS,
            "last_word",
            explode(query_terms()).alias("word")
        )
        .withColumn("is_last", col("word") == col("last_word"))
        .drop("last_word")
    )
    vocabulary = materialize(document_frequencies(index.postings))
    expansions = materialize(
        expand_query_words(query_words.select("word", "is_last").distinct(), vocabulary)
    )
    # Use the highest document frequency among a word's expansions for all of them. Otherwise a rare
    # misspelling in the documents would outrank the intended word.
    max_doc_freqs = expansions.groupBy("word", "is_last").agg(
        F.max("doc_count").alias("doc_count")
    )
    terms = lookup_join(
        expansions.drop("doc_count"), [max_doc_freqs, query_words], ["word", "is_last"]
    )
    postings = repartition_by_key(
        fetch_postings(index.source, expansions), "project_id"
    )
    score = index.term_score() * F.pow(lit(TYPO_DISCOUNT), "cost")
    scored = (
        lookup_join(postings, terms, "term")
        .filter(passes_filter())
        .groupBy("request_id", "k", "project_id", "word")
        .agg(F.max(struct(score.alias("score"), "term", "cost")).alias("best"))
        .groupBy("request_id", "k", "project_id")
        .agg(
            F.round(F.sum("best.score"), SCORE_DECIMALS).alias("score"),
            F.sum("best.cost").cast("int").alias("corrections"),
            sort_array(collect_set("best.term")).alias("matched_terms"),
        )
    )
    return top_k_hits(scored, ["corrections", "matched_terms"])


def expand_query_words(query_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Expand each ``word`` to its fuzzy and prefix matches, with ``doc_count`` and ``cost``."""
    word_window = Window.partitionBy("word", "is_last")
    closest_matches = (
        _fuzzy_matches(query_words, vocabulary)
        .withColumn("least", F.min("cost").over(word_window))
        .filter(col("cost") == col("least"))
        .drop("least")
    )
    return (
        closest_matches.unionByName(
            _prefix_matches(query_words.filter("is_last"), vocabulary)
        )
        .groupBy("word", "is_last", "term", "doc_count")
        .agg(F.min("cost").alias("cost"))
    )


def _fuzzy_matches(query_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    term_length = col("length")
    allowed_edits = col("allowed")
    segment = col("segment")
    segment_start = (segment * term_length / SEGMENTS).cast("int")
    segment_length = ((segment + 1) * term_length / SEGMENTS).cast(
        "int"
    ) - segment_start
    segment_indices = explode(sequence(lit(0), lit(SEGMENTS - 1)))

    term_segments = (
        vocabulary.withColumns({"length": F.length("term"), "segment": segment_indices})
        .filter(segment_length > 0)
        .withColumn("piece", substr("term", segment_start + 1, segment_length))
    )
    word_length = F.length("word")
    edit_budget = (word_length >= ONE_TYPO_MIN_LENGTH).cast("int") + (
        word_length >= TWO_TYPOS_MIN_LENGTH
    ).cast("int")
    word_segments = (
        query_words.withColumn("allowed", edit_budget)
        .withColumn(
            "length",
            explode(sequence(word_length - allowed_edits, word_length + allowed_edits)),
        )
        .withColumn("segment", segment_indices)
        .withColumn(
            "at",
            explode(
                sequence(
                    greatest(segment_start - allowed_edits, lit(0)),
                    segment_start + allowed_edits,
                )
            ),
        )
        .withColumn("piece", substr("word", col("at") + 1, segment_length))
        .drop("at")
        .distinct()
    )
    return (
        lookup_join(term_segments, word_segments, ["length", "segment", "piece"])
        .withColumn("cost", _edit_distance(col("word"), col("term")))
        .filter(col("cost").between(0, allowed_edits))
        .select("word", "is_last", "term", "doc_count", "cost")
        .distinct()
    )


def _prefix_matches(query_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    word_prefixes = query_words.withColumn("stem", left("word", lit(PREFIX_LENGTH)))
    prefixes = array(
        *(left("term", lit(length)) for length in range(1, PREFIX_LENGTH + 1))
    )
    term_prefixes = vocabulary.withColumn("stem", explode(array_distinct(prefixes)))
    completions = lookup_join(term_prefixes, word_prefixes, "stem").filter(
        col("term").startswith(col("word"))
    )
    return completions.select(
        "word", "is_last", "term", "doc_count", lit(1).alias("cost")
    )


def _edit_distance(word: Column, term: Column) -> Column:
    """Return the Levenshtein distance, or -1 if it exceeds `MAX_TYPOS`.

    An adjacent transposition counts as one edit when it is the only difference.
    """
    distance = levenshtein(word, term, MAX_TYPOS)
    is_transposition = exists(
        sequence(lit(1), F.length(word)),
        lambda pos: overlay(word, reverse(substr(word, pos, lit(2))), pos) == term,
    )
    return when((distance == 2) & is_transposition, 1).otherwise(distance)
