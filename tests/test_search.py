"""Tests for the keyword index, typo-tolerant search, semantic model and text classifier."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, transform, when

from grantlake.search import classifier
from grantlake.search.documents import with_search_text
from grantlake.search.keywords import (
    MAX_PUSHED_TERMS,
    KeywordIndex,
    StoredKeywordIndex,
    keyword_search,
)
from grantlake.search.requests import REQUEST_SCHEMA, valid_requests
from grantlake.search.semantic import fit_model, load_model, save_model
from grantlake.search.typos import typo_tolerant_search, expand_query_words
from grantlake.sources.tables import Table
from tests.support import rows

CORPUS = {
    1: "Offshore wind turbines",
    2: "Solar photovoltaic cells",
    3: "Wind and solar storage",
    4: "Ocean photosynthesis",
    5: "",
}


@pytest.fixture
def documents(frame):
    def make_documents(titles, country="DE"):
        data = [
            (str(key), key, title, "", country, 2020) for key, title in titles.items()
        ]
        schema = "id string, project_id bigint, title string, abstract string, country string, year int"
        return frame(schema, *data)

    return make_documents


@pytest.fixture
def requests(frame):
    return lambda *queries: frame(
        REQUEST_SCHEMA,
        *((request_id, q, *[None] * 5) for request_id, q in enumerate(queries)),
    )


def test_incremental_index_update_matches_full_rebuild(spark, tmp_path, documents):
    stored_index = StoredKeywordIndex(spark, str(tmp_path))
    changes = {1: "?!", 5: "wind wind", 6: "Tidal"}
    rebuilt = KeywordIndex.of(documents(CORPUS | changes))
    stored_index.update(documents(CORPUS))
    for _ in range(2):
        updated = stored_index.update(documents(changes))
        assert rows(updated.postings, *rebuilt.postings.columns) == rows(
            rebuilt.postings
        )
        assert (updated.documents, updated.mean_length) == (6, rebuilt.mean_length)


def test_term_filter_is_pushed_down_to_stored_index_scan(
    spark, tmp_path, documents, capsys
):
    index = StoredKeywordIndex(spark, str(tmp_path)).update(documents(CORPUS))
    index.source(["wind"]).explain("formatted")
    assert "EqualTo(term,wind)" in capsys.readouterr().out


def test_query_exceeding_pushdown_limit_searches_all_terms(documents, requests):
    unknown_terms = " ".join(f"w{i}" for i in range(MAX_PUSHED_TERMS))
    index = KeywordIndex.of(documents(CORPUS))
    hits = [
        keyword_search(index, valid_requests(requests(q)))
        for q in ("solar", f"{unknown_terms} solar")
    ]
    assert rows(hits[0]) == rows(hits[1]) != []


def test_long_document_is_indexed_without_truncation(documents, requests):
    text = " ".join(f"w{i % 100_000}" for i in range(500_000))
    index = KeywordIndex.of(documents({1: f"{text} finale", 2: "other"}).repartition(2))
    assert rows(index.postings.groupBy("doc_length", "term_count").count()) == [
        (1, 1, 1),
        (500_001, 1, 1),
        (500_001, 5, 100_000),
    ]
    assert rows(
        keyword_search(index, valid_requests(requests("Finale"))), "project_id"
    ) == [(1,)]


def test_search_matches_misspellings_and_prefixes(documents, requests):
    # The misspellings are synthetic test data.
    requests_df = requests(
        "ofshore turbnes", "sloar storage", "ocean photos", "cels", "sun", "photo xyz"
    )
    hits_df = typo_tolerant_search(
        KeywordIndex.of(documents(CORPUS)), valid_requests(requests_df)
    )
    assert rows(hits_df.filter("rank = 1").drop("rank", "score")) == [
        (0, 1, 2, ["offshore", "turbines"]),
        (1, 3, 1, ["solar", "storage"]),
        (2, 4, 1, ["ocean", "photosynthesis"]),
        (3, 2, 1, ["cells"]),
    ]


def test_last_word_of_one_or_two_letters_is_prefix_matched(documents, requests):
    requests_df = valid_requests(requests("o", "Ph", "wind s", "s wind"))
    hits_df = typo_tolerant_search(KeywordIndex.of(documents(CORPUS)), requests_df)
    assert rows(hits_df, "request_id", "project_id", "matched_terms") == [
        (0, 1, ["offshore"]),
        (0, 4, ["ocean"]),
        (1, 2, ["photovoltaic"]),
        (1, 4, ["photosynthesis"]),
        (2, 1, ["wind"]),
        (2, 2, ["solar"]),
        (2, 3, ["storage", "wind"]),
        (3, 1, ["wind"]),
        (3, 3, ["wind"]),
    ]


def test_ranking_without_typos_matches_keyword_search(documents, requests):
    index = KeywordIndex.of(documents(CORPUS))
    requests_df = valid_requests(requests("Wind solar", "ocean", ""))
    expected_df = keyword_search(index, requests_df)
    assert rows(typo_tolerant_search(index, requests_df), *expected_df.columns) == rows(
        expected_df
    )


def typo_distance(word, term):
    transpositions = {
        word[:i] + word[i : i + 2][::-1] + word[i + 2 :] for i in range(len(word))
    }
    costs = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev, costs = costs, [i]
        for j, term_char in enumerate(term):
            costs.append(
                min(prev[j] + (word_char != term_char), prev[j + 1] + 1, costs[-1] + 1)
            )
    return min(costs[-1], 1) if term in transpositions else costs[-1]


def test_query_expansion_finds_all_closest_terms_within_max_edit_distance(frame):
    rng = random.Random(0)
    words, terms = (
        {"".join(rng.choices("aбc", k=rng.randint(1, 10))) for _ in range(count)}
        for count in (200, 400)
    )
    expected = []
    for word in words:
        costs = {term: typo_distance(word, term) for term in terms}
        min_cost = min(*costs.values(), (len(word) >= 4) + (len(word) >= 7))
        expected += [
            (word, term, cost) for term, cost in costs.items() if cost == min_cost
        ]
    expanded_df = expand_query_words(
        frame("word string, is_last boolean", *((word, False) for word in words)),
        frame("term string, doc_count bigint", *((term, 1) for term in terms)),
    )
    assert rows(expanded_df, "word", "term", "cost") == sorted(expected)


def test_saved_semantic_model_embeds_cooccurring_words_similarly(
    spark, tmp_path, documents
):
    titles = [
        "wind turbine",
        "wind blade",
        "turbine blade",
        "ocean algae",
        "algae reef",
        "reef ocean",
    ]
    model = fit_model(with_search_text(documents(dict(enumerate(titles * 3)))), dims=8)
    save_model(model, Table(spark, str(tmp_path)))
    loaded = load_model(Table(spark, str(tmp_path)))
    assert loaded.name == model.name
    queries_df = documents(dict(enumerate(["wind", "WIND!", "blade", "reef", "sun"])))
    vectors = rows(queries_df, "project_id", loaded.embed(col("title")))
    wind, wind_upper, blade, reef, unknown = (np.array(vector) for _, vector in vectors)
    assert wind @ blade > wind @ reef + 0.3
    assert np.array_equal(wind, wind_upper) and not unknown.any()


def test_semantic_model_embeds_every_word_of_large_vocabulary(spark):
    texts_df = spark.range(0, 50_000, 1, 4).selectExpr("'w' || id AS search_text")
    squares = transform(
        fit_model(texts_df, dims=8).embed(col("search_text")), lambda x: x * x
    )
    squared_norm = aggregate(squares, lit(0.0), lambda acc, x: acc + x)
    assert texts_df.agg(F.min(squared_norm)).first()[0] == pytest.approx(1, abs=1e-5)


def test_classifier_falls_back_to_majority_class(documents):
    label = when(col("project_id") == 4, "sea").otherwise("energy")
    model = classifier.train(documents(CORPUS).withColumn("label", label))
    unseen_df = documents({1: "OCEAN floor", 2: "wind", 3: "nothing known", 4: ""})
    assert rows(classifier.predict(model, unseen_df), "project_id", "predicted") == [
        (1, "sea"),
        *((key, "energy") for key in (2, 3, 4)),
    ]
    assert (
        rows(classifier.predict(model.limit(0), unseen_df), "predicted")
        == [(None,)] * 4
    )
