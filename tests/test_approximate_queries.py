"""Test approximate and model-based queries against brute force, within their error bounds."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from grantlake.queries import reports, retrieval
from grantlake.queries.statements import render_statement, statement
from grantlake.search.keywords import keyword_search
from grantlake.search.requests import valid_requests
from tests.support import connect


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch(data_dir, sql):
    return connect(data_dir).sql(render_statement(sql)).fetchall()


def fetch_unit_vectors(data_dir, sql):
    """Run a (key, vector) query and return L2-normalized vectors by key, skipping invalid ones."""
    vectors = {
        key: np.array(values or [], float) for key, values in fetch(data_dir, sql)
    }
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if len(vector) == 384 and np.isfinite(vector).all() and vector.any()
    }


def fetch_merged_texts(data_dir):
    """Return each document's text by ID after upserting the updates."""
    sql = """SELECT id, $trim(joined)
        FROM (SELECT id, title || ' ' || abstract AS joined FROM search_upsert)"""
    return dict(fetch(data_dir, sql))


def fetch_document_unit_vectors(data_dir):
    sql = "SELECT project_id, embedding FROM search_documents JOIN project_vectors USING (id)"
    return fetch_unit_vectors(data_dir, sql)


def validate_ranked_similarities(hits_df, source_vectors, target_vectors):
    """Verify each hit's cosine similarity and rank, then return the similarities by source."""
    hits_by_source = defaultdict(list)
    for source, rank, target, similarity in sorted(map(tuple, hits_df.collect())):
        assert similarity == pytest.approx(
            source_vectors[source] @ target_vectors[target], abs=6e-7
        )
        hits_by_source[source].append((-similarity, target))
        assert rank == len(hits_by_source[source])
    assert all(hits == sorted(set(hits)) for hits in hits_by_source.values())
    return {
        source: [-value for value, _ in hits] for source, hits in hits_by_source.items()
    }


def recall(actual, expected):
    """Return the fraction of hits scoring at least the exact top-k cutoff. Counts must match."""
    assert {key: len(values) for key, values in actual.items()} == {
        key: len(values) for key, values in expected.items()
    }
    return np.mean(
        [value >= min(expected[key]) - 1e-6 for key in actual for value in actual[key]]
    )


def test_distinct_participants_are_within_five_percent(spark, folder):
    expected = fetch(
        folder,
        """SELECT program_code, year, count(DISTINCT organisation_id)
        FROM fact_funding_once JOIN project_programs USING (project_id) WHERE year IS NOT NULL
        GROUP BY GROUPING SETS ((program_code, year), (program_code))""",
    )
    actual = {
        row[:2]: row[2]
        for row in reports.approx_distinct_participants(spark, folder).collect()
    }
    assert actual == {row[:2]: pytest.approx(row[2], rel=0.05) for row in expected}


def test_quantiles_are_within_rank_error(spark, folder):
    sql = """SELECT country_key, list(ec_contribution ORDER BY ec_contribution)
        FROM fact_funding_once WHERE ec_contribution IS NOT NULL GROUP BY ALL"""
    contributions = dict(fetch(folder, sql))
    actual = reports.approx_contribution_quantiles(spark, folder).collect()
    assert {row.country_key: row.n for row in actual} == {
        key: len(values) for key, values in contributions.items()
    }
    for country, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate in contributions[country][max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize(
    "search", [retrieval.approx_vector_search, retrieval.vector_graph_search]
)
def test_approximate_search_meets_recall_threshold(spark, folder, search):
    hits_df = search(spark, folder)
    query_vectors = fetch_unit_vectors(
        folder, "SELECT request_id, target FROM valid_requests"
    )
    expected = dict(
        fetch(
            folder,
            "SELECT request_id, list(similarity) FROM vector_search GROUP BY ALL",
        )
    )
    assert (
        recall(
            validate_ranked_similarities(
                hits_df, query_vectors, fetch_document_unit_vectors(folder)
            ),
            expected,
        )
        >= 0.9
    )
    eligible_pairs = set(
        fetch(folder, "SELECT request_id, project_id FROM passing_documents")
    )
    assert {
        (row.request_id, row.project_id) for row in hits_df.collect()
    } <= eligible_pairs


def test_similar_projects_meets_recall_threshold(spark, folder):
    hits_df = retrieval.similar_projects(spark, folder)
    vectors = fetch_document_unit_vectors(folder)
    matrix = np.array(list(vectors.values()))
    expected = {key: np.sort(matrix @ vector)[-6:-1] for key, vector in vectors.items()}
    assert (
        recall(validate_ranked_similarities(hits_df, vectors, vectors), expected) >= 0.9
    )
    assert hits_df.filter("project_id = similar_id").isEmpty()


def test_misspelt_search_returns_documents_with_corrected_terms(spark, data_dir):
    hits = retrieval.misspelt_search(spark, data_dir).collect()
    tokens = dict(
        fetch(data_dir, "SELECT project_id, $tokens(search_text) FROM search_documents")
    )
    assert all(set(hit[-1]) <= set(tokens[hit.project_id]) for hit in hits)
    [(request_count,)] = fetch(data_dir, "SELECT count(*) FROM misspelt_requests")
    assert len({hit.request_id for hit in hits}) > request_count / 2


def test_collection_search_includes_and_highlights_top_keyword_hits(spark, data_dir):
    hits = retrieval.collection_search(spark, data_dir).collect()
    hits_by_key = {(row.request_id, row.project_id): row for row in hits}
    top_keyword_hits_sql = """SELECT request_id, project_id, terms
        FROM keyword_search JOIN valid_requests USING (request_id)
        WHERE rank = 1 AND k >= 2 AND NOT vector_only"""
    for request_id, project_id, terms in fetch(data_dir, top_keyword_hits_sql):
        highlighted = re.findall(
            "<mark>(.*?)</mark>",
            " ".join(hits_by_key[request_id, project_id].highlights.values()),
        )
        assert highlighted and {word.lower() for word in highlighted} <= set(terms)
