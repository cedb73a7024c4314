from pyspark.sql.functions import col

from grantlake.llm import key_filter, queries
from grantlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import edge_case_rows
from tests.support import assert_same_result, physical_plan, rows


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    result = queries.exact_duplicates(spark, data_dir)
    assert not any(node in physical_plan(result) for node in ("Python", "Arrow", "RDD"))
    assert_same_result(result, data_dir, queries.EXACT_DUPLICATES_SQL)


def test_groups_edge_case_rows_by_text(odd_documents, no_broadcast):
    expected = []
    for doc_id, text, *_ in edge_case_rows():
        ids = [row[0] for row in edge_case_rows() if (row[1] or "") == (text or "")]
        keep_id = max((dup_id for dup_id in ids if dup_id is not None), default=None)
        expected.append((doc_id, keep_id, len(ids), doc_id == keep_id))
    assert sorted(rows(find_exact_duplicates(odd_documents)), key=str) == sorted(
        expected, key=str
    )


def test_distinguishes_texts_with_same_length_and_prefix(documents):
    prefix = "x" * 100
    docs = documents(
        (1, prefix + "a"), (2, prefix + "b"), (3, prefix + "a"), (4, "y" * 101)
    )
    assert rows(find_exact_duplicates(docs), "doc_id", "keep_id") == [
        (1, 3),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_full_row_per_text(odd_documents):
    deduplicated = drop_exact_duplicates(odd_documents)
    assert deduplicated.dtypes == odd_documents.dtypes
    assert [row[0] for row in rows(deduplicated, "doc_id")] == [
        -(2**62),
        2,
        3,
        5,
        6,
        6,
        8,
        9,
        10,
        None,
    ]


def test_empty_input_returns_no_duplicates(documents):
    assert find_exact_duplicates(documents()).isEmpty()


def test_undersized_key_filter_preserves_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "FILTER_BITS", 128)
    unmatched, candidates = key_filter.split_by_key(
        spark.range(500), col("id"), spark.range(60)
    )
    unmatched = rows(unmatched)
    candidates = rows(candidates)
    assert sorted(unmatched + candidates) == [(i,) for i in range(500)]
    assert min(unmatched) >= (60,) and len(candidates) > 60
