from collections import Counter

import pytest

import corpus_pipeline
from grantlake.llm.queries import MIX_EXPONENT
from grantlake.sources.scratch import materialize
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import rows

STAGES = dict(corpus_pipeline.STAGES)


def max_size_without_upsampling(docs_df, column):
    token_counts = Counter()
    for group, text in rows(docs_df, column, "text"):
        token_counts[group] += len(text.split())
    shares = [n / token_counts.total() for n in token_counts.values()]
    return min(shares) ** (1 - MIX_EXPONENT) * sum(
        share**MIX_EXPONENT for share in shares
    )


def test_mixing_keeps_all_rows_for_single_source_and_language(spark, data_dir, table):
    docs_df = (
        table("documents")
        .filter("lang = 'en'")
        .selectExpr("doc_id", "text", "'a' AS source")
    )
    sampled_ids = rows(STAGES["mixing"](spark, docs_df, data_dir), "doc_id")
    assert sampled_ids and sampled_ids == rows(docs_df, "doc_id")


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, table, monkeypatch
):
    results = []

    def materialize_spy(docs_df):
        results.append(materialize(docs_df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    chunks_df = corpus_pipeline.run(spark, data_dir)
    assert all(df.dtypes == table("documents").dtypes for df in results[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        dict(rows(df, "doc_id", "text")) for df in results[:-1]
    )

    labels = rows(table("labels"), "doc_id", "quality")
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels
    ) > 0.98 * len(labels)
    assert set(exact_deduped) == set(
        {text: doc_id for doc_id, text in filtered.items()}.values()
    )
    assert set(near_deduped) == {
        root for *_, root in reference_duplicate_groups(exact_deduped.items(), radius=2)
    }
    assert mixed.items() < near_deduped.items() and len(mixed) == results[3].count()
    before, after = (
        sum(len(text.split()) for text in docs.values())
        for docs in (near_deduped, mixed)
    )
    max_fraction = min(
        max_size_without_upsampling(results[2], column) for column in ("lang", "source")
    )
    assert after / before == pytest.approx(max_fraction, abs=0.06)
    assert {doc_id for (doc_id,) in rows(chunks_df, "doc_id")} == set(mixed)


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, odd_documents, name
):
    result_df = STAGES[name](spark, odd_documents, data_dir)
    assert rows(result_df)
    assert name == "packing" or result_df.dtypes == odd_documents.dtypes
    assert STAGES[name](spark, odd_documents.limit(0), data_dir).isEmpty()
