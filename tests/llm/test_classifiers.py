import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from grantlake.llm import queries
from grantlake.llm.labelled import sample_labelled_texts
from grantlake.llm.quality import (
    FourierFeatures,
    QualityModel,
    fit_isotonic,
    statistics,
)
from grantlake.llm.toxicity import ToxicityModel
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import physical_plan, rows

LABEL_SCHEMA = "doc_id bigint, label int"

# Synthetic stand-in for a toxic word.
INSULT = "grzwumph"


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.3), (queries.quality_scores, "quality", 0.7)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, table, tmp_path, query, label, threshold
):
    table("documents").write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(queries.is_held_out(), 1 - col(label)).otherwise(col(label))
    table("labels").withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = query(spark, data_dir)
    assert "Exchange" not in physical_plan(result)
    scores = rows(result)
    flipped_scores = rows(query(spark, str(tmp_path)))
    assert [row[2] for row in flipped_scores] == pytest.approx(
        [row[2] for row in scores], abs=1e-4
    )
    assert len(scores) == table("documents").count()
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    true_labels = dict(rows(table("labels"), "doc_id", label))
    for value in (0, 1):
        is_correct = [
            row[3] == value
            for row in scores
            if row[1] and true_labels.get(row[0]) == value
        ]
        assert np.mean(is_correct) >= 0.85


def test_detects_insult_variants_and_insults_late_in_long_text(documents, frame):
    train_rows = [
        (i, f"{generate_text(i)} {INSULT * (i % 4 == 0)} {generate_text(-i)}")
        for i in range(80)
    ]
    labels = frame(LABEL_SCHEMA, *((i, int(i % 4 == 0)) for i in range(80)))
    model = ToxicityModel.fit(documents(*train_rows), labels)
    long_text = generate_text("long", 200_000)
    toxic_suffix = f" {INSULT} {generate_text(0, 9)}" * 2000
    texts = [
        None,
        "",
        long_text,
        long_text + toxic_suffix,
        f"{generate_text(99)} {INSULT.upper()}ED!",
    ]
    scores = rows(documents(*enumerate(texts)), "doc_id", model.score("text"))
    assert [score >= 0.3 for _, score in scores] == [False, False, False, True, True]


@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
def test_scores_every_row_with_edge_case_documents_and_labels(
    model, odd_documents, frame
):
    labels = frame(
        LABEL_SCHEMA,
        (1, 0),
        (2, None),
        (None, 1),
        (4, 1),
        (4, 0),
        (6, 1),
        (8, 1),
        (77, 0),
    )
    scores = rows(odd_documents, model.fit(odd_documents, labels).score("text"))
    assert len(scores) == len(edge_case_rows())
    assert all(0 <= score <= 1 for (score,) in scores)


@pytest.mark.parametrize(
    ("model", "labels", "expected"),
    [
        (ToxicityModel, [], [0, 0]),
        (ToxicityModel, [(1, 1)], [1, 1]),
        (QualityModel, [], [1, 0]),
        (QualityModel, [(1, 0)], [0, 0]),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(
    model, labels, expected, documents, frame
):
    docs = documents((1, generate_text(1)), (2, None))
    score = model.fit(docs, frame(LABEL_SCHEMA, *labels)).score("text")
    assert [row[1] for row in rows(docs, "doc_id", score)] == expected
    assert documents().select(score).isEmpty()


def test_training_sample_is_bounded_and_deterministic(table):
    labels = table("labels").withColumnRenamed("toxic", "label")
    first, second = (
        rows(
            sample_labelled_texts(
                table("documents"), labels.repartition(num_partitions), 25
            ),
            "doc_id",
        )
        for num_partitions in (1, 3)
    )
    assert len(first) == 25 and first == second


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    fitted = fit_isotonic(np.array([0, 2, 1, 0, 3]), np.array([2, 2, 2, 2, 3]))
    assert fitted.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_repetition_statistics_cover_entire_long_text():
    block = b"".join(b"a%06d b%06d c%06d\n" % (i, i, i) for i in range(45_000))
    assert statistics(block * 10)[3:6] ** 2 == pytest.approx([0.9, 0, 0.9], abs=1e-12)
    repetition_ratios = statistics(b"word " * 500_000)[3:6] ** 2
    assert repetition_ratios == pytest.approx(
        [1 - 1 / 500_000, 1 - 1 / 500_000, 0], abs=1e-12
    )
