"""Quality classifier using kernel ridge regression on document statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the
standardised statistics. The normal equations are accumulated per partition, so only a fixed-size
matrix is collected to the driver. The calibration is fitted on out-of-fold scores.
Scoring is a map-only operation with no shuffle.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched
from operator import eq
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, stddev_pop, xxhash64
from xxhash import xxh3_64_intdigest

from grantlake.llm.batches import (
    iter_utf8_bytes,
    chunk_at_newlines,
    chunk_at_whitespace,
    make_text_udf,
)
from grantlake.llm.labelled import sample_labelled_texts
from grantlake.operators.matrices import sum_over_batches, to_matrix
from grantlake.sources.scratch import materialize_and_count

# Byte classes whose relative frequencies are included in the statistics.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
NUM_STATISTICS = len(BYTE_CLASSES) + 6
NUM_FOLDS = 5
SCORING_BATCH_SIZE = 1024

# Bin centres of the ridge score histogram used for calibration.
BIN_CENTRES = np.linspace(-0.5, 1.5, 201)

_CLASS_OF_BYTE = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES], float
)


def statistics(data: bytes) -> np.ndarray:
    """Compute statistics over a full UTF-8 text, or return all zeros if it has no words.

    The vector holds the log word count, log mean word length and byte entropy, followed by the
    square roots of these fractions: duplicate words, consecutive duplicate words, duplicate lines,
    and bytes in each of ``BYTE_CLASSES``.
    """
    byte_counts = np.zeros(256)
    for chunk in chunk_at_whitespace(data):
        byte_counts += np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
    n_words, n_distinct_words, n_consecutive = _count_repetitions(
        chunk.split() for chunk in chunk_at_whitespace(data)
    )
    n_lines, n_distinct_lines, _ = _count_repetitions(
        list(filter(None, chunk.splitlines())) for chunk in chunk_at_newlines(data)
    )
    if not n_words:
        return np.zeros(NUM_STATISTICS)
    byte_freqs = byte_counts / len(data)
    entropy = -byte_freqs[byte_counts > 0] @ np.log(byte_freqs[byte_counts > 0])
    duplicate_ratios = [
        1 - n_distinct_words / n_words,
        n_consecutive / n_words,
        1 - n_distinct_lines / n_lines,
    ]
    base_stats = [math.log1p(n_words), math.log(len(data) / n_words), entropy]
    return np.concatenate(
        [base_stats, np.sqrt(duplicate_ratios), np.sqrt(_CLASS_OF_BYTE @ byte_freqs)]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, n_features: int, seed: int) -> Self:
        """Sample random features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        cosines = np.cos(stats @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Calibrated ridge regression on random Fourier features.

    ``chances`` holds the calibrated probability at each ridge score in ``knots``.
    """

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        n_features: int = 256,
        l2_penalty: float = 0.01,
        seed: int = 0,
    ) -> Self:
        """Train on at most ``max_rows`` full texts whose ``label`` in ``labels`` is 1 or 0.

        Null labels are ignored. If only one class is present, its label is the score of every text
        with at least one word; if there are no labels, that score is 1.
        """
        stats = make_text_udf(statistics, pa.list_(pa.float64()))("text").alias(
            "measures"
        )
        fold = pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold")
        texts = sample_labelled_texts(documents, labels, max_rows)
        sample, n_rows = materialize_and_count(
            texts.select(stats, col("label").cast("int"), fold)
        )
        stddevs = sample.agg(
            *(stddev_pop(col("measures")[i]) for i in range(NUM_STATISTICS))
        )
        scales = np.array([max(stddev or 0, 0.01) for stddev in stddevs.first()])
        features = FourierFeatures.draw(
            2 * math.sqrt(NUM_STATISTICS) * scales, n_features, seed
        )
        if not n_rows:
            return cls(features, np.zeros(n_features + 1), np.zeros(1), np.ones(1))
        fold_equations = _build_normal_equations(sample, features)
        total_equations = fold_equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [
                _solve_ridge(total_equations - holdout, l2_penalty)
                for holdout in fold_equations
            ]
        )
        calibration = _fit_calibration(sample, features, out_of_fold_weights)
        return cls(features, _solve_ridge(total_equations, l2_penalty), *calibration)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality; 0 if null or without words."""
        features = self.features
        weights = self.weights
        calibration = (self.knots, self.chances)

        def predict(stats: np.ndarray) -> np.ndarray:
            return np.where(
                stats[:, 0] > 0, np.interp(features(stats) @ weights, *calibration), 0
            )

        def score_texts(texts: pa.Array) -> pa.Array:
            batches = batched(
                map(statistics, iter_utf8_bytes(texts)), SCORING_BATCH_SIZE
            )
            return pa.array(
                np.concatenate([[], *(predict(np.array(batch)) for batch in batches)])
            )

        return arrow_udf(score_texts, "double")(text)


def fit_isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression to ``positives / counts`` using pool adjacent violators (PAVA)."""
    blocks: list[np.ndarray] = []
    for block in np.column_stack([positives, counts, np.ones(len(counts))]):
        while blocks and blocks[-1][0] * block[1] > block[0] * blocks[-1][1]:
            block = block + blocks.pop()
        blocks.append(block)
    return np.concatenate(
        [
            np.full(int(n_bins), n_positive / total)
            for n_positive, total, n_bins in blocks
        ]
    )


def _count_repetitions(chunks: Iterable[list[bytes]]) -> tuple[int, int, int]:
    """Count the total, distinct and consecutive duplicate items across all chunks.

    Earlier chunks are retained only as 64-bit hashes, so a single-chunk text needs no hashing.
    """
    total = 0
    n_consecutive = 0
    last_item = None
    seen = set()
    hashes = []
    for items in filter(None, chunks):
        if seen:
            hashes.append(_hash_items(seen))
        total += len(items)
        n_consecutive += (items[0] == last_item) + sum(map(eq, items, items[1:]))
        last_item, seen = items[-1], set(items)
    distinct = (
        np.unique(np.concatenate([*hashes, _hash_items(seen)])) if hashes else seen
    )
    return total, len(distinct), n_consecutive


def _hash_items(items: set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def _build_normal_equations(sample: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented normal equations ``[X^T X | X^T y]`` for each fold."""
    dim = len(features.phases) + 1

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        rows = np.column_stack([features(to_matrix(batch["measures"])), batch["label"]])
        for fold, equations in enumerate(np.split(total, NUM_FOLDS)):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            equations += fold_rows[:, :-1].T @ fold_rows

    return sum_over_batches(sample, accumulate, (NUM_FOLDS * dim, dim + 1)).reshape(
        NUM_FOLDS, dim, dim + 1
    )


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    sample: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        weights = out_of_fold_weights[batch["fold"].to_numpy()]
        scores = np.vecdot(features(to_matrix(batch["measures"])), weights)
        bins = np.digitize(scores, (BIN_CENTRES[1:] + BIN_CENTRES[:-1]) / 2)
        np.add.at(total, bins, np.column_stack([batch["label"], np.ones(len(bins))]))

    positives, counts = sum_over_batches(sample, accumulate, (len(BIN_CENTRES), 2)).T
    return BIN_CENTRES[counts > 0], fit_isotonic(
        positives[counts > 0], counts[counts > 0]
    )
