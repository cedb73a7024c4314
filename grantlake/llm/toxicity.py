"""A toxicity classifier on character n-grams with naive Bayes scaling (Wang and Manning, 2012).

Each feature is the log-scaled density of an n-gram in the full lowercased text, multiplied by its
log-count ratio between toxic and non-toxic texts. The features feed a logistic regression. Using
density rather than presence keeps incidental matches from accumulating in long texts. Scoring is
map-only and needs no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from grantlake.llm.batches import iter_utf8_bytes, make_text_udf, batch_by_weight
from grantlake.llm.labelled import sample_labelled_texts
from grantlake.operators.matrices import sum_over_batches

SHORTEST_GRAM, LONGEST_GRAM = 3, 8

# Features are selected from the most frequent n-grams in the toxic training texts. Each must meet
# a minimum log-count ratio and G statistic, with counts capped at COUNTED_OCCURRENCES per text.
MAX_CANDIDATE_NGRAMS = 1 << 19
MIN_RATIO = 1.0
MIN_EVIDENCE = 20.0
COUNTED_OCCURRENCES = 8

# Densities are per DENSITY_BYTES. ADDED_BYTES smooths the length to avoid extremes in short texts.
DENSITY_BYTES, ADDED_BYTES = 1000, 300

CHUNK_CHARS = 1 << 16
COUNT_BATCH_SIZE = 1 << 21
PREFILTER_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_FEATURES_TYPE = pa.struct(
    {"places": pa.list_(pa.int32()), "densities": pa.list_(pa.float32())}
)


class NgramIndex:
    """Counts n-grams in texts against a fixed, sorted vocabulary of n-gram hashes."""

    def __init__(self, grams: np.ndarray):
        self._grams = grams
        self._sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self._sieve[grams >> 64 - PREFILTER_BITS] = True

    def counts(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices and counts of the n-grams found in a text."""
        indices = np.zeros(0, np.int64)
        counts = np.zeros(0)
        for hashes in _hash_ngrams(data):
            candidates, chunk_counts = np.unique_counts(
                hashes[self._sieve[hashes >> 64 - PREFILTER_BITS]]
            )
            positions = self._grams.searchsorted(candidates)
            in_vocabulary = self._grams.take(positions, mode="clip") == candidates
            if len(indices):
                indices, inverse = np.unique_inverse(
                    np.append(indices, positions[in_vocabulary])
                )
                counts = np.bincount(
                    inverse, np.append(counts, chunk_counts[in_vocabulary])
                )
            else:
                indices = positions[in_vocabulary]
                counts = chunk_counts[in_vocabulary]
        return indices, counts

    def densities(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices and log-scaled densities of the n-grams found in a text."""
        indices, counts = self.counts(data)
        log_densities = np.log1p(DENSITY_BYTES * counts / (len(data) + ADDED_BYTES))
        return indices.astype(np.int32), log_densities.astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: selected n-gram hashes, their log-count ratios and weights, and intercept."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_features: int = 4096,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Train on at most ``max_rows`` full texts whose ``label`` in ``labels`` is 1 or 0.

        N-grams are counted in Spark. The regression runs on the driver, on at most ``max_rows``
        sparse vectors of at most ``max_features`` features. Null labels are ignored. If no text is
        labelled toxic, every score is 0; if all are, every score is 1.
        """
        sample = sample_labelled_texts(documents, labels, max_rows)
        sample = sample.select("text", (col("label").cast("int") == 1).alias("toxic"))
        n_toxic, n_clean = sample.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        if not (n_toxic and n_clean):
            empty = np.zeros(0, np.int64)
            return cls(empty, empty, empty, np.inf if n_toxic else -np.inf)
        grams, ratios = _select_discriminative_ngrams(sample, max_features)
        features = make_text_udf(NgramIndex(grams).densities, _FEATURES_TYPE)(
            "text"
        ).alias("features")
        examples = sample.select(features, "toxic").toArrow()
        *weights, intercept = _fit_logistic_regression(examples, ratios, l2_penalty)
        return cls(grams, ratios, np.array(weights), intercept)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a full text is toxic. Null or empty text scores as benign."""
        index = NgramIndex(self.grams)
        intercept = self.intercept
        coefficients = self.ratios * self.weights

        def predict_probability(data: bytes) -> float:
            indices, densities = index.densities(data)
            return _sigmoid(intercept + coefficients[indices] @ densities)

        return make_text_udf(predict_probability, pa.float64())(text)


def _hash_ngrams(data: bytes) -> Iterator[np.ndarray]:
    """Yield the character n-gram hashes of a text, padded with a space at each end, by chunk."""
    text = f" {data.translate(_ASCII_SPACES).decode(errors='replace').lower()} "
    for start in range(0, len(text), CHUNK_CHARS):
        chunk = text[start : start + CHUNK_CHARS + LONGEST_GRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes_by_size = [(code_points + 1) * _HASH_MULTIPLIER]
        for size in range(1, LONGEST_GRAM):
            hashes_by_size.append(
                (hashes_by_size[-1][:-1] ^ code_points[size:]) * _HASH_MULTIPLIER
            )
        chunk_hashes = [
            hashes[:CHUNK_CHARS] for hashes in hashes_by_size[SHORTEST_GRAM - 1 :]
        ]
        yield np.concatenate(chunk_hashes).view(np.int64)


def _select_discriminative_ngrams(
    sample: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` n-grams most indicative of toxicity, with their log-count ratios."""
    candidates = _find_frequent_ngrams(sample.filter("toxic"))
    index = NgramIndex(candidates)

    def accumulate_counts(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        for data, is_toxic in zip(
            iter_utf8_bytes(batch["text"]), batch["toxic"].to_pylist()
        ):
            indices, counts = index.counts(data)
            totals[int(is_toxic), indices] += np.minimum(counts, COUNTED_OCCURRENCES)
            totals[int(is_toxic), -1] += len(data) + 1

    totals = sum_over_batches(sample, accumulate_counts, (2, len(candidates) + 1))
    counts = totals[:, :-1]
    class_shares = totals[:, -1:] / totals[:, -1].sum()
    clean_rates, toxic_rates = (counts + class_shares) / class_shares
    ratios = np.log(toxic_rates / clean_rates)
    g_terms = counts * np.log(
        np.maximum(counts, 1) / (class_shares * counts.sum(axis=0))
    )
    g_statistics = np.where(ratios >= MIN_RATIO, 2 * g_terms.sum(axis=0), 0)
    top_indices = np.argsort(-g_statistics, kind="stable")[:limit]
    selected = np.sort(top_indices[g_statistics[top_indices] >= MIN_EVIDENCE])
    return candidates[selected], ratios[selected]


def _find_frequent_ngrams(texts: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the most frequent n-grams that occur in more than one text."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (data for batch in batches for data in iter_utf8_bytes(batch["text"]))
        unique_hashes = (
            np.unique_counts(hashes).values
            for data in rows
            for hashes in _hash_ngrams(data)
        )
        for sub_batch in batch_by_weight(unique_hashes, len, COUNT_BATCH_SIZE):
            yield pa.record_batch(
                list(np.unique_counts(np.concatenate(sub_batch))), ["gram", "n"]
            )

    counts = texts.mapInArrow(count_ngrams, "gram bigint, n bigint").groupBy("gram")
    frequent = counts.agg(F.sum("n").alias("n")).filter(col("n") > 1)
    return np.sort(
        frequent.orderBy(desc("n"), "gram")
        .limit(MAX_CANDIDATE_NGRAMS)
        .toArrow()["gram"]
    )


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps; return the weights, intercept last."""
    indices, densities = examples["features"].combine_chunks().flatten()
    rows = pc.list_parent_indices(indices).to_numpy()
    columns = indices.flatten().to_numpy()
    values = densities.flatten().to_numpy() * ratios[columns]
    labels = examples["toxic"].to_numpy()
    ridge = np.append(np.full(len(ratios), l2_penalty), 1e-6)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]

    def transpose_dot(errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * errors[rows], len(ratios)), errors.sum()
        )

    def compute_loss(weights: np.ndarray) -> float:
        losses = np.logaddexp(0, np.where(labels, -1, 1) * compute_logits(weights))
        return losses.sum() + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge))
    while True:
        probabilities = _sigmoid(compute_logits(weights))
        gradient = transpose_dot(probabilities - labels) + ridge * weights
        curvature = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: transpose_dot(curvature * compute_logits(v)) + ridge * v, gradient
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if step @ gradient < 1e-6:
            return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 1e-2 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
