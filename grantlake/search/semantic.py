"""A text encoder trained on the corpus with latent semantic analysis (LSA).

Feature hashing maps every word to a bucket, so no word is dropped and the model size is fixed. The
top singular vectors of the TF-IDF matrix are computed by randomised subspace iteration (Halko et
al., 2011), with one Spark pass over all texts per iteration.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, col, explode

from grantlake.functions.vectors import DIMS
from grantlake.operators.matrices import (
    sum_over_batches,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from grantlake.search.encoders import word_hashes
from grantlake.sources.scratch import materialize_and_count
from grantlake.sources.tables import Table

# With this many buckets and 384 dimensions, the model takes 24 MiB.
HASH_BUCKETS = 16_384
POWER_ITERATIONS = 2

# Texts per dense block in matrix products. Each block includes only the buckets its texts use.
TEXTS_PER_BLOCK = 64


@dataclass(frozen=True)
class SemanticModel:
    """An encoder with an inverse document frequency (``rarity``) and a vector per hash bucket."""

    rarity: np.ndarray
    vectors: np.ndarray

    @cached_property
    def name(self) -> str:
        """A model identifier derived from a hash of the weights."""
        return f"semantic-{hashlib.sha256(self.vectors.tobytes()).hexdigest()[:16]}"

    @property
    def dims(self) -> int:
        """The number of embedding dimensions."""
        return self.vectors.shape[1]

    def embed(self, text: Column) -> Column:
        """Embed each text as a unit vector, or zeros if none of its hashes occurred in training."""

        @arrow_udf("array<float>")
        def embedding(hashes: pa.Array) -> pa.Array:
            weighted_sums = [
                weights[weights > 0] @ self.vectors[buckets[weights > 0]]
                for buckets, block in self.blocks(hashes)
                for weights in block
            ]
            return to_vectors(normalize_rows(np.array(weighted_sums)))

        return embedding(word_hashes(text, len(self.rarity)))

    def blocks(self, hashes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the active hash buckets and unit-length TF-IDF vectors for each block of texts."""
        for start in range(0, len(hashes), TEXTS_PER_BLOCK):
            block_hashes = hashes.slice(start, TEXTS_PER_BLOCK)
            buckets, column_indices = np.unique(
                block_hashes.flatten().to_numpy(), return_inverse=True
            )
            counts = np.zeros((len(block_hashes), len(buckets)))
            np.add.at(
                counts,
                (block_hashes.value_parent_indices().to_numpy(), column_indices),
                1,
            )
            sublinear_tf = (
                np.log(counts, out=np.full_like(counts, -1), where=counts > 0) + 1
            )
            yield buckets, normalize_rows(sublinear_tf * self.rarity[buckets]).astype(
                np.float32
            )


def fit_model(
    texts: DataFrame, dims: int = DIMS, num_buckets: int = HASH_BUCKETS
) -> SemanticModel:
    """Fit an LSA model using only the ``search_text`` column."""
    hashes = word_hashes(col("search_text"), num_buckets).alias("hashes")
    hashed_texts, text_count = materialize_and_count(texts.select(hashes))
    buckets = hashed_texts.select(explode(array_distinct("hashes")).alias("row"))
    doc_freqs = buckets.groupBy("row").count().toArrow()
    idf = np.zeros(num_buckets)
    idf[doc_freqs["row"].to_numpy()] = np.log1p(
        text_count / doc_freqs["count"].to_numpy()
    )
    initial_vectors = np.random.default_rng(0).standard_normal(
        (num_buckets, dims), np.float32
    )
    model = SemanticModel(idf, initial_vectors)
    if not idf.any():
        return model
    for _ in range(POWER_ITERATIONS):
        basis, singular_values = _thin_svd(_covariance_product(model, hashed_texts))
        model = replace(model, vectors=basis)
    # Weight each component by its singular value so that shared topics outweigh individual words.
    return replace(model, vectors=basis * np.sqrt(singular_values / singular_values[0]))


def save_model(model: SemanticModel, table: Table) -> None:
    """Overwrite ``table`` with the model, one row per hash bucket."""
    buckets = np.arange(len(model.rarity))
    columns = {
        "row": buckets,
        "rarity": model.rarity,
        "vector": to_vectors(model.vectors),
    }
    table.replace(table.spark.createDataFrame(pa.table(columns)))


def load_model(table: Table) -> SemanticModel:
    """Load a model written by `save_model`."""
    if not table.exists():
        raise FileNotFoundError(f"there is no saved model in {table.path}")
    arrow_table = table.read().toArrow().sort_by("row")
    vectors = to_matrix(arrow_table["vector"]).astype(np.float32)
    return SemanticModel(arrow_table["rarity"].to_numpy(), vectors)


def _covariance_product(model: SemanticModel, hashed_texts: DataFrame) -> np.ndarray:
    """Compute ``A.T @ A @ model.vectors``, where ``A`` is the TF-IDF matrix of all texts."""

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for buckets, block in model.blocks(batch["hashes"]):
            total[buckets] += block.T @ (block @ model.vectors[buckets])

    return sum_over_batches(hashed_texts, accumulate, model.vectors.shape, np.float32)


def _thin_svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left singular vectors and singular values of a tall matrix.

    Vectors beyond the rank of the matrix are zero.
    """
    matrix_f64 = matrix.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix_f64.T @ matrix_f64)
    singular_values = np.sqrt(np.maximum(eigenvalues[::-1], 0))
    eigenvectors = eigenvectors[:, ::-1]
    divisors = np.where(
        singular_values > 1e-6 * singular_values[0], singular_values, np.inf
    )
    return (matrix_f64 @ (eigenvectors / divisors)).astype(
        np.float32
    ), singular_values.astype(np.float32)
