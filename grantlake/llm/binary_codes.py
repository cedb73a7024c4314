"""Binary quantization of randomly rotated vectors, with error bounds (RaBitQ; Gao and Long, 2024).

Each vector is encoded as the signs of its rotated coordinates plus a correction factor, the cosine
similarity between the rotated vector and its sign vector. The dot product of the normalized sign
vector with a query vector, divided by that factor, is an unbiased estimate of their cosine
similarity. The query vector is quantized to four bits per coordinate, using stochastic rounding to
keep the estimate unbiased.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from grantlake.operators.matrices import normalize_rows

CODE_SCHEMA = "signs binary, factor float, levels binary, step float"
CODE_COLUMNS = ("signs", "factor", "levels", "step")

# Number of standard deviations between the estimate and its upper confidence bound.
CONFIDENCE_SIGMAS = 5.0
MAX_QUANTIZATION_LEVEL = 15
ROTATION_ROUNDS = 3


def safe_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize nonzero rows, rescaling first to avoid overflow or underflow when squaring."""
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def encode(unit_vectors: np.ndarray, num_bits: int, seed: int) -> dict[str, pa.Array]:
    """Quantize unit vectors into the ``CODE_SCHEMA`` columns.

    ``num_bits`` must be a power of two and at least the vector dimension.
    """
    rng = np.random.default_rng(seed)
    rotated = np.pad(unit_vectors, ((0, 0), (0, num_bits - unit_vectors.shape[1])))
    for _ in range(ROTATION_ROUNDS):
        rotated = _hadamard(rotated * rng.choice([-1, 1], num_bits))
    step = 2 * np.abs(rotated).max(axis=1) / MAX_QUANTIZATION_LEVEL
    dithered = (
        rotated / step[:, None] + MAX_QUANTIZATION_LEVEL / 2 + rng.random(num_bits)
    )
    levels = dithered.clip(0, MAX_QUANTIZATION_LEVEL).astype(np.uint8)
    return {
        "signs": _to_binary(np.packbits(rotated > 0, axis=1)),
        "factor": pa.array(
            np.abs(rotated).sum(axis=1) / math.sqrt(num_bits), pa.float32()
        ),
        "levels": _to_binary(
            levels[:, : num_bits // 2] << 4 | levels[:, num_bits // 2 :]
        ),
        "step": pa.array(step, pa.float32()),
    }


@dataclass(frozen=True)
class QuantizedVectors:
    """Unpacked quantization codes for a batch of vectors with the same dimension."""

    signs: np.ndarray
    factor: np.ndarray
    rounded: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> Self:
        """Unpack the columns produced by `encode`."""
        packed = _from_binary(batch["levels"])
        step = batch["step"].to_numpy()
        levels = np.hstack([packed >> 4, packed & MAX_QUANTIZATION_LEVEL]).astype(
            np.float32
        )
        signs = np.unpackbits(_from_binary(batch["signs"]), axis=1)
        return cls(
            signs,
            batch["factor"].to_numpy(),
            (levels - MAX_QUANTIZATION_LEVEL / 2) * step[:, None],
            step,
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select the codes at the given row indices."""
        return type(self)(
            self.signs[indices],
            self.factor[indices],
            self.rounded[indices],
            self.step[indices],
        )

    def estimates(self, other: Self) -> np.ndarray:
        """Estimate pairwise cosine similarities between these vectors and ``other``."""
        scale = self.factor[:, None] * math.sqrt(self.signs.shape[1])
        return ((self.signs.astype(np.float32) * 2 - 1) / scale) @ other.rounded.T

    def may_reach(self, other: Self, threshold: float) -> np.ndarray:
        """Flag pairs whose upper confidence bound on cosine similarity reaches ``threshold``."""
        sign_variance = (
            (1 - self.factor**2) * (1 - threshold**2) / (self.signs.shape[1] - 1)
        )
        rounding_variance = other.step**2 / 4
        stddev = (
            np.sqrt(sign_variance[:, None] + rounding_variance) / self.factor[:, None]
        )
        return self.estimates(other) + CONFIDENCE_SIGMAS * stddev >= threshold


def _hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row."""
    num_rows, dims = matrix.shape
    columns = matrix.T.copy()
    for level in range(dims.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_rows << level)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return columns.T / math.sqrt(dims)


def _to_binary(matrix: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(matrix.shape[1])
    buffer = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(arrow_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def _from_binary(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    buffer = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint8).reshape(len(values), -1)
