"""Convert vectors between Arrow batches and NumPy arrays for matrix operations."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

# Partial sums are shuffled in slabs of this many matrix rows to parallelize the aggregation.
SLAB_ROWS = 256

# Maximum number of partial sums that one task merges per slab.
FAN_IN = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_over_batches(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, int],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum all batches of ``df`` into a matrix of the given ``shape`` using ``accumulate``.

    Each task builds a partial matrix. These are merged by tree aggregation, so only one matrix is
    collected to the driver. ``df`` should be materialized.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, task_id = np.zeros(shape, dtype), 0
        for batch in filter(len, batches):
            accumulate(batch, total)
            task_id = batch["_task"][0].as_py()
        for start in range(0, len(total), SLAB_ROWS):
            slab = total[start : start + SLAB_ROWS]
            if slab.any():
                yield pa.record_batch(
                    {"start": [start], "task": [task_id], "slab": [slab.tobytes()]}
                )

    def merge_slabs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slabs = (
            np.frombuffer(slab.as_buffer(), dtype)
            for batch in batches
            for slab in batch["slab"]
        )
        start, task_id = (value.as_py() for value in key)
        yield pa.record_batch(
            {"start": [start], "task": [task_id], "slab": [sum(slabs).tobytes()]}
        )

    schema = "start bigint, task bigint, slab binary"
    num_tasks = df.rdd.getNumPartitions()
    partial_sums = df.withColumn("_task", spark_partition_id()).mapInArrow(
        sum_partition, schema
    )
    while num_tasks > 1:
        grouped = partial_sums.withColumn("task", expr(f"task div {FAN_IN}")).groupBy(
            "start", "task"
        )
        partial_sums = grouped.applyInArrow(merge_slabs, schema)
        num_tasks = num_tasks / FAN_IN
    totals = partial_sums.toArrow()
    result = np.zeros(shape, dtype)
    for start, slab in zip(totals["start"].to_pylist(), totals["slab"].to_pylist()):
        result[start : start + SLAB_ROWS] = np.frombuffer(slab, dtype).reshape(
            -1, shape[1]
        )
    return result
