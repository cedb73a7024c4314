"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from grantlake.sources.filesystem import resolve_hadoop_path

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    folder = f"{_shared_root(spark).rstrip('/')}/grantlake/{prefix}-{uuid.uuid4().hex}"
    if (tracked_folders := _scope.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch directories created in the block, so long-running jobs do not leak them."""
    tracked_folders: list[str] = []
    token = _scope.set(tracked_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in tracked_folders:
            filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
            filesystem.delete(hadoop_path, True)


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage to compute them once and truncate their lineage.

    The result survives executor loss. It is read back in ``session``, by default that of ``rows``.
    """
    folder = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count, computed in the same pass."""
    folder = new_scratch_folder(rows.sparkSession, "stage")
    row_count = write_and_count(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), row_count


def write_and_count(rows: DataFrame, folder: str) -> int:
    """Write ``rows`` to a new Parquet directory and return the row count."""
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(folder)
    return observation.get["rows"]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="grantlake-"))
    return sc.getCheckpointDir()
