"""Lightweight metadata operations on any file system accessible to the Spark session."""

import re
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    size: int
    modified_ms: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_path`.

    Used in Python tasks, which cannot access the Hadoop FileSystem API.
    """
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a directory non-recursively. A file returns its own entry; a missing path returns []."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return [
        FileEntry(s.getPath().getName(), s.getLen(), s.getModificationTime())
        for s in statuses
    ]


def max_file_name(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Return the lexicographically last name in ``folder`` that ends with ``suffix``, or None.

    The listing stays in the JVM instead of being transferred to Python.
    """
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    filesystem, pattern = resolve_hadoop_path(spark, f"{escaped_folder}/*{suffix}")
    sorted_statuses = filesystem.globStatus(pattern)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically. Raise FileExistsError if it already exists."""
    filesystem, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = resolve_hadoop_path(spark, f"{folder}/.{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another job")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
