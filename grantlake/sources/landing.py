"""Write, read and list files in landing folders on the executors.

Tasks use Arrow file systems because Spark's writers generate their own file names, and its readers
skip empty files and names that start with ``_`` or ``.``.

A file whose name is not a valid file system name is stored under the name's hash, with the original
name in a sidecar file. Reads and listings use the original name.
"""

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantlake.operators.columns import union_all
from grantlake.sources.filesystem import resolve_arrow_path, qualify_path
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.scratch import materialize

# Maximum file name length, in bytes, on common file systems.
MAX_NAME_BYTES = 255

NAME_SIDECAR_PATTERN = re.compile(r"[0-9a-f]{64}\.csv\.name")
ENTRIES_PER_BATCH = 10_000

ENTRY_SCHEMA = "path string, is_folder boolean, bytes bigint, mtime timestamp_ntz"


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``content`` to ``root/folder_id/name``, overwriting any existing file.

    On a mounted file system the mtime is set to ``modified_at``; object stores set their own.
    """
    uri = qualify_path(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(uri)
        for batch in batches:
            mtimes = batch["modified_at"].cast(pa.int64()).to_pylist()
            for i, modified_micros in enumerate(mtimes):
                folder = f"{base_path}/{batch['folder_id'][i].as_py()}"
                content = batch["content"][i].as_py() or b""
                _write_file(
                    filesystem,
                    folder,
                    batch["name"][i].as_py(),
                    content,
                    modified_micros,
                )
            yield batch.select(["folder_id"])

    columns = [
        col("folder_id").cast("bigint"),
        "name",
        col("content").cast("binary"),
        "modified_at",
    ]
    written_df = files_df.select(*columns).mapInArrow(
        write_partition, "folder_id bigint"
    )
    written_df.write.format("noop").mode("append").save()


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read the ``content`` of the landing file for each row's ``folder_id`` and ``name``."""
    uri = qualify_path(files_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(uri)
        for file in (row for batch in batches for row in batch.to_pylist()):
            path = f"{base_path}/{file['folder_id']}/{_stored_name(file['name'])}"
            yield pa.RecordBatch.from_pylist(
                [{**file, "content": _read_text(filesystem, path)}]
            )

    file_keys_df = files_df.select(col("folder_id").cast("bigint"), "name")
    return file_keys_df.mapInArrow(
        read_partition, "folder_id bigint, name string, content string"
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``path``, ``bytes`` and UTC ``mtime`` of every file under ``root``.

    Directories at the same depth are listed in parallel, without opening any data files.
    """
    uri = qualify_path(spark, root)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(uri)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                selector = fs.FileSelector(
                    f"{base_path}/{folder}".rstrip("/"), allow_not_found=True
                )
                entries = _restore_original_names(
                    filesystem, filesystem.get_file_info(selector)
                )
                yield from (
                    _to_entry_batch(chunk, base_path)
                    for chunk in batched(entries, ENTRIES_PER_BATCH)
                )

    folders_df = create_local_dataframe(spark, [("",)], "path string")
    level_dfs = []
    while not folders_df.isEmpty():
        repartitioned_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        level_dfs.append(
            materialize(repartitioned_df.mapInArrow(list_children, ENTRY_SCHEMA))
        )
        folders_df = level_dfs[-1].filter("is_folder").select("path")
    return union_all(level_dfs).filter(~col("is_folder")).drop("is_folder")


def _restore_original_names(
    filesystem: fs.FileSystem, file_infos: list[fs.FileInfo]
) -> Iterator[tuple[str, fs.FileInfo]]:
    sidecars = {
        info.path
        for info in file_infos
        if info.is_file and NAME_SIDECAR_PATTERN.fullmatch(info.base_name)
    }
    for info in file_infos:
        if (sidecar := f"{info.path}.name") in sidecars:
            yield info.path.removesuffix(info.base_name) + _read_text(
                filesystem, sidecar
            ), info
        elif info.path not in sidecars:
            yield info.path, info


def _to_entry_batch(
    entries: tuple[tuple[str, fs.FileInfo], ...], base_path: str
) -> pa.RecordBatch:
    paths, file_infos = zip(*entries)
    return pa.record_batch(
        {
            "path": [path.removeprefix(f"{base_path}/") for path in paths],
            "is_folder": [info.type == fs.FileType.Directory for info in file_infos],
            "bytes": pa.array([info.size for info in file_infos], pa.int64()),
            "mtime": pa.array([info.mtime for info in file_infos], pa.timestamp("us")),
        }
    )


def _digest(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


def _stored_name(name: str) -> str:
    is_invalid = "/" in name or "\0" in name or len(name.encode()) > MAX_NAME_BYTES
    return f"{_digest(name)}.csv" if is_invalid else name


def _read_text(filesystem: fs.FileSystem, path: str) -> str:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.readall().decode(errors="replace")


def _write_file(
    filesystem: fs.FileSystem,
    folder: str,
    name: str,
    content: bytes,
    modified_micros: int,
) -> None:
    if (stored_name := _stored_name(name)) != name:
        _write_file(
            filesystem, folder, f"{stored_name}.name", name.encode(), modified_micros
        )
    # Task retries reuse the same temp path, so a failed attempt leaves no orphaned file.
    temp_path = f"{folder}/.{_digest(name)}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if isinstance(filesystem, fs.LocalFileSystem):
        os.utime(temp_path, ns=(modified_micros * 1000,) * 2)
    filesystem.move(temp_path, f"{folder}/{stored_name}")
