"""Versioned tables that support upserts during reads, used for search indexes and stream state.

Each write goes to a new Parquet directory and is committed by a small version file that lists the
table's data directories. An interrupted job therefore leaves the previous version intact. A table
supports one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from grantlake.operators.columns import union_all
from grantlake.sources import filesystem
from grantlake.sources.inline import create_local_dataframe, empty_dataframe
from grantlake.sources.scratch import write_and_count

# Upserts are compacted once a table has more data directories than this.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``folders`` maps data directories, oldest first, to their row counts."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    key: Sequence[str] = ()
    folders: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned table. If missing, it reads as empty, with the columns of ``schema`` if given.

    If ``at`` is set, reads and writes start from that version, ignoring any later commits by an
    unfinished job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        at: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.at = at

    def version(self) -> Version:
        """Return the current version, or version 0 if the table has no commits."""
        if not (version_number := self._last_number() if self.at is None else self.at):
            return Version()
        text = filesystem.read_text(
            self.spark, f"{self.path}/_versions/{_file_name(version_number)}"
        )
        return Version(**json.loads(text))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._last_number() > 0

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given or current version. Later writes do not affect the returned DataFrame."""
        version = version or self.version()
        if version.folders:
            return self._newest_rows(list(version.folders), version.schema, version.key)
        if self.schema:
            return create_local_dataframe(self.spark, [], self.schema)
        return empty_dataframe(self.spark)

    def replace(self, df: DataFrame, metadata: Mapping | None = None) -> int:
        """Overwrite the table and return the row count. ``metadata`` is saved in the same commit."""
        folder, row_count = self._write(df)
        schema = df.schema.jsonValue()
        metadata = dict(metadata or {})
        self._commit(
            Version(self._last_number() + 1, schema, (), {folder: row_count}, metadata)
        )
        return row_count

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], metadata: Mapping | None = None
    ) -> int:
        """Upsert ``df``, replacing all existing rows with a matching key, and return its row count.

        Only ``df`` is written, so the cost scales with the size of the change. Key matching is
        null-safe.
        """
        current = self.version()
        schema = df.schema.jsonValue()
        folder, row_count = self._write(df)
        folders = current.folders
        if row_count or not folders:
            folders = {**folders, folder: row_count}
        if len(folders) > MAX_FOLDERS:
            folders = self._compact(folders, schema, key_cols)
        metadata = {**current.notes, **(metadata or {})}
        self._commit(
            Version(self._last_number() + 1, schema, key_cols, folders, metadata)
        )
        return row_count

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version, for a retention job to expire."""
        referenced = {"_versions", *self.version().folders}
        entries = filesystem.list_folder(self.spark, self.path)
        return sorted(
            f"{self.path}/{entry.name}"
            for entry in entries
            if entry.name not in referenced
        )

    def _write(self, df: DataFrame) -> tuple[str, int]:
        folder = f"data-{uuid.uuid4().hex}"
        return folder, write_and_count(df, f"{self.path}/{folder}")

    def _last_number(self) -> int:
        name = filesystem.max_file_name(self.spark, f"{self.path}/_versions", ".json")
        return int(name.removesuffix(".json")) if name else 0

    def _commit(self, version: Version) -> None:
        name = _file_name(version.number)
        text = json.dumps(asdict(version))
        filesystem.write_text_atomic(self.spark, f"{self.path}/_versions", name, text)
        if self.at is not None:
            self.at = version.number

    def _compact(
        self, folders: dict[str, int], schema: dict, key_cols: Sequence[str]
    ) -> dict[str, int]:
        """Compact upserts into one directory, including the base once they reach its row count."""
        (base_folder, base_count), *upserts = folders.items()
        retained = (
            {base_folder: base_count}
            if base_count > sum(count for _, count in upserts)
            else {}
        )
        to_compact = [name for name in folders if name not in retained]
        folder, count = self._write(self._newest_rows(to_compact, schema, key_cols))
        return {**retained, folder: count}

    def _newest_rows(
        self, folders: list[str], schema: dict, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return each key's rows from the latest data directory that contains the key."""
        reader = self.spark.read.schema(StructType.fromJson(schema))
        base_df, *delta_dfs = [
            reader.parquet(f"{self.path}/{name}") for name in folders
        ]
        if not delta_dfs:
            return base_df
        upserts_df = union_all(
            df.withColumns({"_key": struct(*key_cols), "_age": lit(age)})
            for age, df in enumerate(reversed(delta_dfs))
        )
        latest_df = upserts_df.groupBy("_key").agg(F.min("_age").alias("_age"))
        unchanged_df = base_df.withColumn("_key", struct(*key_cols)).join(
            latest_df, "_key", "left_anti"
        )
        if len(delta_dfs) > 1:
            upserts_df = upserts_df.join(latest_df, ["_key", "_age"], "left_semi")
        return unchanged_df.drop("_key").unionByName(upserts_df.drop("_key", "_age"))


def _file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"
