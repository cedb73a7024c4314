"""Plain Parquet tables that any tool can read or produce, with full and partial overwrites."""

import json
import posixpath
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from grantlake.sources.filesystem import (
    exists,
    max_file_name,
    list_folder,
    write_text_atomic,
    resolve_hadoop_path,
)
from grantlake.sources.inline import create_local_dataframe, empty_dataframe
from grantlake.sources.scratch import materialize, write_and_count

# Parquet footer metadata key under which Spark stores the schema.
SCHEMA_ENTRY = "org.apache.spark.sql.parquet.row.metadata"

# Number of hash buckets in a `BucketedTable`. The layout of existing tables depends on it.
BUCKETS = 32


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Like ``spark.read.parquet``, but skip the schema inference job for Spark-written files."""
    reader = spark.read
    parquet = spark._jvm.org.apache.parquet.hadoop
    if part_name := max_file_name(spark, path, ".snappy.parquet"):
        filesystem, hadoop_path = resolve_hadoop_path(spark, f"{path}/{part_name}")
        input_file = parquet.util.HadoopInputFile.fromPath(
            hadoop_path, filesystem.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as file_reader:
            if (
                schema_json := file_reader.getFileMetaData()
                .getKeyValueMetaData()
                .get(SCHEMA_ENTRY)
            ):
                reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
    return reader.parquet(path)


class ParquetTable:
    """A Parquet directory containing only the current rows. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the table exists."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning no columns and no rows if it does not exist.

        The DataFrame is valid until the table is overwritten.
        """
        return (
            read_parquet(self.spark, self.path)
            if self.exists()
            else empty_dataframe(self.spark)
        )

    def replace_unless_empty(
        self, df: DataFrame, source: DataFrame | None = None
    ) -> int | None:
        """Overwrite the table and return the row count; skip and return None for an empty source.

        ``source`` is the input that ``df`` was derived from, and defaults to ``df``. The data is
        fully staged first, so a failure to compute it leaves the existing table intact. If the
        overwrite itself fails, the staging directory is kept and the error reports its path.
        """
        parent = posixpath.dirname(self.path.rstrip("/"))
        staging_path = posixpath.join(parent, f"draft-{uuid.uuid4().hex}")
        filesystem, hadoop_path = resolve_hadoop_path(self.spark, staging_path)
        keep_staging = False
        try:
            row_count = write_and_count(df, staging_path)
            if row_count == 0 and (source is None or source.isEmpty()):
                return None
            if self.exists():
                keep_staging = True
                self._overwrite_from(staging_path, df.schema)
                keep_staging = False
            elif not filesystem.rename(
                hadoop_path, resolve_hadoop_path(self.spark, self.path)[1]
            ):
                raise OSError(f"{self.path} could not be created")
            return row_count
        finally:
            if not keep_staging:
                filesystem.delete(hadoop_path, True)

    def _overwrite_from(self, staging_path: str, schema: StructType) -> None:
        try:
            self.spark.read.schema(schema).parquet(staging_path).write.parquet(
                self.path, mode="overwrite"
            )
        except Exception as error:
            raise OSError(
                f"{self.path} may be incomplete; its new rows are in {staging_path}"
            ) from error


class PartitionedTable:
    """A Parquet table partitioned by the integer column ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self.spark = spark
        self.path = path
        self.key = key
        self.empty = create_local_dataframe(spark, [], f"{key} bigint, {schema}")

    def read(self) -> DataFrame:
        """Read the table (empty if missing). The DataFrame is valid until the next write."""
        if not exists(self.spark, self.path):
            return self.empty
        df = self.spark.read.schema(self.empty.schema).parquet(self.path)
        return df.select(self.empty.columns)

    def replace_partitions(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Overwrite the partitions in ``keys_df`` with ``df``, truncating any without new rows."""
        df = df.select(self.empty.columns)
        self.copy_partitions(
            materialize(df) if exists(self.spark, self.path) else df, keys_df
        )

    def copy_partitions(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Like `replace_partitions`, for data that is already materialized outside the table."""
        keys_to_truncate = []
        if exists(self.spark, self.path):
            existing_keys_df = (
                self.read()
                .join(keys_df, self.key, "left_semi")
                .select(self.key)
                .distinct()
            )
            keys_to_truncate = existing_keys_df.subtract(
                df.select(self.key).distinct()
            ).collect()
        writer = df.hint("rebalance", self.key).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self.key)
        for (value,) in keys_to_truncate:
            self.empty.drop(self.key).write.parquet(
                f"{self.path}/{self.key}={value}", "overwrite"
            )


class BucketedTable:
    """A single-writer Parquet table that supports replacing rows by the integer column ``key``.

    Keys are hashed into `BUCKETS` partitions to avoid the small files problem: with thousands of
    small per-key partitions, creating, listing and renaming files dominates the runtime.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self.spark = spark
        self.key = key
        self._buckets = PartitionedTable(
            spark, path, "bucket", f"{key} bigint, {schema}"
        )
        parent, name = posixpath.split(path.rstrip("/"))
        self._drafts = posixpath.join(parent, "_drafts", name)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those matching ``keys_df``. The result is valid until the next write."""
        df = self._buckets.read()
        if keys_df is not None:
            df = self._sharing_buckets(keys_df).join(keys_df, self.key, "left_semi")
        return df.drop("bucket")

    def replace_keys(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns, and insert ``df``.

        Only the affected buckets are rewritten. Since they also contain other keys, their new
        contents are fully staged first, and an interrupted write is recovered by the next one.
        """
        df = self._with_bucket(df).select(self._buckets.empty.columns)
        if not exists(self.spark, self._buckets.path):
            self._buckets.replace_partitions(df, self._with_bucket(keys_df))
            return
        for entry in list_folder(self.spark, self._drafts):
            self._apply(f"{self._drafts}/{entry.name}", self._buckets.empty)
        unchanged_df = self._sharing_buckets(keys_df).join(
            keys_df, keys_df.columns, "left_anti"
        )
        staging_path = f"{self._drafts}/{uuid.uuid4().hex}"
        unchanged_df.unionByName(df).write.parquet(staging_path)
        write_text_atomic(self.spark, staging_path, "_READY", "")
        self._apply(staging_path, self._with_bucket(keys_df))
        filesystem, hadoop_path = resolve_hadoop_path(self.spark, staging_path)
        filesystem.delete(hadoop_path, True)

    def _apply(self, staging_path: str, buckets_df: DataFrame) -> None:
        """Apply a fully staged write to the table, unless it has already been applied."""
        if exists(self.spark, f"{staging_path}/_READY") and not exists(
            self.spark, f"{staging_path}/_APPLIED"
        ):
            staged_df = self.spark.read.schema(self._buckets.empty.schema).parquet(
                staging_path
            )
            self._buckets.copy_partitions(staged_df, buckets_df)
            write_text_atomic(self.spark, staging_path, "_APPLIED", "")

    def _sharing_buckets(self, keys_df: DataFrame) -> DataFrame:
        bucket_ids = self._with_bucket(keys_df).agg(collect_set("bucket")).first()[0]
        return self._buckets.read().filter(col("bucket").isin(bucket_ids))

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        key = col(self.key).cast("bigint")
        return df.withColumns(
            {self.key: key, "bucket": pmod(xxhash64(key), lit(BUCKETS))}
        )
