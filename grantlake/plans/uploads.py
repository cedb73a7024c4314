"""Validate uploads, write them to each data provider's landing folder, and track file changes.

An upload is a row with ``upload_id``, ``batch_id``, ``folder_id``, ``file_name``, ``size_bytes``,
``received_at``, ``modified_at`` and ``content``. Only the jobs that need the content read it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    substring_index,
    translate,
    when,
)

from grantlake.functions.text import base_name
from grantlake.operators.csv_files import describe_files, scan_files
from grantlake.operators.joins import lookup_join
from grantlake.operators.ranking import keep_first
from grantlake.operators.sequences import number_rows
from grantlake.plans.lineage import TABLE_DEPENDENCIES, get_downstream_tables, get_layer
from grantlake.plans.silver import SOURCE_FILES
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.landing import list_files, write_files

MAX_UPLOAD_BYTES = 100 * 1024 * 1024

# Composite key that uniquely identifies a file across landing folders.
FILE_KEY = ("folder_id", "name")


def validate_uploads(
    uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Add each upload's base ``name`` and its validation ``error`` (null if valid)."""
    name = col("name")
    error = (
        when(name.isNull() | (name == ""), "bad_name")
        .when(~name.rlike(r"(?i)\.csv\z"), "not_csv")
        .when(col("size_bytes") > max_bytes, "too_large")
    )
    return uploads.withColumn("name", base_name(col("file_name"))).withColumn(
        "error", error
    )


def accepted_uploads(
    uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Return the uploads that pass validation, with their base ``name``."""
    return (
        validate_uploads(uploads, max_bytes).filter(col("error").isNull()).drop("error")
    )


def watched_uploads(uploads: DataFrame) -> DataFrame:
    """Return accepted uploads that can trigger a refresh: those ending in lower-case ``.csv``."""
    return accepted_uploads(uploads).filter(col("name").endswith(".csv"))


def latest_uploads(accepted: DataFrame) -> DataFrame:
    """Return the latest upload received for each file: the version kept in its landing folder."""
    return keep_first(accepted, FILE_KEY, [desc("received_at"), desc("upload_id")])


def file_times(uploads: DataFrame) -> DataFrame:
    """Return the ``mtime`` of each watched file, taken from its latest upload."""
    latest = latest_uploads(watched_uploads(uploads))
    return latest.select(*FILE_KEY, col("modified_at").alias("mtime"))


def store_uploads(
    uploads: DataFrame, root: str, max_bytes: int = MAX_UPLOAD_BYTES
) -> None:
    """Write the latest accepted upload of each file to its folder under ``root``."""
    write_files(latest_uploads(accepted_uploads(uploads, max_bytes)), root)


def landing_report(uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Report whether each upload and its whole batch are valid, and whether it is stored."""
    is_valid = col("error").isNull()
    validated = validate_uploads(uploads.drop("content"), max_bytes)
    batches = validated.groupBy("batch_id").agg(bool_and(is_valid).alias("batch_ok"))
    stored = latest_uploads(validated.filter(is_valid)).select(
        "upload_id", lit(True).alias("stored")
    )
    return lookup_join(
        validated.join(stored, "upload_id", "left"), batches, "batch_id"
    ).select(
        "upload_id",
        when(is_valid, col("name")).otherwise(col("file_name")).alias("file"),
        when(is_valid, col("size_bytes")).alias("bytes"),
        is_valid.alias("ok"),
        "error",
        "batch_ok",
        col("stored").isNotNull().alias("stored"),
    )


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` with their size and ISO 8601 mtime, numbered in path order."""
    truncated_mtime = substring_index(col("mtime").cast("string"), ".", 1)
    iso_time = concat(translate(truncated_mtime, " ", "T"), lit("+00:00"))
    files = list_files(spark, root).select(
        "path", "bytes", iso_time.alias("modified_utc")
    )
    return number_rows(files, ["path"], "position")


def build_refresh_plan(changed_files: DataFrame) -> DataFrame:
    """Return the tables to rebuild for each folder's changed files, numbered in dependency order."""
    build_order = list(TABLE_DEPENDENCIES)
    downstream_tables = create_local_dataframe(
        changed_files.sparkSession,
        [
            (file, get_layer(table), table, build_order.index(table))
            for file in SOURCE_FILES
            for table in get_downstream_tables([file])
        ],
        "name string, layer string, table_name string, position int",
    )
    step = row_number().over(Window.partitionBy("folder_id").orderBy("position"))
    return (
        changed_files.join(broadcast(downstream_tables), "name")
        .groupBy("folder_id", "layer", "table_name", "position")
        .agg(sort_array(collect_set("name")).alias("sources"))
        .select("folder_id", "layer", "table_name", "sources", step.alias("step"))
    )


def latest_non_empty_snapshots(
    uploads: DataFrame, names: Sequence[str] = SOURCE_FILES
) -> DataFrame:
    """Return each source file's latest non-empty upload and the count of empty uploads skipped.

    ``stale`` is true when the most recent upload was empty and therefore skipped.
    """
    source_uploads = accepted_uploads(uploads).filter(col("name").isin(*names))
    arrival_order = struct("received_at", "upload_id")
    is_empty = col("kept") == 0
    return (
        describe_files(source_uploads)
        .groupBy(*FILE_KEY)
        .agg(
            F.max(when(~is_empty, arrival_order))["upload_id"].alias("upload_id"),
            count_if(is_empty).alias("skips"),
            max_by(is_empty, arrival_order).alias("stale"),
        )
    )


def snapshot_records(uploads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parse the records of the uploads selected by `latest_non_empty_snapshots`."""
    snapshot_keys = snapshots.select("upload_id", *FILE_KEY).dropna()
    return scan_files(
        uploads.select("upload_id", "content").join(snapshot_keys, "upload_id")
    )
