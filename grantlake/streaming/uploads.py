"""Streaming ingestion of uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from grantlake.operators.csv_files import describe_files
from grantlake.operators.joins import lookup_join, prefilter_by_keys
from grantlake.operators.ranking import keep_first
from grantlake.operators.sequences import with_preceding_max
from grantlake.plans.conform import conform_project_files
from grantlake.plans.providers import ProviderStars, filter_usable_files
from grantlake.plans.uploads import (
    FILE_KEY,
    accepted_uploads,
    latest_uploads,
    watched_uploads,
)
from grantlake.sources.landing import read_files, write_files
from grantlake.sources.scratch import materialize
from grantlake.sources.tables import Table
from grantlake.streaming.batches import for_each_batch, merge_stream

FILE_MANIFEST_SCHEMA = (
    "folder_id bigint, name string, mtime timestamp_ntz, upload_id bigint,"
    " changes bigint, ignored bigint"
)
PROJECT_FILES_SCHEMA = (
    "folder_id bigint, upload_id bigint, modified_at timestamp_ntz, received_at timestamp_ntz,"
    " record_no int, project_id string, title string, status string, start_date timestamp_ntz,"
    " end_date timestamp_ntz, duration_days int, total_cost double, year int"
)


def track_file_times(
    uploads: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track each watched file's latest mtime and upload counts in the table at ``path``.

    An upload counts as a change if it is newer than all earlier uploads of its file, and as ignored
    otherwise. Batches must be in arrival order; the order within a batch does not matter.
    """
    upload_times = watched_uploads(uploads).select(
        *FILE_KEY, "upload_id", "received_at", "modified_at"
    )
    table = Table(uploads.sparkSession, path, FILE_MANIFEST_SCHEMA)
    return merge_stream(
        upload_times, _merge_file_times, table, FILE_KEY, checkpoint, trigger_interval
    )


def track_project_files(
    uploads: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the cleaned rows of each folder's latest ``project.csv`` in the table at ``path``.

    A newer file replaces all of its folder's rows. Empty and stale files are ignored.
    """
    files = accepted_uploads(uploads).filter(col("name") == "project.csv")
    table = Table(uploads.sparkSession, path, PROJECT_FILES_SCHEMA)
    return merge_stream(
        files, _merge_project_files, table, ["folder_id"], checkpoint, trigger_interval
    )


def uploads_to_gold(
    uploads: DataFrame,
    landing_dir: str,
    star_schemas: ProviderStars,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write accepted uploads to the landing zone and refresh each provider's star schema from it.

    Batches must be in arrival order. An interrupted batch is replayed in full, which is idempotent.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        accepted = materialize(batch, star_schemas.spark)
        usable = materialize(latest_uploads(filter_usable_files(accepted)))
        write_files(usable, landing_dir)
        star_schemas.refresh(read_files(usable, landing_dir))
        # Later uploads with no records also overwrite the file, but only after it has been read.
        write_files(
            latest_uploads(accepted).join(usable, "upload_id", "left_anti"), landing_dir
        )

    return for_each_batch(
        accepted_uploads(uploads), process_batch, checkpoint, trigger_interval
    )


def _merge_file_times(batch: DataFrame, stored: DataFrame) -> DataFrame:
    existing = materialize(
        stored.join(batch.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_semi")
    )
    ordered = with_preceding_max(
        batch, FILE_KEY, ["received_at", "upload_id"], "modified_at", "in_batch"
    )
    prev_max_mtime = greatest("in_batch", "mtime")
    is_change = prev_max_mtime.isNull() | (col("modified_at") > prev_max_mtime)
    incoming = lookup_join(
        ordered, existing.select(*FILE_KEY, "mtime"), FILE_KEY, "left"
    ).select(
        *FILE_KEY,
        when(is_change, col("modified_at")).alias("mtime"),
        "upload_id",
        is_change.cast("bigint").alias("changes"),
        (~is_change).cast("bigint").alias("ignored"),
    )
    return (
        existing.unionByName(incoming)
        .groupBy(*FILE_KEY)
        .agg(
            F.max("mtime").alias("mtime"),
            max_by("upload_id", "mtime").alias("upload_id"),
            F.sum("changes").alias("changes"),
            F.sum("ignored").alias("ignored"),
        )
    )


def _merge_project_files(batch: DataFrame, stored: DataFrame) -> DataFrame:
    version_columns = ["folder_id", "upload_id", "modified_at", "received_at"]
    incoming = describe_files(batch).filter(col("kept") > 0).select(*version_columns)
    existing = prefilter_by_keys(
        stored.filter(col("record_no") == 1), batch, "folder_id"
    ).select(*version_columns)
    candidates = incoming.withColumn("is_new", lit(True)).union(
        existing.withColumn("is_new", lit(False))
    )
    order_by = [desc("modified_at"), "received_at", "upload_id", "is_new"]
    new_versions = materialize(
        keep_first(candidates, ["folder_id"], order_by).filter("is_new")
    )
    conformed = conform_project_files(
        batch.join(new_versions, "upload_id", "left_semi")
    )
    return conformed.join(new_versions, "upload_id").select(*stored.columns)
