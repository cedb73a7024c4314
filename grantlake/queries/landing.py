"""Ingestion jobs for files uploaded by data providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from grantlake.operators.csv_files import describe_files, scan_files
from grantlake.plans import conform, uploads
from grantlake.plans.inferred import InferredTables
from grantlake.plans.manifest import Manifest
from grantlake.queries.extracts import Extracts
from grantlake.sources.scratch import materialize, new_scratch_folder
from grantlake.sources.tables import Table

# Default timestamp of the previous run, when the manifest of file mtimes was last saved.
LAST_RUN = "2025-07-01 00:00:00"


def land_uploads(
    spark: SparkSession, data_dir: str, max_bytes: int = uploads.MAX_UPLOAD_BYTES
) -> DataFrame:
    """Validate uploads by name and size, land the accepted ones, and return a status report."""
    raw_uploads = _read_uploads(spark, data_dir)
    uploads.store_uploads(raw_uploads, new_scratch_folder(spark, "landing"), max_bytes)
    return uploads.landing_report(raw_uploads, max_bytes)


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads, then list every file in the landing folders with its size and mtime."""
    root = new_scratch_folder(spark, "landing")
    uploads.store_uploads(_read_uploads(spark, data_dir), root)
    return uploads.file_listing(spark, root)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every uploaded file into records, each an array of field values."""
    return scan_files(
        _read_uploads(spark, data_dir).select("upload_id", "content")
    ).drop("header")


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's delimiter, usable columns and kept, padded and skipped record counts."""
    return describe_files(_read_uploads(spark, data_dir).select("upload_id", "content"))


def conform_project_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every uploaded project file and conform it to one schema, regardless of its header."""
    return conform.conform_project_files(
        uploads.validate_uploads(_read_uploads(spark, data_dir))
    )


def conform_organization_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables for each participation file, and report columns and row counts."""
    extracts = Extracts(spark, data_dir)
    conformed = conform.conform_organization_files(
        uploads.validate_uploads(extracts.read("bronze_uploads"))
    )
    grouped = extracts.store("organization_files", conformed).groupBy(
        "upload_id", "table_name", "column_names"
    )
    return grouped.agg(count("*").alias("row_count"))


def conform_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract projects, numbered codes and labels from every uploaded topic and programme file."""
    return conform.conform_code_files(
        uploads.validate_uploads(_read_uploads(spark, data_dir))
    )


def infer_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed CSV file into silver with an inferred schema, and profile its columns."""
    extracts = Extracts(spark, data_dir)
    tables = InferredTables(spark, extracts.lake.silver)
    tables.load(
        uploads.latest_uploads(uploads.watched_uploads(extracts.read("bronze_uploads")))
    )
    return tables.profile()


def overwrite_unless_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each source file's latest non-empty snapshot, and report the empty ones skipped."""
    extracts = Extracts(spark, data_dir)
    raw_uploads = extracts.read("bronze_uploads")
    snapshots = materialize(uploads.latest_non_empty_snapshots(raw_uploads))
    stored = extracts.store(
        "snapshots", uploads.snapshot_records(raw_uploads, snapshots)
    )
    counts = stored.groupBy(*uploads.FILE_KEY).agg(count("*").alias("row_count"))
    report = snapshots.join(counts, list(uploads.FILE_KEY), "left").fillna(
        {"row_count": 0}
    )
    return report.select(*uploads.FILE_KEY, "upload_id", "row_count", "skips", "stale")


def changed_files(
    spark: SparkSession, data_dir: str, last_run: str = LAST_RUN, force: bool = False
) -> DataFrame:
    """Save a manifest of file mtimes as of ``last_run``, and return the files changed since."""
    raw_uploads = _read_uploads(spark, data_dir)
    manifest = Manifest(
        Table(spark, new_scratch_folder(spark, "file_times")), uploads.FILE_KEY
    )
    prior_uploads = raw_uploads.filter(
        col("received_at") < lit(last_run).cast("timestamp_ntz")
    )
    manifest.save(uploads.file_times(prior_uploads))
    return manifest.changed(uploads.file_times(raw_uploads), force)


def refresh_plan(
    spark: SparkSession, data_dir: str, last_run: str = LAST_RUN
) -> DataFrame:
    """List each folder's tables to rebuild for changes since ``last_run``, in dependency order."""
    return uploads.build_refresh_plan(changed_files(spark, data_dir, last_run))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).read("bronze_uploads")
