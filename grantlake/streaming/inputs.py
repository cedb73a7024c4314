"""Input stream schemas and a streaming reader for Parquet directories."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators.columns import empty_cells_to_null

UPLOAD_SCHEMA = (
    "upload_id bigint, batch_id bigint, folder_id bigint, file_name string, size_bytes bigint,"
    " received_at timestamp_ntz, modified_at timestamp_ntz, content string"
)
UPDATE_SCHEMA = (
    "update_id bigint, modified_at timestamp_ntz, id string, acronym string, status string,"
    " title string, abstract string, country string, start_date string, end_date string,"
    " total_cost string, ec_max_contribution string, funding_scheme string, keywords string"
)
PARTICIPATION_SCHEMA = (
    "line_no bigint, project_id string, organisation_id string, vat_number string, name string,"
    " short_name string, activity_type string, street string, post_code string, city string,"
    " country string, nuts_code string, geolocation string, organization_url string, role string,"
    " ec_contribution string, net_ec_contribution string, total_cost string"
)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``folder``, oldest first, converting empty strings to null."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return empty_cells_to_null(reader.parquet(folder))
