"""Reader for the CSV exports in the bronze layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, raise_error, when

from grantlake.functions.csv_text import parse_csv_fields, detect_csv_delimiter
from grantlake.operators.columns import LINE_NO, with_columns_no_inline
from grantlake.sources import filesystem
from grantlake.sources.csv_records import read_records
from grantlake.sources.inline import create_local_dataframe, empty_dataframe

# Maps source CSV headers to lake column names.
# Unmapped headers are left unchanged.
COLUMN_NAMES = {
    "projectID": "project_id",
    "startDate": "start_date",
    "endDate": "end_date",
    "totalCost": "total_cost",
    "ecMaxContribution": "ec_max_contribution",
    "fundingScheme": "funding_scheme",
    "contentUpdateDate": "content_update_date",
    "organisationID": "organisation_id",
    "vatNumber": "vat_number",
    "shortName": "short_name",
    "activityType": "activity_type",
    "postCode": "post_code",
    "nutsCode": "nuts_code",
    "organizationURL": "organization_url",
    "ecContribution": "ec_contribution",
    "netEcContribution": "net_ec_contribution",
    "topicCode": "topic_code",
    "topicName": "topic_name",
    "legalBasis": "legal_basis",
}


def read_csv(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV export as string columns, preceded by a ``line_no`` that increases in file order.

    ``path`` is a single file of any size, or a directory of part files that share a header and are
    read in name order. The delimiter is a semicolon if the header has one, otherwise a comma.
    Records with too many fields are dropped and short records are padded. Fields that are empty or
    in ``null_tokens`` become null. A missing or empty export returns no columns and no rows.
    """
    records = read_records(spark, path) if filesystem.exists(spark, path) else None
    if records is None:
        return empty_dataframe(spark)
    record, cells = col("record"), col("cells")
    header_df = create_local_dataframe(spark, [(records.header,)], "record string")
    delimiter, header = header_df.select(
        sep := detect_csv_delimiter(record), parse_csv_fields(record, sep)
    ).first()
    matches_header = cells == lit(header).cast("array<string>")
    header_error = raise_error(
        f"A CSV header does not conform to that of the first part of {path}"
    )
    is_valid = when(~col("is_header"), F.size(cells) <= len(header)).when(
        ~matches_header, header_error
    )
    columns = [
        when(~get(cells, i).isin("", *null_tokens), get(cells, i)).alias(name)
        for i, name in enumerate(normalize_column_names(header))
    ]
    parsed_df = with_columns_no_inline(
        records.rows, cells=parse_csv_fields(record, lit(delimiter))
    )
    return parsed_df.filter(is_valid).select(LINE_NO, *columns)


def header_of(column: str) -> str:
    """Return the source CSV header for a lake column name."""
    return next(
        (header for header, name in COLUMN_NAMES.items() if name == column), column
    )


def normalize_column_names(header: Sequence[str | None]) -> list[str]:
    """Map a header to column names that are unique under Spark's case-insensitive resolution.

    A blank name becomes ``unnamed_<position>``. Among duplicates, the first lowercase name is kept
    and the others are suffixed with their position.
    """
    names = [
        COLUMN_NAMES.get(name, name) or f"unnamed_{i}" for i, name in enumerate(header)
    ]
    used_names = {LINE_NO}
    for i in sorted(range(len(names)), key=lambda i: names[i] != names[i].lower()):
        while names[i].lower() in used_names:
            names[i] = f"{names[i]}_{i}"
        used_names.add(names[i].lower())
    return names


def _read_header(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    lines = spark.read.text(path).filter(col("value") != "").take(HEADER_LINES)
    text = "".join(f"{line.value}\n" for line in lines)
    delimiter = ";" if ";" in re.sub(QUOTED, "", text).partition("\n")[0] else ","
    records = csv.reader((f"{line.value}\n" for line in lines), delimiter=delimiter)
    return delimiter, next(records, [])


def _split_if_large(spark: SparkSession, path: str, delimiter: str) -> str:
    part_size = min(
        size_setting(spark, "spark.sql.files.maxPartitionBytes"), MAX_PART_BYTES
    )
    size = filesystem.file_size(spark, path) if path.endswith(".csv") else 0
    return (
        cut_into_parts(spark, path, size, delimiter, part_size)
        if size > part_size
        else path
    )


def _part_offsets(parsed_df: DataFrame, path: str) -> DataFrame:
    """Return each part file's start offset in MiB, as if concatenated in name order."""
    encoded_names = {
        unquote(name): name for name in map(posixpath.basename, parsed_df.inputFiles())
    }
    offsets, start = [], 0
    for part in sorted(
        filesystem.list_folder(parsed_df.sparkSession, path),
        key=lambda entry: entry.name,
    ):
        if part.name in encoded_names:
            offsets.append((encoded_names[part.name], start))
            start += (part.size >> SPLIT_BITS) + 1
    return create_local_dataframe(
        parsed_df.sparkSession, offsets, "_part string, _first_split bigint"
    )
