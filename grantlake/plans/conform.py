"""Silver and gold transformations applied per file to uploads with schema drift.

Inputs are uploads with their base file name in ``name``; each function filters to the files it
handles. Groups never span files, so group size is bounded by a single upload.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    col,
    create_map,
    dense_rank,
    explode,
    lit,
    size,
    transform,
    when,
)

from grantlake.functions.coercion import to_amount, to_timestamp, to_year
from grantlake.functions.dates import duration_days
from grantlake.functions.text import trim_space
from grantlake.operators.columns import convert_existing_columns, with_columns_no_inline
from grantlake.operators.csv_files import (
    get_cell_by_name,
    resolve_header_name,
    scan_files,
    valid_header_names,
)
from grantlake.operators.ranking import keep_first
from grantlake.plans.gold import PROGRAMS, PROJECT_KEY_ALIASES, TOPICS
from grantlake.plans.silver import (
    ORGANIZATION_ATTRIBUTES,
    PARTICIPATION_CLEANING,
    PROJECT_CLEANING,
)
from grantlake.sources.bronze import header_of

CODE_FILES = ("topics.csv", "legalBasis.csv")


def conform_project_files(uploads: DataFrame) -> DataFrame:
    """Return the first record per project in each ``project.csv``, with typed columns.

    Files without a key column are deduplicated on the whole cleaned record, keeping the first.
    """
    header = col("header")
    header_names = col("names")
    keywords_pos = array_position(header, "keywords").cast("int")
    valid_names = valid_header_names(
        when(keywords_pos > 0, F.slice(header, 1, keywords_pos)).otherwise(header)
    )

    def get_field(*candidates: str) -> Column:
        return get_cell_by_name(resolve_header_name(header_names, *candidates))

    has_key = resolve_header_name(header_names, "projectID", "id").isNotNull()
    cleaned = _read_records(uploads, valid_names, "project.csv").select(
        "upload_id",
        "record_no",
        trim_space(get_field("projectID", "id")).alias("project_id"),
        get_field("title").alias("title"),
        get_field("status").alias("status"),
        to_timestamp(get_field("startDate")).alias("start_date"),
        to_timestamp(get_field("endDate")).alias("end_date"),
        to_amount(get_field("totalCost")).alias("total_cost"),
        to_year(get_field("year")).alias("stated_year"),
        array_contains(header_names, "year").alias("states_year"),
        when(~has_key, _clean_cells(header_names, PROJECT_CLEANING)).alias(
            "whole_record"
        ),
    )
    year = when(col("states_year"), col("stated_year")).otherwise(F.year("start_date"))
    return keep_first(
        cleaned, ["upload_id", "project_id", "whole_record"], ["record_no"]
    ).select(
        "upload_id",
        "record_no",
        "project_id",
        "title",
        "status",
        "start_date",
        "end_date",
        duration_days(col("start_date"), col("end_date")).alias("duration_days"),
        "total_cost",
        year.alias("year"),
    )


def conform_organization_files(uploads: DataFrame) -> DataFrame:
    """Split each ``organization.csv`` into cleaned, deduplicated rows for its two silver tables.

    Schemas differ between files, so each row holds its ``column_names`` and ``values`` as strings.
    """
    header_names = col("names")
    attributes = [header_of(name) for name in ORGANIZATION_ATTRIBUTES]
    info_cols = array_intersect(lit(attributes), header_names)
    link_cols = array_except(
        header_names, array_remove(lit(attributes), "organisationID")
    )
    needs_key_rename = ~array_contains(header_names, "projectID")

    def normalize_header(name: Column) -> Column:
        return when(needs_key_rename & (name == "projectId"), "projectID").otherwise(
            name
        )

    columns_by_table = create_map(
        lit("organizations_info"), info_cols, lit("organizations_project"), link_cols
    )
    return (
        _read_records(uploads, valid_header_names(col("header")), "organization.csv")
        .select("*", explode(columns_by_table).alias("table_name", "chosen"))
        .filter(size("chosen") > 0)
        .groupBy(
            "upload_id",
            "table_name",
            transform("chosen", normalize_header).alias("column_names"),
            _clean_cells(col("chosen"), PARTICIPATION_CLEANING, normalize_header).alias(
                "values"
            ),
        )
        .agg(F.min("record_no").alias("record_no"))
    )


def participation_records(uploads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and clean ``columns`` from each ``organization.csv``; missing columns are null."""
    headers = {name: [header_of(name)] for name in columns}
    if "project_id" in headers:
        headers["project_id"].append("projectId")
    cells = [
        get_cell_by_name(resolve_header_name(col("names"), *headers[column])).alias(
            column
        )
        for column in columns
    ]
    records = _read_records(uploads, col("header"), "organization.csv")
    return convert_existing_columns(
        records.select("upload_id", "record_no", *cells), PARTICIPATION_CLEANING
    )


def code_columns(header_names: Column) -> tuple[Column, Column, Column]:
    """Resolve the names of a code file's key, code and label columns, where present."""
    key = resolve_header_name(header_names, "projectID", *PROJECT_KEY_ALIASES)

    def resolve_for_file(
        available: Column, topic_cols: tuple[str, ...], program_cols: tuple[str, ...]
    ) -> Column:
        return when(
            col("name") == "topics.csv",
            resolve_header_name(available, *map(header_of, topic_cols)),
        ).otherwise(resolve_header_name(available, *map(header_of, program_cols)))

    code = resolve_for_file(
        array_remove(header_names, key), TOPICS.code_columns, PROGRAMS.code_columns
    )
    return (
        key,
        code,
        resolve_for_file(header_names, TOPICS.label_columns, PROGRAMS.label_columns),
    )


def conform_code_files(uploads: DataFrame) -> DataFrame:
    """Return the distinct (project, code, label) rows of each topic and programme file.

    ``code_id`` numbers the codes within a file by first occurrence.
    """
    key, code, label = code_columns(col("names"))
    first_seen = F.min("record_no").over(Window.partitionBy("upload_id", "code"))
    code_id = dense_rank().over(Window.partitionBy("upload_id").orderBy("first_seen"))
    return (
        _read_records(uploads, col("header"), *CODE_FILES)
        .select(
            "upload_id",
            "record_no",
            trim_space(get_cell_by_name(key)).alias("project_id"),
            get_cell_by_name(code).alias("code"),
            get_cell_by_name(label).alias("label"),
        )
        .filter(col("code").isNotNull())
        .repartition("upload_id")
        .withColumn("first_seen", first_seen)
        .select(
            "upload_id",
            "project_id",
            code_id.cast("bigint").alias("code_id"),
            "code",
            "label",
        )
        .filter(col("project_id").isNotNull())
        .distinct()
    )


def _read_records(
    uploads: DataFrame, header_names: Column, *file_names: str
) -> DataFrame:
    """Read the records of the given files, adding their usable header names as ``names``."""
    files = uploads.filter(col("name").isin(*file_names)).select(
        "upload_id", "name", "content"
    )
    return with_columns_no_inline(scan_files(files), names=header_names)


def _clean_cells(
    header_names: Column,
    cleaners: Mapping[str, Callable[[Column], Column]],
    normalize_header: Callable[[Column], Column] = lambda name: name,
) -> Column:
    """Clean the named cells and cast them to canonical strings, so equal values compare equal."""

    def clean_cell(name: Column) -> Column:
        text = get_cell_by_name(name)
        for cleaner in dict.fromkeys(cleaners.values()):
            headers = [
                header_of(column) for column in cleaners if cleaners[column] is cleaner
            ]
            value = cleaner(get_cell_by_name(name))
            # Adding zero normalizes -0.0 to 0.0.
            canonical = (value + 0.0 if cleaner is to_amount else value).cast("string")
            text = when(normalize_header(name).isin(headers), canonical).otherwise(text)
        return text

    return transform(header_names, clean_cell)
