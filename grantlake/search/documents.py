"""Transform projects into search documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from grantlake.functions.coercion import to_integer
from grantlake.functions.text import empty_to_null, search_text
from grantlake.functions.vectors import vector_validation_error
from grantlake.operators.columns import LINE_NO, require_columns
from grantlake.operators.ranking import keep_first
from grantlake.plans.gold import with_start_year
from grantlake.plans.lake import TableProvider
from grantlake.plans.silver import clean_project_records, latest_update_order
from grantlake.sources.scratch import materialize

DOCUMENT_COLUMNS = ("id", "project_id", "title", "abstract", "country", "year")


def build_search_documents(
    projects: DataFrame, file_order: DataFrame | None = None
) -> DataFrame:
    """Build one document per integer id. ``projects`` must be unique on ``project_id``.

    When ids such as ``007`` and ``7`` parse to the same integer, the last one in the file is kept.
    Deduplication uses only the ids and their ``line_no``, taken from ``file_order`` if given, to
    avoid shuffling the text columns by integer id. An integer has only a few dozen string forms.
    """
    numeric_id = to_integer(col("project_id"))
    ids = (projects if file_order is None else file_order).filter(
        numeric_id.isNotNull()
    )
    last_line_no = F.max(LINE_NO).over(Window.partitionBy(numeric_id))
    superseded_ids = ids.withColumn("is_shadowed", col(LINE_NO) < last_line_no).filter(
        "is_shadowed"
    )
    superseded_ids = superseded_ids.select("project_id")
    if file_order is not None:
        # Materialize so that Spark knows this side is small and avoids shuffling the text columns.
        superseded_ids = materialize(superseded_ids)
    return _to_documents(projects.join(superseded_ids, "project_id", "left_anti"))


def read_gold_documents(tables: TableProvider) -> DataFrame:
    """Read the gold projects as documents. File order comes from silver because gold lacks it."""
    projects = require_columns(tables["dim_project"], "project_id")
    return build_search_documents(
        projects, require_columns(tables["project"], "project_id", LINE_NO)
    )


def updated_documents(updates: DataFrame) -> DataFrame:
    """Return each id's latest update as a document, with its ``update_id`` and ``modified_at``."""
    documents = _to_documents(
        clean_project_records(updates), "update_id", "modified_at"
    )
    return keep_first(documents, ["id"], latest_update_order())


def with_search_text(documents: DataFrame) -> DataFrame:
    """Add the ``search_text`` column used for embedding and indexing."""
    return documents.withColumn(
        "search_text", search_text(col("title"), col("abstract"))
    )


def index_audit(documents: DataFrame, vectors: DataFrame) -> DataFrame:
    """Report documents with a missing or invalid vector, and vectors without a document."""
    embedding = col("embedding")
    vector_checks = vectors.select(
        "id",
        lit(True).alias("is_listed"),
        vector_validation_error(embedding).alias("flaw"),
        array_size(embedding).alias("dims"),
    )
    problem = (
        when(col("project_id").isNull(), "no_document")
        .when(col("is_listed").isNull(), "no_vector")
        .otherwise(col("flaw"))
    )
    return (
        documents.select("id", "project_id")
        .join(vector_checks, "id", "full")
        .select("id", problem.alias("problem"), "dims")
        .dropna(subset="problem")
    )


def _to_documents(projects: DataFrame, *extra_columns: str) -> DataFrame:
    missing_columns = {"title", "abstract", "country"}.difference(projects.columns)
    with_defaults = with_start_year(projects).withColumns(
        dict.fromkeys(missing_columns, lit(""))
    )
    numeric_id = to_integer(col("project_id"))
    return with_defaults.filter(numeric_id.isNotNull()).select(
        numeric_id.cast("string").alias("id"),
        numeric_id.alias("project_id"),
        coalesce("title", lit("")).alias("title"),
        coalesce("abstract", lit("")).alias("abstract"),
        empty_to_null(col("country")).alias("country"),
        "year",
        *extra_columns,
    )
