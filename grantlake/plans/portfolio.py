"""Project portfolio reports: quarterly status, science field rollups and snapshot diffs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    avg,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    quarter,
    size,
    split,
    struct,
    when,
    year,
)

from grantlake.operators.joins import lookup_join
from grantlake.operators.ranking import keep_first
from grantlake.plans.gold import with_project_key
from grantlake.plans.silver import clean_project_records, latest_update_order

# Columns compared between two versions of a project, in reporting order.
COMPARED_COLUMNS = (
    "acronym",
    "title",
    "abstract",
    "start_date",
    "end_date",
    "total_cost",
    "ec_max_contribution",
    "country",
    "status",
)


def status_by_quarter(projects: DataFrame) -> DataFrame:
    """Count started, ended and running projects by status and quarter."""
    event = posexplode(array("start_date", "end_date")).alias("position", "moment")
    is_start = col("position") == 0
    status_window = Window.partitionBy("status").orderBy("year", "quarter")
    running = F.sum(col("started") - col("ended")).over(status_window).alias("running")
    return (
        projects.filter(col("end_date") >= col("start_date"))
        .select("status", "duration_days", event)
        .groupBy(
            "status", year("moment").alias("year"), quarter("moment").alias("quarter")
        )
        .agg(
            count_if(is_start).alias("started"),
            count_if(~is_start).alias("ended"),
            avg(when(is_start, col("duration_days"))).alias("mean_duration_days"),
        )
        .select(
            "status",
            "year",
            "quarter",
            "started",
            "ended",
            running,
            "mean_duration_days",
        )
    )


def science_field_rollup(projects: DataFrame, terms: DataFrame) -> DataFrame:
    """Count distinct projects and sum their maximum EC contributions at each taxonomy node."""
    segments = array_remove(split("term_path", "/"), "")
    node_path = concat(lit("/"), array_join(F.slice("pieces", 1, col("depth")), "/"))
    nodes = (
        with_project_key(terms)
        .select("project_id", segments.alias("pieces"))
        .select("*", posexplode("pieces"))
        .withColumn("depth", col("pos") + 1)
        .select("project_id", node_path.alias("node"), "depth")
        .distinct()
    )
    return (
        lookup_join(
            nodes, projects.select("project_id", "ec_max_contribution"), "project_id"
        )
        .groupBy("node", "depth")
        .agg(
            count("*").alias("projects"), F.sum("ec_max_contribution").alias("funding")
        )
    )


def snapshot_diff(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the projects added or changed by their latest update, with the changed columns."""
    cleaned = clean_project_records(updates).dropna(subset="project_id")
    latest_updates = keep_first(cleaned, ["project_id"], latest_update_order())
    existing = projects.select("project_id", struct(*COMPARED_COLUMNS).alias("old"))
    is_existing = col("old").isNotNull()
    changed_columns = [
        when(is_existing & ~col(name).eqNullSafe(col("old")[name]), name)
        for name in COMPARED_COLUMNS
    ]
    return (
        latest_updates.join(existing, "project_id", "left")
        .select(
            "project_id",
            when(is_existing, "changed").otherwise("added").alias("change"),
            array_compact(array(*changed_columns)).alias("changed_columns"),
            "update_id",
        )
        .filter((col("change") == "added") | (size("changed_columns") > 0))
    )
