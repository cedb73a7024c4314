"""A wide star schema whose fact holds topic, policy priority and programme keys without bridges.

Every dimension has exactly one row per key, so joins never fan out the fact table. It is built
from the silver tables and the gold star schema, and requires all their standard columns.
"""

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from grantlake.operators.columns import LINE_NO, union_all
from grantlake.operators.concurrency import run_concurrently
from grantlake.operators.joins import lookup_join
from grantlake.operators.ranking import keep_first
from grantlake.operators.sequences import number_rows
from grantlake.plans.gold import (
    PROGRAMS,
    TOPICS,
    distinct_participations,
    with_project_key,
)
from grantlake.plans.lake import TableProvider
from grantlake.sources.scratch import materialize


def project_keys(tables: TableProvider) -> DataFrame:
    """Assign a gapless ``project_sk`` to each project with a non-null id, in file order."""
    project_ids = tables["project"].select(LINE_NO, "project_id").dropna()
    return number_rows(project_ids, [LINE_NO], "project_sk").drop(LINE_NO)


def dim_project_keyed(tables: TableProvider) -> DataFrame:
    """Return projects with a surrogate key, timestamps cast to dates and their first programme."""
    codes = PROGRAMS.coded(tables["legalBasis"]).dropna(
        subset=["project_id", "program_code"]
    )
    first_codes = keep_first(codes, ["project_id"]).select("project_id", "program_code")
    return (
        tables["dim_project"]
        .join(project_keys(tables), "project_id")
        .join(first_codes, "project_id", "left")
        .select(
            "project_sk",
            "project_id",
            "title",
            "abstract",
            col("program_code").alias("program"),
            "country",
            col("start_date").cast("date"),
            col("end_date").cast("date"),
            "duration_days",
            "year",
        )
    )


def dim_organization_keyed(tables: TableProvider) -> DataFrame:
    """Deduplicate organisations by id, keeping the first record and first non-null activity type."""
    with_type = tables["organizations_project"].dropna(
        subset=["organisation_id", "activity_type"]
    )
    types = keep_first(with_type, ["organisation_id"]).select(
        "organisation_id", "activity_type"
    )
    organizations = tables["dim_organization"].dropna(subset="organisation_id")
    return (
        keep_first(organizations, ["organisation_id"], ["org_sk"])
        .join(types, "organisation_id", "left")
        .select("org_sk", "organisation_id", "name", "activity_type", "country")
    )


def dim_topic_keyed(tables: TableProvider) -> DataFrame:
    """Return one row per topic code, keyed by the same id as the topic bridge table."""
    return _build_code_dimension(
        TOPICS.coded(tables["topics"]), "topic_sk", "topic_code", "topic_name"
    )


def dim_legal_basis(tables: TableProvider) -> DataFrame:
    """Return one row per programme code, keyed by the same id as the programme bridge table."""
    records = PROGRAMS.coded(tables["legalBasis"])
    return _build_code_dimension(records, "legal_sk", "program_code", "program_name")


def dim_policy_priority(tables: TableProvider) -> DataFrame:
    """Return one row per policy priority code, with a surrogate key."""
    return _build_code_dimension(
        tables["policyPriorities"], "priority_sk", "code", "label"
    )


def project_web_counts(tables: TableProvider) -> DataFrame:
    """Count web items and web links per project."""
    counts = _count_rows_per_project(
        num_web_items=with_project_key(tables["webItem"]),
        num_links=with_project_key(tables["webLink"]),
    )
    projects = tables["dim_project"].select("project_id").dropna()
    return projects.join(counts, "project_id", "left").fillna(0)


def wide_funding_fact(tables: TableProvider) -> DataFrame:
    """Build the fact table at the grain of project, organisation, topic, priority and programme.

    An organisation's grant is allocated evenly across its rows in the project, so amounts are
    additive across all dimensions. ``fact_id`` is non-deterministic until the table is written.
    """
    surrogate_keys, priority_bridge = run_concurrently(
        tables["project"].sparkSession,
        lambda: project_keys(tables),
        lambda: _priority_bridge(tables),
    )
    bridges = {
        "topics": tables["bridge_project_topic"].withColumnRenamed(
            "topic_id", "topic_sk"
        ),
        "priorities": priority_bridge,
        "programs": tables["bridge_project_program"].withColumnRenamed(
            "program_id", "legal_sk"
        ),
    }
    num_combinations = reduce(
        mul, (greatest(name, lit(1)).cast("bigint") for name in bridges)
    )
    projects = materialize(
        tables["dim_project"]
        .select("project_id", "duration_days")
        .join(surrogate_keys, "project_id")
        .join(project_web_counts(tables), "project_id")
        .join(_count_rows_per_project(**bridges), "project_id", "left")
        .withColumn("combinations", num_combinations)
        .drop(*bridges)
    )

    orgs_by_id = tables["dim_organization"].groupBy("organisation_id")
    canonical_org_keys = orgs_by_id.agg(F.min("org_sk").alias("org_sk"))
    participation_key = ["project_id", "organisation_id"]
    grants = (
        distinct_participations(tables["organizations_project"])
        .groupBy(*participation_key)
        .agg(F.sum("ec_contribution").alias("grant"))
    )
    keyed_grants = lookup_join(grants, canonical_org_keys, "organisation_id")
    return (
        lookup_join(
            keyed_grants,
            [projects, *bridges.values()],
            "project_id",
            "left",
            participation_key,
        )
        .filter(col("project_sk").isNotNull())
        .select(
            monotonically_increasing_id().alias("fact_id"),
            "project_sk",
            "org_sk",
            "topic_sk",
            "priority_sk",
            "legal_sk",
            (col("grant") / col("combinations")).alias("funding_amount"),
            "duration_days",
            "num_web_items",
            "num_links",
        )
    )


WIDE_TABLES = {
    "dim_project_keyed": dim_project_keyed,
    "dim_organization_keyed": dim_organization_keyed,
    "dim_topic_keyed": dim_topic_keyed,
    "dim_legal_basis": dim_legal_basis,
    "dim_policy_priority": dim_policy_priority,
    "wide_funding_fact": wide_funding_fact,
}


def _build_code_dimension(
    df: DataFrame, key_col: str, code_col: str, label_col: str
) -> DataFrame:
    """Number the distinct codes by first appearance, keeping each one's first non-null label."""
    label_line_no = when(col(label_col).isNotNull(), col(LINE_NO))
    codes = (
        df.dropna(subset=code_col)
        .groupBy(col(code_col).alias("code"))
        .agg(
            F.min(LINE_NO).alias(LINE_NO),
            min_by(label_col, label_line_no).alias("label"),
        )
    )
    return number_rows(codes, [LINE_NO], key_col).select(key_col, "code", "label")


def _priority_bridge(tables: TableProvider) -> DataFrame:
    links = (
        with_project_key(tables["policyPriorities"])
        .select("project_id", "code")
        .distinct()
    )
    priority_keys = dim_policy_priority(tables).drop("label")
    return materialize(lookup_join(links, priority_keys, "code").drop("code"))


def _count_rows_per_project(**tables: DataFrame) -> DataFrame:
    """Count rows per project in each named table, using a single shuffle."""
    tagged = union_all(
        df.select("project_id", lit(name).alias("origin"))
        for name, df in tables.items()
    )
    counts = [
        count_if(col("origin") == name).cast("int").alias(name) for name in tables
    ]
    return tagged.groupBy("project_id").agg(*counts)
