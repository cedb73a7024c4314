"""Streaming jobs over raw participation records: strings, null where empty, plus ``line_no``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from grantlake.operators.columns import LINE_NO
from grantlake.operators.joins import prefilter_by_keys
from grantlake.operators.sequences import number_rows
from grantlake.plans.gold import with_project_year
from grantlake.plans.silver import (
    ORGANIZATION_ATTRIBUTES,
    PARTICIPATION_AMOUNTS,
    clean_participation_records,
)
from grantlake.sources.scratch import materialize
from grantlake.sources.tables import Table
from grantlake.streaming.batches import merge_stream

ORGANIZATIONS_SCHEMA = ", ".join(
    [
        "org_sk bigint",
        *(f"{name} string" for name in ORGANIZATION_ATTRIBUTES),
        "records bigint",
    ]
)
FUNDING_TOTALS_SCHEMA = (
    "organisation_id string, year int, participations bigint, funding double"
)
FUNDING_TOTALS_KEY = ("organisation_id", "year")


def upsert_dim_organization(
    records: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the organisation dimension table, maintaining a ``records`` count for each row.

    A new combination of attributes gets the next ``org_sk``; an existing one keeps its surrogate
    key. If batches arrive in ``line_no`` order, the keys match those of a full build.
    """
    org_records = clean_participation_records(records).select(
        LINE_NO, *ORGANIZATION_ATTRIBUTES
    )
    table = Table(records.sparkSession, path, ORGANIZATIONS_SCHEMA)
    return merge_stream(
        org_records,
        _merge_organizations,
        table,
        ["org_sk"],
        checkpoint,
        trigger_interval,
        _count_descriptions,
    )


def track_funding_totals(
    records: DataFrame,
    projects: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of participation counts and funding per organisation and project year.

    Duplicates can arrive arbitrarily late, so the streaming state retains every participation; use
    the RocksDB state store, as `build_session` does. Deduplication uses a stateful aggregation
    because ``dropDuplicates`` would shuffle all copies of a record to one task. A participation is
    new as long as it has been seen with only one batch timestamp.
    """
    id_columns = ["project_id", "organisation_id"]
    participations = (
        clean_participation_records(records)
        .dropna(subset=id_columns)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*id_columns, *PARTICIPATION_AMOUNTS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def merge_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
        return _add_totals(with_project_year(batch.filter("is_new"), projects), stored)

    table = Table(records.sparkSession, path, FUNDING_TOTALS_SCHEMA)
    return merge_stream(
        participations,
        merge_batch,
        table,
        FUNDING_TOTALS_KEY,
        checkpoint,
        trigger_interval,
    )


def _count_descriptions(batch: DataFrame) -> DataFrame:
    aggregations = F.min(LINE_NO).alias(LINE_NO), count("*").alias("records")
    return batch.groupBy(*ORGANIZATION_ATTRIBUTES).agg(*aggregations)


def _merge_organizations(batch_counts: DataFrame, stored: DataFrame) -> DataFrame:
    # A struct join key is null-safe: null fields compare as equal.
    join_key = struct(*ORGANIZATION_ATTRIBUTES).alias("description")
    incoming = batch_counts.select("*", join_key)
    existing = stored.select(join_key, "org_sk", col("records").alias("earlier"))
    existing = prefilter_by_keys(existing, incoming, "description")
    joined = materialize(incoming.join(existing, "description", "left"))
    updates = joined.dropna(subset="org_sk").withColumn(
        "records", col("records") + col("earlier")
    )
    max_key = stored.agg(F.max("org_sk")).first()[0] or 0
    inserts = number_rows(
        joined.filter(col("org_sk").isNull()), [LINE_NO], "org_sk", max_key + 1
    )
    return updates.unionByName(inserts).select(*stored.columns)


def _add_totals(new_records: DataFrame, stored: DataFrame) -> DataFrame:
    join_key = struct(*FUNDING_TOTALS_KEY).alias("key")
    aggregations = count("*").alias("more"), F.sum("ec_contribution").alias("extra")
    deltas = materialize(
        new_records.groupBy(*FUNDING_TOTALS_KEY).agg(*aggregations)
    ).select("*", join_key)
    existing = prefilter_by_keys(
        stored.select(join_key, "participations", "funding"), deltas, "key"
    )
    funding = col("funding")
    funding_delta = col("extra")
    return deltas.join(existing, "key", "left").select(
        *FUNDING_TOTALS_KEY,
        (coalesce("participations", lit(0)) + col("more")).alias("participations"),
        coalesce(funding + funding_delta, funding, funding_delta).alias("funding"),
    )
