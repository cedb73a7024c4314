"""Refresh a lake, either fully or incrementally for the exports that changed.

Throughout this module, a selection of None means everything and an empty one means nothing.
Failures raise an exception, and rerunning completes the refresh.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from grantlake.operators.columns import (
    LINE_NO,
    MissingColumnError,
    existing_columns,
    require_columns,
)
from grantlake.operators.concurrency import map_concurrently, run_concurrently
from grantlake.plans.gold import GOLD_TABLES
from grantlake.plans.lake import Lake, TableProvider
from grantlake.plans.lineage import (
    SEARCH_TABLE,
    get_downstream_tables,
    filter_known_files,
    get_layer,
)
from grantlake.plans.publish import sync_gold
from grantlake.plans.silver import SILVER_TABLES
from grantlake.plans.wide import WIDE_TABLES
from grantlake.search.collection import SearchCollection
from grantlake.search.documents import read_gold_documents
from grantlake.search.encoders import HASHING_ENCODER, TextEncoder
from grantlake.sources.scratch import materialize, scratch_scope
from grantlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Result of refreshing one table. ``rows`` is None if skipped for lack of source data."""

    layer: str
    table_name: str
    rows: int | None


@dataclass(frozen=True)
class SilverRefreshResult(RefreshResult):
    """Refresh result that includes the number of records read from the table's export."""

    records_read: int


def refresh(
    lake: Lake,
    files: Iterable[str] | None = None,
    warehouse: Warehouse | None = None,
    encoder: TextEncoder = HASHING_ENCODER,
    switch_encoder: bool = False,
) -> list[RefreshResult]:
    """Refresh silver, gold, the warehouse (if given) and search from the named exports.

    See `refresh_search` for ``encoder`` and ``switch_encoder``.
    """
    files = filter_known_files(files)
    results = refresh_tables(lake, files)
    stale = get_downstream_tables(files)

    def publish_to_warehouse() -> list[RefreshResult]:
        if warehouse is None:
            return []
        loads = sync_gold(
            lake, warehouse, [name for name in stale if name in GOLD_TABLES]
        )
        return [
            RefreshResult("warehouse", load.table_name, load.row_count or None)
            for load in loads
        ]

    def update_search_index() -> list[RefreshResult]:
        return (
            [refresh_search(lake, encoder, switch_encoder)]
            if SEARCH_TABLE in stale
            else []
        )

    published, indexed = run_concurrently(
        lake.spark, publish_to_warehouse, update_search_index
    )
    return results + published + indexed


def refresh_tables(
    lake: Lake, files: Iterable[str] | None = None
) -> list[RefreshResult]:
    """Rebuild the silver and gold tables that depend on the named exports."""
    files = filter_known_files(files)
    return refresh_silver(lake, files) + refresh_gold_for_files(lake, files)


def refresh_silver(
    lake: Lake, files: Iterable[str] | None = None
) -> list[SilverRefreshResult]:
    """Clean and load the named exports into silver, skipping empty or missing ones."""
    with scratch_scope(lake.spark):
        loads = map_concurrently(
            lake.spark, lambda file: _load_export(lake, file), filter_known_files(files)
        )
    return [result for results in loads for result in results]


def refresh_gold_for_files(
    lake: Lake, files: Iterable[str] | None
) -> list[RefreshResult]:
    """Rebuild the gold tables that depend on the named exports, from stored silver."""
    stale = get_downstream_tables(filter_known_files(files))
    return refresh_gold(lake, [name for name in stale if name in GOLD_TABLES])


def refresh_gold(
    lake: Lake, tables: Iterable[str] | None = None
) -> list[RefreshResult]:
    """Rebuild the named gold tables from stored silver, then their downstream gold tables."""
    selected = set(GOLD_TABLES if tables is None else tables)
    if unknown := selected.difference(GOLD_TABLES):
        raise ValueError(f"unknown gold tables: {', '.join(sorted(unknown))}")
    selected.update(get_downstream_tables(selected))
    with scratch_scope(lake.spark):
        return build_gold(
            lake, lake, [name for name in GOLD_TABLES if name in selected]
        )


def build_gold(
    lake: Lake, inputs: TableProvider, names: Iterable[str]
) -> list[RefreshResult]:
    """Write only the named gold tables in dependency order, running independent ones concurrently."""
    pending, results = list(names), []
    while pending:
        ready = [
            name
            for name in pending
            if set(GOLD_TABLES[name].inputs).isdisjoint(pending)
        ]
        results += map_concurrently(
            lake.spark, lambda name: _store_gold(lake, inputs, name), ready
        )
        pending = [name for name in pending if name not in ready]
    return results


def refresh_wide_star(lake: Lake) -> list[RefreshResult]:
    """Rebuild the six tables of the wide star schema from stored silver and gold."""

    def rebuild_table(name: str) -> RefreshResult:
        return _overwrite_table(lake, name, WIDE_TABLES[name](lake), None)

    with scratch_scope(lake.spark):
        return map_concurrently(lake.spark, rebuild_table, WIDE_TABLES)


def refresh_search(
    lake: Lake, encoder: TextEncoder = HASHING_ENCODER, switch_encoder: bool = False
) -> RefreshResult:
    """Upsert the stored projects into the search collection and its indexes.

    An encoder that differs from the collection's is rejected unless ``switch_encoder`` is set,
    in which case all stored documents are re-embedded.
    """
    with scratch_scope(lake.spark):
        try:
            documents = read_gold_documents(lake)
        except MissingColumnError as error:
            return _skip_table(SEARCH_TABLE, error)
        report = SearchCollection(lake.spark, lake.search, encoder).index(
            documents, switch_encoder
        )
    return RefreshResult("search", SEARCH_TABLE, report.indexed)


def _load_export(lake: Lake, file_name: str) -> list[SilverRefreshResult]:
    """Parse an export once and write all its silver tables, counting records in the same pass."""
    names = [
        name for name, table in SILVER_TABLES.items() if table.source_file == file_name
    ]
    records, observation = lake.export(file_name), Observation()
    if records.columns:
        records = records.observe(observation, F.count("*").alias("records"))
        records = materialize(records) if len(names) > 1 else records
    results = map_concurrently(
        lake.spark, lambda name: _store_silver(lake, records, name), names
    )
    count = observation.get["records"] if any(result.rows for result in results) else 0
    return [
        SilverRefreshResult(result.layer, result.table_name, result.rows, count)
        for result in results
    ]


def _store_silver(lake: Lake, records: DataFrame, name: str) -> RefreshResult:
    try:
        df = SILVER_TABLES[name].build(require_columns(records, LINE_NO))
    except MissingColumnError as error:
        return _skip_table(name, error)
    return _overwrite_table(lake, name, df, None)


def _store_gold(lake: Lake, tables: TableProvider, name: str) -> RefreshResult:
    table = GOLD_TABLES[name]
    inputs = [tables[source] for source in table.inputs]
    try:
        df = table.build(*inputs)
    except MissingColumnError as error:
        return _skip_table(name, error)
    if sort_cols := existing_columns(df, table.sorted_by):
        df = df.sortWithinPartitions(*sort_cols)
    return _overwrite_table(lake, name, df, inputs[0] if table.may_be_empty else None)


def _overwrite_table(
    lake: Lake, name: str, df: DataFrame, source: DataFrame | None
) -> RefreshResult:
    rows_written = lake.table(name).replace_unless_empty(df, source)
    if rows_written is None:
        return _skip_table(name, "no rows")
    return RefreshResult(get_layer(name), name, rows_written)


def _skip_table(name: str, reason: object) -> RefreshResult:
    log.warning("%s is left as it was: its source is missing or has %s", name, reason)
    return RefreshResult(get_layer(name), name, None)
