"""Lineage from exports to tables, derived from the inputs that each builder declares."""

import logging
from collections.abc import Iterable

from grantlake.plans.gold import GOLD_TABLES
from grantlake.plans.silver import SILVER_TABLES, SOURCE_FILES

log = logging.getLogger(__name__)

SEARCH_TABLE = "project_search"

# Maps each refreshed table to its input files or tables, in topological order.
TABLE_DEPENDENCIES = {
    **{name: (table.source_file,) for name, table in SILVER_TABLES.items()},
    **{name: table.inputs for name, table in GOLD_TABLES.items()},
    SEARCH_TABLE: ("dim_project",),
}


def get_layer(table_name: str) -> str:
    """Return the layer that stores a table. Reports and other extra tables default to gold."""
    if table_name in SILVER_TABLES:
        return "silver"
    return "search" if table_name == SEARCH_TABLE else "gold"


def filter_known_files(paths: Iterable[str] | None) -> list[str]:
    """Return the base names of known exports in ``paths`` and warn about others. None means all."""
    if paths is None:
        return list(SOURCE_FILES)
    names = {path.rpartition("/")[2] for path in paths}
    for name in sorted(names.difference(SOURCE_FILES)):
        log.warning("%s is not a known export and is ignored", name)
    return [name for name in SOURCE_FILES if name in names]


def get_downstream_tables(changed: Iterable[str]) -> list[str]:
    """Return all tables downstream of the changed files or tables, in build order."""
    stale, downstream = set(changed), []
    for table, inputs in TABLE_DEPENDENCIES.items():
        if stale.intersection(inputs):
            stale.add(table)
            downstream.append(table)
    return downstream
