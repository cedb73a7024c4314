"""DuckDB reference SQL that defines the expected result of each exact query.

A statement may select from any other by name. Its dependencies are prepended as common table
expressions (CTEs), so it only requires the extracts to be registered as views.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

# Macros for the cleaning rules. ``$trim(id)`` in a statement applies the rule to column ``id``.
SQL_MACROS = {
    "cell": "nullif({0}, '')",
    "trim": r"regexp_replace(nullif({0}, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')",
    "date": (
        "CASE WHEN regexp_full_match({0},"
        r" ' *\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')"
        " AND NOT starts_with(trim({0}), '0000') THEN try_cast(trim({0}) AS TIMESTAMP) END"
    ),
    "amount": (
        r"CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        " AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    ),
    "country_key": r"regexp_replace(upper({0}), '[\t-\r\x85\pZ]+', '_', 'g')",
    "tokens": r"list_transform(regexp_extract_all({0}, '[\pL\pN]+'), lambda word: lower(word))",
}


def statement(name: str) -> str:
    """Return the fully rendered SQL for the named query."""
    return render_statement(_read_statement(name))


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def render_statement(body: str) -> str:
    """Make a statement self-contained by prepending dependencies as CTEs and expanding macros."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql}\n)"
        for name, sql in _collect_dependencies(body, {}).items()
    )
    sql = f"WITH {ctes}\nSELECT * FROM (\n{body}\n)" if ctes else body
    return re.sub(
        r"\$(\w+)\(([\w.]+)\)", lambda match: SQL_MACROS[match[1]].format(match[2]), sql
    )


def _read_statement(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()


def _collect_dependencies(body: str, dependencies: dict[str, str]) -> dict[str, str]:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
        if name not in dependencies and has_statement(name):
            _collect_dependencies(_read_statement(name), dependencies)
            dependencies[name] = _read_statement(name)
    return dependencies
