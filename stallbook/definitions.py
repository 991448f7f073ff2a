"""Reference SQL for the exact queries, used to validate their results on another engine.

Each package stores one DuckDB SQL file per query function in its `sql` directory. The queries
reference the input tables by name, along with the shared views defined under `sources`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

SHARED_VIEWS = (
    "sales",
    "deliveries",
    "first_deliveries",
    "parsed_lines",
    "staged_records",
)


def _read(package: str, name: str) -> str | None:
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8").strip() if sql_file.is_file() else None


def with_shared_views(query_sql: str) -> str:
    """Make a query self-contained by prepending the shared views it depends on as CTEs."""
    ctes: list[str] = []
    for name in reversed(SHARED_VIEWS):
        if any(re.search(rf"(FROM|JOIN) {name}\b", sql) for sql in (query_sql, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read('stallbook.sources', name)}\n)")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query_sql}\n)"
        if ctes
        else query_sql
    )


def get_sql_definition(query: Callable) -> str | None:
    """Return the self-contained reference SQL for `query`, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    query_sql = _read(package, query.__name__) if package else None
    return query_sql and with_shared_views(query_sql)
