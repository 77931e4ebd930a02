"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each ``.sql`` file is stored next to its query, is named after it and contains one SELECT. It references raw
tables and other queries by name; ``build_statement`` prepends those queries as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    folders = (
        folder for folder in resources.files(__package__).iterdir() if folder.is_dir()
    )
    files = (
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in files
    }


def names() -> list[str]:
    """Return the sorted names of all queries that have a SQL file."""
    return sorted(_load_sql_files())


def select(name: str) -> str:
    """Return the query's SELECT statement without its dependencies."""
    return _load_sql_files()[name]


def resolve_dependencies(name: str) -> list[str]:
    """Return the query's transitive dependencies in topological order."""
    direct_deps = [
        ref
        for ref in _TABLE_REFERENCE.findall(select(name))
        if ref in _load_sql_files() and ref != name
    ]
    return list(
        dict.fromkeys(
            dep for ref in direct_deps for dep in (*resolve_dependencies(ref), ref)
        )
    )


def build_statement(name: str) -> str:
    """Build a SQL statement that inlines the query's dependencies as CTEs and requires only the raw tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{select(cte_name)}\n)"
        for cte_name in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
