"""Independent DuckDB SQL reference implementations of the queries over the input tables.

The statements favour readability over speed, and the tests compare the Spark plans against them.
Each file can select from any other SQL file in this package by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    entries = resources.files(__name__).iterdir()
    return {
        e.name.removesuffix(".sql"): e.read_text("utf-8")
        for e in entries
        if e.name.endswith(".sql")
    }


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = (
        dep
        for ref in table_refs
        if ref in _load_sql_files()
        for dep in _resolve_dependencies(ref)
    )
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build the SQL statement for `name`, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
