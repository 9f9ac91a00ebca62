"""Reference DuckDB SQL that defines each query's result, independently of the Spark code.

Each statement is a file in a `sql` directory next to the query's code. It reads the warehouse's
tables as views, and may select from another statement by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def get_statement(name: str) -> str:
    """Return the executable SQL for a query, with its dependencies resolved."""
    return resolve_dependencies(_load_sql_files()[name])


def resolve_dependencies(sql: str) -> str:
    """Prepend a CTE to `sql` for each statement it depends on."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"
        for name in _needed_by(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _needed_by(sql: str) -> list[str]:
    """Return the transitive dependencies of `sql` in topological order."""
    deps = filter(has_statement, re.findall(r"\b(?:FROM|JOIN) (\w+)", sql))
    return list(
        dict.fromkeys(
            n for name in deps for n in (*_needed_by(_load_sql_files()[name]), name)
        )
    )
