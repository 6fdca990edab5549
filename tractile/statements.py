"""DuckDB reference queries for the jobs, stored in the ``sql`` folders next to their code.

They favor simplicity over performance, and the tests compare job output against them. A query reads
the input tables, and may reference any other query by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    direct_deps = [
        relation
        for relation in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if relation in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            dep
            for relation in direct_deps
            for dep in (*_resolve_dependencies(relation), relation)
        )
    )


def build_statement(name: str) -> str:
    """Build the SQL for the named query, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS NOT MATERIALIZED (\n{_load_sql_files()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )
