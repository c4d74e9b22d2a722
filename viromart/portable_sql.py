"""Reference SQL implementations of the jobs, used to validate their results with DuckDB.

Each query is a file in the ``sql`` directory next to its job, and references the warehouse and
landing tables by name. A directive such as ``-- uses: detections, file_cells as delivered_cells``
prepends other files as common table expressions (CTEs); the first definition of a name takes
precedence.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def list_sql_names() -> list[str]:
    return sorted(_files())


def portable_sql(name: str) -> str:
    """Return the SQL statement for ``name`` with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def load_query(query_name: str) -> str:
        sql = _files()[query_name].read_text()
        for dependency in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                ctes[alias or source] = load_query(source)
        return sql

    statement = load_query(name)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nFROM (\n{statement})"
