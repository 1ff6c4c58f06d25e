"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour clarity over speed and are used to validate the Spark code. Each is stored in the ``sql``
directory next to its job. A ``-- uses:`` line lists the other queries that it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_specification(name: str) -> bool:
    return name in _FILES


def specification(name: str) -> str:
    """Build a self-contained query with its dependencies included as common table expressions."""
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = _FILES[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        sql_by_name.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS MATERIALIZED (\n{sql})"
        for query_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
