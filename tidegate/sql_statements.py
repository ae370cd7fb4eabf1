"""DuckDB SQL reference implementations of the predefined queries.

Each package keeps its statements in its ``sql`` directory. They favor clarity over scalability, and
the tests validate the Spark queries against them. A statement references input tables by name and
declares its dependencies on other statements in a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str, *extra_roots: Path) -> str:
    """Build the SQL for statement ``name``, with its dependencies as common table expressions."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    ordered_ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ordered_ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ordered_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
