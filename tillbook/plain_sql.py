"""Reference implementations of the job outputs in plain DuckDB SQL.

Each package has one file per result in its ``sql`` directory. The queries are written for
clarity, not for scale, and share no code with the Spark jobs, so tests can compare the two.
A first line ``-- uses: a, b`` declares the other files that a query reads as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all results that have a SQL statement."""
    return set(_texts())


def statement(name: str) -> str:
    """Build a standalone query for ``name`` over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = [
        dep for line in _USES.findall(_texts()[name]) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
