"""DuckDB reference SQL that defines the expected result of each query, written for clarity rather than scale.

Each statement is named after its query and stored in the ``sql`` folder next to the query's code. Tests compare
the two results. A ``-- uses: a, b`` line makes the statements ``a`` and ``b`` available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies, ready to run against views of the snapshot tables."""
    return resolve_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def resolve_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statement})"
        for name, statement in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for name in (
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ):
        if name not in dependencies:
            statement = _SQL_FILES[name].read_text(encoding="utf-8")
            _collect_dependencies(statement, dependencies)
            dependencies[name] = statement
