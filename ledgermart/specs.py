"""Reference SQL specs for validating query results against a second engine.

Each package stores its specs in ``sql/<name>.sql``, written for DuckDB over views named after the
dataset's tables. A ``-- needs: a, b`` line before a query declares other specs that it can reference by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PATTERN = re.compile(r"-- needs: (.+)\n(?:--.*\n)*( *WITH )?")


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _SQL_FILES


def load_spec_sql(name: str) -> str:
    """Load the named spec as executable SQL, with its dependencies inlined."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Inline a statement's dependencies as common table expressions."""

    def build_with_clause(match: re.Match[str]) -> str:
        ctes = ",\n".join(
            f"{name} AS (\n{sql})"
            for name, sql in _resolve_dependencies(match[1]).items()
        )
        return f"WITH {ctes}{',' if match[2] else ''}\n"

    return _DEPENDENCY_PATTERN.sub(build_with_clause, statement)


def _resolve_dependencies(names: str) -> dict[str, str]:
    """Return the named statements and their transitive dependencies in topological order."""
    statements: dict[str, str] = {}
    for name in names.split(", "):
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for match in _DEPENDENCY_PATTERN.finditer(sql):
            statements |= _resolve_dependencies(match[1])
        statements[name] = sql
    return statements
