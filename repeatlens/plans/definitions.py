"""Reference implementations of the queries in plain DuckDB SQL, used to verify their results independently.

Each ``.sql`` file reads the input tables by name. Its ``-- uses:`` line lists the other ``.sql`` files that it reads
as tables. The statements favour clear correctness over performance and are intended for test-sized data.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    return prepend_definitions(read_sql_text(name))


def prepend_definitions(statement: str) -> str:
    """Prepend the ``-- uses:`` dependencies of ``statement`` as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{read_sql_text(dep)})"
        for dep in resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def resolve_dependencies(statement: str) -> list[str]:
    """Return the transitive dependencies of ``statement`` in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(read_sql_text(name)), name)
        )
    )


def list_definition_names() -> list[str]:
    """List the names of all SQL definitions, both queries and their shared steps."""
    return sorted(_find_sql_files())


def read_sql_text(name: str) -> str:
    """Read the raw contents of the named SQL file."""
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
