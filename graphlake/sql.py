"""Reference DuckDB queries that the tests use to verify job output.

Each query lives in the ``sql`` directory of its job's package. A header line such as
``-- uses: links, nodes`` declares dependencies on other queries, which it references as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_statement(name: str) -> str:
    """Return the named statement with its dependencies included as CTEs."""
    return with_ctes(_load_sql_sources()[name])


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_sql_sources()


def with_ctes(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_sources()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    all_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_sources()[name]), name)
    )
    return list(dict.fromkeys(all_deps))


@cache
def _load_sql_sources() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
