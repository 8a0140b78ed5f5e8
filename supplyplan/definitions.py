"""Reference SQL queries that define each job's output, for DuckDB and the default settings.

The queries live in ``sql/`` next to the jobs. They are written for clarity, not for scale, and the tests
compare each job against its query. A ``-- uses: a, b`` line declares dependencies on other queries.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all job queries and their shared dependencies."""
    return list(_find_sql_files())


def sql(name: str) -> str:
    """Return a query with its dependencies as CTEs, ready to run on views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    ctes = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {name: query}
