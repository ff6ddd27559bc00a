"""DuckDB reference queries that independently reproduce exact results, loaded from the jobs' `sql/` folders.

Each definition reads input tables as views and can declare dependencies on other definitions with a
`-- uses: a, b` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        file.stem: file for file in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_find_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    match = re.search(
        r"^-- uses: (.+)$", _find_sql_files()[name].read_text(), re.MULTILINE
    )
    direct_deps = match.group(1).split(", ") if match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_find_sql_files()[cte_name].read_text()})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
