"""Reference SQL that defines each query's expected result, for validation against a second engine.

The statements use DuckDB's dialect, read the snapshot tables by name, and assume the default options
and an ``as_of`` of 2024-01-31. They favour readability over performance. A ``-- uses: a, b`` line makes the
results of other statements available as CTEs of the same name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists for the named query."""
    return name in _load_sql_statements()


def expected_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = (
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(
        r"^-- uses: (.*)$", _load_sql_statements()[name], re.MULTILINE
    )
    dependencies = uses_match[1].split(", ") if uses_match else []
    return [
        *(
            cte
            for dependency in dependencies
            for cte in _resolve_dependencies(dependency)
        ),
        name,
    ]
