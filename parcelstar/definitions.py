"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package has a `sql` directory with one file per result. These specify the expected output
without regard to scale, and tests validate the Spark jobs against them. A file declares its
dependencies in a comment such as `-- uses: fact_orders, dim_customers`. A placeholder such as
`{fact_orders}` inlines that definition as a subquery, so it can run against other source tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _load_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        part.strip()
        for line in _USES_PATTERN.findall(_load_definitions()[name])
        for part in line.split(",")
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_definitions())


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement that computes `name` from the source tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    ctes = _PLACEHOLDER_PATTERN.sub(lambda match: f"({sql_definition(match[1])})", ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"
