"""Reference DuckDB queries that define the expected job outputs, for independent validation.

Each `sql/<name>.sql` file next to the jobs selects one result from the input tables and from other
results, which it references by name. The queries favour clear correctness over performance, and
no job runs them.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

# Not a standalone query: a WITH clause fragment that every search query includes as `$search_steps`.
SEARCH_STEPS = "search_steps"

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def stated_results() -> dict[str, str]:
    """Load the SQL of every reference query, keyed by result name."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
    search_steps = sql_by_name.pop(SEARCH_STEPS)
    return {
        name: sql.replace(f"${SEARCH_STEPS}", search_steps)
        for name, sql in sql_by_name.items()
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of the query `name` in topological order."""
    queries = stated_results()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            queries.keys() & _TABLE_NAME_PATTERN.findall(queries[current])
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    return [
        dep for dep in TopologicalSorter(dependencies).static_order() if dep != name
    ]


def build_standalone_sql(name: str) -> str:
    """Build a single query for `name` that reads only the input tables, with its dependencies as CTEs."""
    queries = stated_results()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
        for cte_name in [*resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
