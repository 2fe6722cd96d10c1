"""Reference implementations of the jobs in plain DuckDB SQL, over views of the input tables.

The queries favour clarity over speed, and the tests compare job output against them. Each file
contains one query and may reference any other file by name, as a table.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib import resources


def load_query(name: str) -> str:
    """Return the query in `name`.sql, including all of its dependencies."""
    return prepend_dependencies(f"SELECT * FROM {name}")


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of `query` as CTEs."""
    sql_files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }

    def find_dependencies(sql: str) -> list[str]:
        return sorted(sql_by_name.keys() & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))

    dependencies = {}
    pending = find_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = find_dependencies(sql_by_name[name])
            pending += dependencies[name]
    ctes = ",\n".join(
        f"{name} AS (\n{sql_by_name[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\n{query}" if dependencies else query
