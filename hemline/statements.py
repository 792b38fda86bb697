"""Independent DuckDB SQL reference queries that the tests compare job results against.

Each package keeps its jobs' queries in its ``sql`` folder, one file per result. A query can read
the input tables by name, and the results of the dependencies listed in its ``-- uses: a, b`` line.
``-- reads a from b`` substitutes ``b`` for ``a`` in its dependencies, e.g. to use another calendar.
``-- apart: a`` adds a query's result without applying those substitutions, to compare two runs.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READS_DIRECTIVE = re.compile(r"^-- reads (\w+) from (\w+)$", re.MULTILINE)
_APART_DIRECTIVE = re.compile(r"^-- apart: (\w+)$", re.MULTILINE)


def find_statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Build a self-contained query with its dependencies as common table expressions."""
    files = find_statement_files()
    root_sql = files[name].read_text(encoding="utf-8")
    source_overrides = dict(_READS_DIRECTIVE.findall(root_sql))
    queries, deps, pending = {}, {}, [name]
    while pending:
        cte_name = pending.pop()
        queries[cte_name] = files[source_overrides.get(cte_name, cte_name)].read_text(
            encoding="utf-8"
        )
        deps[cte_name] = [
            dep
            for line in _USES_DIRECTIVE.findall(queries[cte_name])
            for dep in line.split(", ")
        ]
        pending.extend(dep for dep in deps[cte_name] if dep not in queries)
    for cte_name in _APART_DIRECTIVE.findall(root_sql):
        queries[cte_name] = build_statement(cte_name)
        deps[name].append(cte_name)
    ctes = (
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(deps).static_order()
    )
    return "WITH {}\nSELECT * FROM {}".format(",\n".join(ctes), name)
