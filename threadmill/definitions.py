"""Reference SQL definitions of the jobs, stored in the `sql` directory next to each job's code.

Each specifies a job's expected output in DuckDB SQL and is not optimized for scale. The tests
compare each job with its definition. A file declares dependencies with a `-- uses: a, b` line.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name.update(_resolve_dependencies(dependency))
    return {**sql_by_name, name: sql}


def sql_with_dependencies(names: Sequence[str], statement: str) -> str:
    """Build a self-contained query with the named definitions and their dependencies as CTEs."""
    sql_by_name = {
        cte_name: sql
        for name in names
        for cte_name, sql in _resolve_dependencies(name).items()
    }
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM ({statement})"


def sql_for(name: str) -> str:
    """Return a definition as a self-contained query over views named after the tracker tables."""
    return sql_with_dependencies([name], f"FROM {name}")
