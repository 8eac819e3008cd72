"""Test oracles: independent DuckDB SQL implementations of the jobs, used to check their results.

Every ``sql/<name>.sql`` file in the package is one query over the input tables, named for what it
computes. A first line ``-- uses: a, b`` includes those files as CTEs of the same names,
and ``a(x=y)`` builds ``a`` with file ``y`` substituted for its dependency ``x``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def names() -> list[str]:
    """Return the names of all oracle queries, covering both jobs and their shared steps."""
    return sorted(_find_sql_files())


def statement(name: str, **overrides: str) -> str:
    """Return the named query with its dependencies inlined as CTEs."""
    if name in overrides:
        return statement(overrides.pop(name), **overrides)
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    header = re.match(r"-- uses: (.+)\n", sql)
    if not header:
        return sql
    ctes = []
    for dependency in header[1].split(", "):
        cte_name = dependency.partition("(")[0]
        cte_overrides = overrides | dict(re.findall(r"(\w+)=(\w+)", dependency))
        ctes.append(f"{cte_name} AS (\n{statement(cte_name, **cte_overrides)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql[header.end() :]})\n"
