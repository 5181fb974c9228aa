"""Equivalent DuckDB SQL for queries, written against views named after the input tables.

In a SQL file, `$name` expands to the contents of `name.sql` in parentheses. The `terms` folder
defines shared subqueries such as `$quotes`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def get_equivalent_sql(name: str) -> str:
    """Return the named query's SQL with all placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{get_equivalent_sql(match[1])})", template
    )
