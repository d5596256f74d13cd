"""Load the reference DuckDB SQL queries that the tests validate job output against.

Each job is defined by `sql/<job>.sql` in its package. A `${name}` placeholder expands to the
subquery in `operators/sql/<name>.sql`. If some output columns are implementation-dependent, such
as generated ids or estimates, `sql/<job>.partial.sql` defines the remaining columns.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SUBQUERY_DIR = Path(__file__).parent / "operators" / "sql"


def get_sql_definition(job: Callable, partial: bool = False) -> str | None:
    """Return the job's full or partial reference query over the table views, or None if missing."""
    name = f"{job.__name__}.partial" if partial else job.__name__
    path = Path(inspect.getfile(job)).parent / "sql" / f"{name}.sql"
    return expand_subqueries(path.read_text("utf-8")) if path.exists() else None


def expand_subqueries(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with its shared subquery."""

    def load_subquery(match: re.Match) -> str:
        subquery_sql = (_SUBQUERY_DIR / f"{match[1]}.sql").read_text("utf-8")
        return f"(\n{expand_subqueries(subquery_sql)})"

    return re.sub(r"\$\{(\w+)\}", load_subquery, sql)
