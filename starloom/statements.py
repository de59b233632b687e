"""Reference SQL that defines each query's expected result, stored in a `sql` directory next to the query's module.

The statements target DuckDB, read from views named after the dump's tables, and favour clarity over performance.
The tests validate every query against its reference SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for `query`, or None if the query has no SQL equivalent."""
    sql_file = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.exists() else None
