"""Reference implementations of the queries in plain DuckDB SQL, for tests and documentation.

Each query's SQL is in ``sql/<query name>.sql`` next to its module. Statements use the shared CTEs
in ``model/sql/terms.sql`` and read the raw tables through views of the same names.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def to_plain_sql(query: Callable) -> str | None:
    """Return the full SQL equivalent of ``query``, or None if it cannot be expressed in SQL."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_ctes(sql_path.read_text("utf-8")) if sql_path.is_file() else None


def with_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``lines`` and ``facts``, to a statement."""
    ctes = (files("tillstar.model") / "sql" / "terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"
