"""Plain SQL reference implementations of the queries, in DuckDB's dialect.

A query's SQL is stored next to its module as ``<function name>.sql`` and may use the CTEs defined in
``star_terms.sql``. It is written for clarity, not for scale, and the tests compare both results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def with_star_ctes(statement: str) -> str:
    """Prepend the shared CTEs so that a statement can run against the raw tables."""
    ctes = Path(__file__).with_name("star_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}\nSELECT * FROM (\n{statement}\n)"


def has_plain_sql(query: Callable) -> bool:
    """Return whether the query has a reference SQL file; estimates and models have none."""
    return _get_sql_path(query).exists()


def get_plain_sql(query: Callable) -> str:
    """Return the runnable SQL statement for a query function."""
    return with_star_ctes(_get_sql_path(query).read_text(encoding="utf-8"))
