"""DuckDB SQL reference implementations of the queries, used to validate Spark's results."""

from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def get_crosscheck_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    return (
        load_sql_statement(query.__name__)
        if (_SQL_DIR / f"{query.__name__}.sql").is_file()
        else None
    )


def load_sql_statement(name: str) -> str:
    """Load a statement from the ``sql`` directory, ready to run against views named after the input tables."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_views(select_sql: str) -> str:
    """Prepend the shared view definitions to a ``SELECT`` statement."""
    shared_sql = (_SQL_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{select_sql})"
