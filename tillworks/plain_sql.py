"""Reference SQL that defines the expected result of each named query.

The statements are stored in the ``sql`` directory next to the query's module. They are written for DuckDB and
favour simplicity over scalability, so that the tests can verify the Spark jobs independently.
"""

from collections.abc import Callable
from importlib.resources import files


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB statement for a named query, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
