"""Reference SQL for the queries, in the DuckDB dialect.

The statements document each result and allow it to be verified with another engine. A query's statement is stored in
`sql/<query name>.sql` next to its module. Statements refer to tables by name, and to typed feed lines through views
such as `txn_lines`.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_sql_statement(query: Callable) -> str | None:
    """Return the query as a self-contained SQL statement, or None if it has no exact SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / "sql" / f"{query.__name__}.sql").is_file()
    ):
        return None
    statement = sql_file.read_text(encoding="utf-8")
    view_files = {
        view_file.name.removesuffix(".sql"): view_file
        for view_file in (files("corretaje.sources") / "sql").iterdir()
    }
    ctes = [
        f"{name} AS (\n{view_file.read_text(encoding='utf-8')})"
        for name, view_file in sorted(view_files.items())
        if re.search(rf"\b{name}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
