"""DuckDB reference queries for cross-checking job results on a second engine.

Each query is a ``.sql`` file next to the job's code. A ``{{name}}`` placeholder includes another
such file as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, both job queries and included subqueries."""
    return {path.stem for path in _PACKAGE.glob("*/*.sql")}


def render_duckdb_sql(name: str) -> str:
    """Return query ``name`` with includes expanded. It expects views named after the raw tables."""
    path = next(_PACKAGE.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is called {name}")
    template = path.read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{render_duckdb_sql(match[1])})", template)
