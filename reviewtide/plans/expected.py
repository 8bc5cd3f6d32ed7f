"""Reference DuckDB SQL for validating Spark query results.

Each query's SQL is stored next to its module as ``<query name>.sql`` and may use the definitions in ``views``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent / "views"


def expected_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as a single statement over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_views(sql_path.read_text()) if sql_path.exists() else None


def with_views(body: str) -> str:
    """Prepend the views that the statement references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_view_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the views that ``sql`` transitively depends on, in topological order."""
    views = {}
    for name in re.findall(r"(?i)\b(?:FROM|JOIN)\s+(\w+)", sql):
        view_path = _VIEWS_DIR / f"{name}.sql"
        if view_path.exists():
            definition = view_path.read_text()
            views |= _resolve_view_dependencies(definition) | {name: definition}
    return views
