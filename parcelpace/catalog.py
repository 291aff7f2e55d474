"""Discovery of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return all public functions in ``queries`` modules; each takes a session and source path."""
    queries = {}
    for path in sorted(_PACKAGE_DIR.rglob("queries.py")):
        module = import_module(
            ".".join(path.relative_to(_PACKAGE_DIR.parent).with_suffix("").parts)
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def find_sql_files() -> dict[str, Path]:
    """Return SQL file paths by name: one per query expressible in SQL, plus shared fragments."""
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def render_sql(name: str) -> str:
    """Render a SQL file as one DuckDB query on the source tables, inlining ``{other}`` includes."""
    template = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
