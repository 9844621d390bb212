"""Registry of queries by name, with reference SQL for most of them."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import ads, files, learned, live, visits

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (visits, ads, files, live, learned)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_SQL_DIR = resources.files("shoptrail.queries") / "sql"


def load_reference_sql(name: str) -> str | None:
    """Load a query's reference DuckDB statement, or return ``None`` if it has none.

    The SQL computes the expected result from the input tables and favors clarity over scalability.
    Tests compare the query's output against it.
    """
    sql_file = _SQL_DIR.joinpath(*f"{name}.sql".split("/"))
    return expand_sql(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def expand_sql(sql: str) -> str:
    """Replace each ``${x}`` placeholder with the contents of ``sql/x.sql``."""
    return re.sub(
        r"\$\{([\w/]+)}", lambda match: load_reference_sql(match[1]).rstrip(), sql
    )
