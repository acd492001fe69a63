"""Registry of predefined queries by name, with DuckDB reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from centavo.plans import (
    ingest,
    performance,
    quality,
    reports,
    risk,
    serving,
    storage,
    streams,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        reports,
        users,
        ingest,
        storage,
        serving,
        quality,
        risk,
        performance,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DIR = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximations, trained models and file sizes have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def duckdb_sql(name: str) -> str:
    """Return the query's independent DuckDB reference SQL, which reads from views named after the tables.

    In the SQL files, ``@other`` expands to the statement in ``other.sql`` as a subquery.
    """
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{duckdb_sql(match[1])})", statement)
