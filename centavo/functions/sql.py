"""Helpers for safely building Spark SQL literals and common expressions."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark substitutes ${...} even inside quotes, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | float | date | datetime) -> str:
    """Format a Python value as a SQL literal. Timezone-aware datetimes are converted to UTC to match stored data."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        utc = (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
        return f"TIMESTAMP_NTZ'{utc.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def is_in(value: str, allowed: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``allowed`` is empty."""
    in_list = ", ".join(map(literal, allowed))
    return f"{value} IN ({in_list})" if in_list else "false"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the names whose condition is true, comma-separated in the given order, or null if none match."""
    names = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"nullif(concat_ws(',', {names}), '')"


def rate_exceeds(
    count: str, total: str, factor: int, baseline_count: str, baseline_total: str
) -> str:
    """Check ``count / total > factor * baseline_count / baseline_total``, cross-multiplying for an exact comparison."""
    return (
        f"cast({count} AS decimal(19, 0)) * ({baseline_total})"
        f" > cast({baseline_count} AS decimal(19, 0)) * ({total}) * {factor:d}"
    )


def with_pushdown_barrier(**expressions: str) -> str:
    """Build a select expression that adds the named columns, each evaluated once per row regardless of later filters.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which repeats expensive
    parsing. It does not do this through a generator, so the expressions are wrapped in a single-row generator.
    """
    return f"stack(1, {', '.join(expressions.values())}) AS ({', '.join(expressions)})"


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int >> 64}"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg`` or ``groupBy``, using each keyword as the alias."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
