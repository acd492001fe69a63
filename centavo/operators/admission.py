"""Validation of submitted batches of typed payments. A single invalid entry rejects the whole batch."""

from pyspark.sql import DataFrame

from centavo.functions.rules import entry_validation_rules
from centavo.functions.times import truncate_to_second
from centavo.schema import FIELDS

# Maximum number of payments per request.
MAX_ENTRIES = 500

_VIOLATION_CONDITIONS = {
    field: f"({predicate}) IS NOT TRUE"
    for field, predicate in entry_validation_rules("entry").items()
}


def find_violations(requests: DataFrame) -> DataFrame:
    """Return one row per request, entry (1-based ``position``) and invalid ``field``. Nulls are always invalid."""
    violation_exprs = ", ".join(
        f"if({condition}, '{field}', NULL)"
        for field, condition in _VIOLATION_CONDITIONS.items()
    )
    return (
        requests.selectExpr("request_id", "posexplode(entries) AS (index, entry)")
        .selectExpr(
            "request_id",
            "index + 1 AS position",
            f"explode(array({violation_exprs})) AS field",
        )
        .filter("field IS NOT NULL")
    )


def validate_and_explode(
    requests: DataFrame, max_entries: int = MAX_ENTRIES
) -> DataFrame:
    """Explode accepted requests into normalised entries; each rejected request yields one row with a null ``position``.

    ``verdict`` is 'bad_size', 'bad_entry' or 'accepted', and ``received`` is the request's entry count.
    """
    verdict_expr = f"""CASE
        WHEN received NOT BETWEEN 1 AND {max_entries:d} THEN 'bad_size'
        WHEN exists(entries, entry -> {' OR '.join(_VIOLATION_CONDITIONS.values())}) THEN 'bad_entry'
        ELSE 'accepted' END"""
    field_exprs = {field: f"entry.{field}" for field in FIELDS}
    field_exprs |= {
        "timestamp": truncate_to_second("entry.timestamp"),
        "country_code": "upper(entry.country_code)",
    }
    return (
        requests.selectExpr("*", "bigint(coalesce(array_size(entries), 0)) AS received")
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            "* EXCEPT (entries)",
            "posexplode_outer(if(verdict = 'accepted', entries, NULL)) AS (index, entry)",
        )
        .selectExpr(
            "* EXCEPT (index, entry)",
            "index + 1L AS position",
            *(f"{expr} AS {field}" for field, expr in field_exprs.items()),
        )
    )
