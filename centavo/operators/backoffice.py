"""Back-office payment operations: list, search, drill down and edit."""

from pyspark.sql import DataFrame

from centavo.functions.sql import literal, aliased_columns
from centavo.functions.times import day_of
from centavo.operators.ordering import NEWEST_FIRST, paginate
from centavo.operators.skew import first_per_key
from centavo.schema import NON_KEY_FIELDS, KEY
from centavo.sources.workspace import materialize

SHORT_ID_LENGTH = 12


def listing(
    payments: DataFrame,
    status: str | None = None,
    country_code: str | None = None,
    page_size: int = 50,
) -> DataFrame:
    """Return paginated payments with truncated ids, newest first, optionally filtered by status and country."""
    filters = {"status": status, "country_code": country_code}
    if conditions := [
        f"{field} = {literal(value)}"
        for field, value in filters.items()
        if value is not None
    ]:
        # Numbering a large result takes several passes; materialize it to avoid a full table scan on each.
        payments = materialize(payments.filter(" AND ".join(conditions)), "listing")
    return paginate(payments, [], NEWEST_FIRST, page_size).selectExpr(
        "transaction_id",
        "page",
        "position",
        f"concat(left(transaction_id, {SHORT_ID_LENGTH}), '...') AS short_id",
        "user_id",
        "amount",
        "category",
        "country_code",
        "status",
        "timestamp",
    )


def search(payments: DataFrame, query: str) -> DataFrame:
    """Return payments where every ``query`` term occurs in the transaction or user id (case-insensitive, no wildcards)."""
    for term in map(literal, query.split()):
        payments = payments.filter(
            f"contains(lower({KEY}), lower({term})) OR contains(string(user_id), {term})"
        )
    return payments


def calendar_counts(payments: DataFrame) -> DataFrame:
    """Count payments per year, month and day, omitting empty periods."""
    daily_df = (
        payments.groupBy(*aliased_columns(day=day_of("timestamp")))
        .count()
        .selectExpr("string(day) AS day", "count")
    )
    periods_expr = "stack(3, 'year', left(day, 4), 'month', left(day, 7), 'day', day) AS (unit, period)"
    return (
        daily_df.selectExpr(periods_expr, "count")
        .groupBy("unit", "period")
        .agg(*aliased_columns(tx_count="sum(count)"))
    )


def effective_edits(edits: DataFrame) -> DataFrame:
    """Keep all deletes, and the updates in which all seven non-key fields are non-null."""
    is_complete = " AND ".join(f"{field} IS NOT NULL" for field in NON_KEY_FIELDS)
    return edits.filter(
        f"edit_type = 'delete' OR (edit_type = 'change' AND {is_complete})"
    )


def apply_edits(payments: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the ``effective_edits`` to payments in ``(edited_at, edit_id)`` order.

    An update overwrites all seven non-key fields and preserves extra columns; edits never insert rows. Deletes are
    final, so edits are deduplicated to one per payment: a delete if there is one, otherwise the latest update.
    """
    deduped_edits = first_per_key(
        effective_edits(edits),
        [KEY],
        ["edit_type != 'delete'", "edited_at DESC", "edit_id DESC"],
    )
    return (
        payments.join(
            deduped_edits.selectExpr(
                KEY, "edit_type", f"struct({', '.join(NON_KEY_FIELDS)}) AS edit"
            ),
            KEY,
            "left",
        )
        .filter("edit_type IS DISTINCT FROM 'delete'")
        .selectExpr(
            *(
                (
                    f"nvl(edit.{name}, {name}) AS {name}"
                    if name in NON_KEY_FIELDS
                    else name
                )
                for name in payments.columns
            )
        )
    )
