"""Dashboard metrics: totals, breakdowns and top merchants."""

from pyspark.sql import DataFrame

from centavo.functions import money
from centavo.functions.sql import literal, aliased_columns
from centavo.operators.ordering import top_n
from centavo.operators.skew import top_per_key

MAX_MERCHANTS = 100

_RANKING = ("merchant_id", "position", "total_amount", "transaction_count")


def totals_by_scope(payments: DataFrame) -> DataFrame:
    """Compute the count, total and mean amount overall, per country and per category, labelled by ``scope``.

    Payments are scanned once and pre-aggregated by country and category, then rolled up to all three scopes.
    """
    subtotals = payments.groupBy("country_code", "category").agg(
        *aliased_columns(payments="count(*)", amount=money.sum_amounts())
    )
    scopes = "stack(3, 'all', 'all', 'country', country_code, 'category', category) AS (scope, scope_value)"
    return (
        subtotals.selectExpr(scopes, "payments", "amount")
        # Ensure the overall row exists even when the input is empty.
        .union(payments.sparkSession.sql("VALUES ('all', 'all', 0, NULL)"))
        .groupBy("scope", "scope_value")
        .agg(
            *aliased_columns(
                total_transactions="sum(payments)",
                amount=money.merge_subtotals("amount"),
            )
        )
        .selectExpr(
            "* EXCEPT (amount)",
            f"{money.subtotal_to_amount('amount')} AS total_amount",
            f"{money.average('amount', 'total_transactions')} AS avg_amount",
        )
    )


def summary(payments: DataFrame) -> DataFrame:
    """Return one row of overall metrics, with country and category breakdowns by descending transaction count."""

    def overall_expr(metric: str) -> str:
        return f"max({metric}) FILTER (WHERE scope = 'all')"

    def breakdown_expr(scope: str, label: str, metric: str) -> str:
        entry = f"struct(scope_value AS {label}, total_transactions, {metric})"
        entries = f"collect_list(struct(-total_transactions, {entry} AS entry)) FILTER (WHERE scope = '{scope}')"
        return f"sort_array({entries}).entry"

    return totals_by_scope(payments).selectExpr(
        f"{overall_expr('total_transactions')} AS total_transactions",
        f"{overall_expr('total_amount')} AS total_amount",
        f"{overall_expr('avg_amount')} AS avg_amount",
        f"{breakdown_expr('country', 'country_code', 'total_amount')} AS by_country",
        f"{breakdown_expr('category', 'category', 'avg_amount')} AS by_category",
    )


def top_merchants(
    payments: DataFrame, limit: int = 10, country: str | None = None
) -> DataFrame:
    """Return the top merchants by total amount, optionally for one country, breaking ties by ascending id."""
    _check_limit(limit)
    totals = _merchant_totals(payments, country, "merchant_id")
    return top_n(totals, "total_amount", "merchant_id", limit).select(*_RANKING)


def top_merchants_by_country(
    payments: DataFrame, limit: int = 10, country: str | None = None
) -> DataFrame:
    """Return the ``top_merchants`` ranking for each country, or only for ``country`` if given."""
    _check_limit(limit)
    totals = _merchant_totals(payments, country, "country_code", "merchant_id")
    ranked = top_per_key(
        totals, ["country_code"], ["total_amount DESC", "merchant_id"], limit
    )
    return ranked.select("country_code", *_RANKING)


def _merchant_totals(payments: DataFrame, country: str | None, *keys: str) -> DataFrame:
    if country:
        payments = payments.filter(f"country_code = {literal(country.upper())}")
    return payments.groupBy(*keys).agg(
        *aliased_columns(total_amount=money.total(), transaction_count="count(*)")
    )


def _check_limit(limit: int) -> None:
    if not 1 <= limit <= MAX_MERCHANTS:
        raise ValueError(f"limit must be from 1 to {MAX_MERCHANTS}, not {limit}")
