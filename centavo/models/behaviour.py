"""Anomaly scoring of recent payments against each user's behavioural baseline.

Baselines are computed from payments before the scoring window. Each of the four signals is a log-likelihood ratio
against the user's most typical payment, so they share a scale, have a minimum of 0 and can be summed. Baselines are
smoothed with a population prior worth a few payments, so a sparse history does not inflate the scores.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from centavo.functions.sql import literal, aliased_columns
from centavo.operators.ordering import running_count
from centavo.operators.skew import find_hot_keys, spread_join
from centavo.schema import COUNTRIES, FIELDS
from centavo.sources.workspace import materialize

SIGNALS = ("amount", "hour", "country", "merchant")

_PRIOR_PAYMENTS = 5
# Variance floor: prevents an infinite score for a tiny deviation when a user always pays the same amount.
_MIN_LOG_VARIANCE = 0.01
_LOG_AMOUNT = "ln(1 + abs(amount))"
# Feature -> (cardinality, level expression). Hours use 3-hour buckets; country level 0 covers unlisted countries.
_BEHAVIOUR_FEATURES = {
    "hour": (8, "int(hour(timestamp) div 3)"),
    "country": (
        len(COUNTRIES) + 1,
        f"int(array_position(array({', '.join(map(literal, COUNTRIES))}), country_code))",
    ),
}


def score_recent_payments(
    payments: DataFrame, now: datetime, window_days: int = 30
) -> DataFrame:
    """Return payments from the last ``window_days`` with four signal scores, their sum, the top signal and a rank."""
    is_recent = f"timestamp >= {literal(now - timedelta(days=window_days))}"
    history_df = payments.filter(f"NOT {is_recent}")
    recent_df = payments.filter(is_recent)

    population_stats = history_df.agg(*_baseline_aggregates()).first().asDict()
    signal_exprs = {
        "amount": _amount_signal(population_stats),
        **{
            feature: _categorical_signal(feature, population_stats)
            for feature in _BEHAVIOUR_FEATURES
        },
        # A new merchant scores higher for users who usually return to the same merchants.
        "merchant": "if(is_known_merchant, 0, ln((earlier_count + 1) / (merchants + 1)))",
    }
    total_score = " + ".join(f"{name}_score" for name in SIGNALS)
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in SIGNALS
    )
    scored_df = (
        _with_user_baseline(recent_df, history_df)
        .selectExpr(
            *FIELDS,
            "earlier_count",
            *(f"round({signal_exprs[name]}, 6) AS {name}_score" for name in SIGNALS),
        )
        .selectExpr(
            "*",
            f"{total_score} AS score",
            f"greatest({score_structs}).name AS main_signal",
        )
    )
    ranked_df = running_count(
        materialize(scored_df, "behaviour-scores"), [], ["-score", "transaction_id"]
    )
    return ranked_df.selectExpr("rows_through AS rank", *scored_df.columns)


def _baseline_aggregates() -> list[Column]:
    """Build the baseline aggregates: moments of the log amount and counts per level of each categorical feature."""
    agg_exprs = {"earlier_count": "count(*)", "log_sum": f"sum({_LOG_AMOUNT})"}
    agg_exprs["log_squares"] = f"sum({_LOG_AMOUNT} * {_LOG_AMOUNT})"
    for feature, (cardinality, level_expr) in _BEHAVIOUR_FEATURES.items():
        counts = ", ".join(
            f"count_if({level_expr} = {index})" for index in range(cardinality)
        )
        agg_exprs[f"{feature}_counts"] = f"array({counts})"
    return aliased_columns(**agg_exprs)


def _with_user_baseline(recent_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Enrich recent payments with the user's baseline statistics, distinct merchant count and a known-merchant flag."""
    user_merchants = (
        history_df.select("user_id", "merchant_id")
        .dropna()
        .distinct()
        .selectExpr("*", "true AS is_known_merchant")
    )
    merchant_counts = user_merchants.groupBy("user_id").agg(
        *aliased_columns(merchants="count(*)")
    )
    profiles = (
        history_df.groupBy("user_id")
        .agg(*_baseline_aggregates())
        .join(merchant_counts, "user_id")
    )
    with_merchant_flag = spread_join(
        recent_df, user_merchants, ["user_id", "merchant_id"], "left"
    )
    with_profiles = spread_join(
        with_merchant_flag,
        profiles,
        ["user_id"],
        "left",
        find_hot_keys(recent_df, ["user_id"]),
    )
    return with_profiles.fillna(
        0, ["earlier_count", "log_sum", "log_squares", "merchants"]
    )


def _amount_signal(population_stats: dict) -> str:
    """Return a SQL expression for half the squared z-score of the log amount."""

    def smoothed_mean_expr(sum_col: str) -> str:
        prior_sum = (
            _PRIOR_PAYMENTS
            * (population_stats[sum_col] or 0.0)
            / max(population_stats["earlier_count"], 1)
        )
        return f"(({sum_col} + {literal(prior_sum)}) / (earlier_count + {_PRIOR_PAYMENTS}))"

    mean = smoothed_mean_expr("log_sum")
    variance = f"greatest({smoothed_mean_expr('log_squares')} - pow({mean}, 2), {_MIN_LOG_VARIANCE})"
    return f"pow({_LOG_AMOUNT} - {mean}, 2) / (2 * {variance})"


def _categorical_signal(feature: str, population_stats: dict) -> str:
    """Return a SQL expression for the smoothed log frequency ratio of the user's most common level to the payment's."""
    cardinality, level_expr = _BEHAVIOUR_FEATURES[feature]
    pseudocounts = [
        _PRIOR_PAYMENTS
        * (count + 1)
        / (population_stats["earlier_count"] + cardinality)
        for count in population_stats[f"{feature}_counts"]
    ]
    smoothed_counts = ", ".join(
        f"coalesce({feature}_counts[{index}], 0) + {literal(count)}"
        for index, count in enumerate(pseudocounts)
    )
    return f"ln(greatest({smoothed_counts}) / array({smoothed_counts})[{level_expr}])"
