"""Payment failure probability model.

The log-odds come from a logistic regression on category, hour and amount bucket, plus per-user and per-merchant
offsets. Training takes two scans regardless of table size: the regression is fitted to counts per feature combination,
and the offsets are each entity's residuals, with stronger shrinkage for entities that have less data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from centavo.functions.rules import IS_FAILED
from centavo.functions.sql import literal, aliased_columns
from centavo.operators.skew import find_hot_keys, spread_join
from centavo.schema import CATEGORIES
from centavo.sources import files
from centavo.sources.formats import read_files, write_and_read

_ENTITY_COLUMNS = ("user_id", "merchant_id")
_RESIDUALS_SCHEMA = "party string, id bigint, residual double, information double"

_AMOUNT_BUCKETS = 30
# Feature -> (cardinality, level expression). There are at most 11 * 24 * 30 combinations.
_FEATURES = {
    "category": (
        len(CATEGORIES) + 1,
        f"array_position(array({', '.join(map(literal, CATEGORIES))}), category)",
    ),
    "hour": (24, "hour(timestamp)"),
    "amount": (
        _AMOUNT_BUCKETS,
        f"least(2 * log2(greatest(amount, 1)), {_AMOUNT_BUCKETS - 1})",
    ),
}
_FEATURE_LEVELS = {
    feature: f"int(coalesce({level_expr}, 0))"
    for feature, (_, level_expr) in _FEATURES.items()
}
# L2 regularisation strength per feature. The overall amount trend is a separate, almost unpenalised term.
_RIDGE_PENALTIES = {"category": 1.0, "hour": 10.0, "amount": 100.0}


@dataclass(frozen=True)
class FailureModel:
    """A trained model: log-odds weights per feature level, plus residuals and offset variance per entity type."""

    weights: dict[str, list[float]]
    spreads: dict[str, float]
    residuals: DataFrame

    @classmethod
    def train(cls, payments: DataFrame, path: str) -> "FailureModel":
        """Train on historical payments and save the model to the new directory ``path``."""
        counts_df = payments.groupBy(*aliased_columns(**_FEATURE_LEVELS)).agg(
            *aliased_columns(rows="count(*)", failed=f"count_if({IS_FAILED})")
        )
        weights = _fit_weights(
            np.array(sorted(counts_df.collect()), dtype=np.int64).reshape(
                -1, len(_FEATURES) + 2
            )
        )

        stack_args = ", ".join(
            f"'{entity_col}', {entity_col}" for entity_col in _ENTITY_COLUMNS
        )
        entity_residuals = (
            payments.selectExpr(
                "*",
                f"int({IS_FAILED}) AS failed",
                f"{_logistic(_log_odds(weights))} AS expected",
            )
            .selectExpr(
                "failed",
                "expected",
                f"stack({len(_ENTITY_COLUMNS)}, {stack_args}) AS (party, id)",
            )
            .groupBy("party", "id")
            .agg(
                *aliased_columns(
                    residual="sum(failed - expected)",
                    information="sum(expected * (1 - expected))",
                )
            )
        )
        residuals = write_and_read(entity_residuals, f"{path}/residuals")
        # Estimate the true offset variance from residual overdispersion; it is 0 if entities are homogeneous.
        excess_variance = "try_divide(sum(try_divide(residual * residual, information) - 1), sum(information))"
        variances = dict(
            residuals.groupBy("party")
            .agg(expr(f"greatest({excess_variance}, 0)"))
            .collect()
        )

        files.create_json(
            payments.sparkSession,
            f"{path}/model.json",
            {"weights": weights, "spreads": variances},
        )
        return cls(weights, variances, residuals)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        """Load a saved model from ``path``."""
        residuals = read_files(
            spark, f"{path}/residuals", "parquet", schema=_RESIDUALS_SCHEMA
        )
        return cls(**files.read_json(spark, f"{path}/model.json"), residuals=residuals)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``failure_probability``. Payment status is ignored, and unseen users and merchants get no offset."""
        scored_df = payments
        for entity_col in _ENTITY_COLUMNS:
            variance = literal(self.spreads.get(entity_col, 0.0))
            offsets = self.residuals.filter(f"party = '{entity_col}'").selectExpr(
                f"id AS {entity_col}",
                f"{variance} * residual / ({variance} * information + 1) AS _{entity_col}_offset",
            )
            scored_df = spread_join(
                scored_df,
                offsets,
                [entity_col],
                "left",
                find_hot_keys(payments, [entity_col]),
            )
        log_odds = " + ".join(
            [
                _log_odds(self.weights),
                *(
                    f"coalesce(_{entity_col}_offset, 0)"
                    for entity_col in _ENTITY_COLUMNS
                ),
            ]
        )
        return scored_df.selectExpr(
            *payments.columns, f"{_logistic(log_odds)} AS failure_probability"
        )


def _log_odds(weights: dict[str, list[float]]) -> str:
    return " + ".join(
        f"array({', '.join(map(literal, weights[feature]))})[{level_expr}]"
        for feature, level_expr in _FEATURE_LEVELS.items()
    )


def _logistic(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


def _fit_weights(grouped_counts: np.ndarray) -> dict[str, list[float]]:
    """Fit ridge logistic regression by Newton's method on rows of (feature levels, payment count, failure count)."""
    *levels, payment_counts, failure_counts = grouped_counts.T
    cardinalities = [cardinality for cardinality, _ in _FEATURES.values()]
    trend = np.linspace(-1, 1, _AMOUNT_BUCKETS)
    design_matrix = np.column_stack(
        [
            np.ones(len(grouped_counts)),
            trend[levels[-1]],
            *(np.eye(n)[indices] for n, indices in zip(cardinalities, levels)),
        ]
    )
    penalties = np.concatenate(
        [
            [0.01, 0.1],
            np.repeat(
                [_RIDGE_PENALTIES[feature] for feature in _FEATURES], cardinalities
            ),
        ]
    )

    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (failure_counts - payment_counts * probs)
            - penalties * coefficients
        )
        hessian = (
            design_matrix.T * (payment_counts * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break

    intercept, slope, *feature_weights = np.split(
        coefficients, np.cumsum([1, 1, *cardinalities[:-1]])
    )
    weights = dict(zip(_FEATURES, feature_weights))
    weights["amount"] = weights["amount"] + intercept + slope * trend
    return {feature: values.tolist() for feature, values in weights.items()}
