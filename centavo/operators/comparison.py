"""Reconciliation of two tables that should contain the same data, each with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from centavo.functions import money
from centavo.functions.sql import literal, aliased_columns, concat_matching_names
from centavo.functions.times import format_timestamp, day_of


@dataclass(frozen=True)
class Tolerance:
    """Float comparison tolerance: values match if they differ by at most ``absolute + relative * abs(right)``."""

    absolute: float = 1e-6
    relative: float = 1e-5


def with_string_timestamp(payments: DataFrame) -> DataFrame:
    """Format ``timestamp`` as a string to match the second service's storage format."""
    return payments.withColumn("timestamp", expr(format_timestamp("timestamp")))


def compare_columns(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Return one row per non-key column with counts of matched keys, unmatched keys per side and value mismatches.

    ``max_abs_diff`` is set for float columns. A column is ``equivalent`` if there are no mismatches or unmatched keys.
    """
    joined_df, mismatch_conditions = _join_for_comparison(left, right, keys, tolerance)
    max_diff_exprs = {
        name: f"max(abs(l.`{name}` - r.`{name}`))" for name in _float_columns(left)
    }
    metric_structs = ", ".join(
        f"""named_struct('column_name', {literal(name)}, 'mismatches', count_if(is_paired AND {condition}),
            'max_abs_diff', double({max_diff_exprs.get(name, "NULL")}))"""
        for name, condition in mismatch_conditions.items()
    )
    totals_df = joined_df.selectExpr(
        "count_if(is_paired) AS paired_rows",
        "count_if(r IS NULL) AS only_in_left",
        "count_if(l IS NULL) AS only_in_right",
        f"array({metric_structs}) AS figures",
    )
    return totals_df.selectExpr("*", "inline(figures)").selectExpr(
        "column_name",
        "paired_rows",
        "only_in_left",
        "only_in_right",
        "mismatches",
        "max_abs_diff",
        "mismatches + only_in_left + only_in_right = 0 AS equivalent",
    )


def compare_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Return one row per key that is 'missing' from ``right``, 'extra' in it or 'changed', with ``changed_fields``."""
    joined_df, mismatch_conditions = _join_for_comparison(left, right, keys, tolerance)
    return joined_df.filter(
        f"NOT is_paired OR {' OR '.join(mismatch_conditions.values())}"
    ).selectExpr(
        *keys,
        "CASE WHEN r IS NULL THEN 'missing' WHEN l IS NULL THEN 'extra' ELSE 'changed' END AS difference",
        f"if(is_paired, {concat_matching_names(mismatch_conditions)}, NULL) AS changed_fields",
    )


def reconcile_daily_totals(history_df: DataFrame, mirror_df: DataFrame) -> DataFrame:
    """Compare daily row counts and amounts between the history table and its mirror. Only daily totals are shuffled."""

    def aggregate_daily(payments: DataFrame, day_expr: str, alias: str) -> DataFrame:
        totals_df = payments.groupBy(*aliased_columns(day=day_expr)).agg(
            *aliased_columns(rows="count(*)", amount=money.total())
        )
        return totals_df.selectExpr(
            "string(day) AS day", f"struct(rows, amount) AS {alias}"
        )

    history_totals = aggregate_daily(history_df, day_of("timestamp"), "history")
    mirror_totals = aggregate_daily(mirror_df, "left(timestamp, 10)", "mirror")
    return history_totals.join(mirror_totals, "day", "full").selectExpr(
        "day",
        "coalesce(history.rows, 0) AS history_rows",
        "coalesce(mirror.rows, 0) AS mirror_rows",
        "coalesce(history.amount, 0) AS history_amount",
        "coalesce(mirror.amount, 0) AS mirror_amount",
        "history <=> mirror AS reconciled",
    )


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def _join_for_comparison(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: Tolerance
) -> tuple[DataFrame, dict[str, str]]:
    """Return the full outer join of both sides as structs ``l`` and ``r``, and a mismatch condition per column."""
    if unmatched_cols := set(left.columns) ^ set(right.columns):
        raise ValueError(
            f"the tables' columns differ; on one side only: {', '.join(sorted(unmatched_cols))}"
        )
    float_cols = _float_columns(left)

    def mismatch_expr(name: str) -> str:
        left_col, right_col = f"l.`{name}`", f"r.`{name}`"
        allowed_diff = f"{literal(tolerance.absolute)} + {literal(tolerance.relative)} * abs({right_col})"
        is_close = (
            f"{money.is_finite(right_col)} AND abs({left_col} - {right_col}) <= {allowed_diff}"
            if name in float_cols
            else "false"
        )
        return f"({left_col} <=> {right_col} OR {is_close}) IS NOT TRUE"

    value_cols = [name for name in left.columns if name not in keys]
    struct_expr = f"struct({', '.join(f'`{name}`' for name in value_cols)})"
    joined_df = left.selectExpr(*keys, f"{struct_expr} AS l").join(
        right.selectExpr(*keys, f"{struct_expr} AS r"), list(keys), "full"
    )
    mismatch_conditions = {name: mismatch_expr(name) for name in value_cols}
    return (
        joined_df.selectExpr("*", "l IS NOT NULL AND r IS NOT NULL AS is_paired"),
        mismatch_conditions,
    )
