"""Data quality checks for stored payments and rejection reports for incoming rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from centavo.functions import money
from centavo.functions.rules import DOMAIN_CHECKS, STRICT_RULES, Rule
from centavo.functions.sql import literal, aliased_columns
from centavo.schema import KEY, STATUS_SHARES, STATUSES

_DOMAIN_CHECKS = {
    "amount_range": "amount",
    "user_range": "user_id",
    "merchant_range": "merchant_id",
    "category_domain": "category",
    "country_domain": "country_code",
    "status_domain": "status",
}


def check_dataset(
    payments: DataFrame, expected_rows: int | None = None, share_tolerance: float = 0.03
) -> DataFrame:
    """Check row count, id uniqueness, value ranges and status shares, returning one row per check even if some fail.

    ``observed`` is the row count, the number of violating rows (nulls count as violations) or the status share. If
    ``expected_rows`` is omitted, any non-empty table passes the row count check.
    """
    metrics = {"row_count": "count(*)"}
    metrics |= {
        check: f"count_if(({DOMAIN_CHECKS[field]}) IS NOT TRUE)"
        for check, field in _DOMAIN_CHECKS.items()
    }
    metrics |= {
        f"share_{status}": f"count_if(status = '{status}') / greatest(count(*), 1)"
        for status in STATUSES
    }
    # Count duplicates separately to keep the other ten metrics out of the shuffle on the id.
    duplicate_count = payments.selectExpr(f"count(*) - count(DISTINCT {KEY})").scalar()

    conditions = {
        "row_count": (
            "row_count > 0"
            if expected_rows is None
            else f"row_count = {expected_rows:d}"
        )
    }
    conditions |= {check: f"{check} = 0" for check in ("unique_id", *_DOMAIN_CHECKS)}
    conditions |= {
        f"share_{status}": f"abs(share_{status} - {literal(share)}) < {literal(share_tolerance)}"
        for status, share in STATUS_SHARES.items()
    }
    stack_args = ", ".join(
        f"'{check}', double({check}), {condition}"
        for check, condition in conditions.items()
    )
    metrics_df = payments.agg(*aliased_columns(**metrics)).withColumn(
        "unique_id", duplicate_count
    )
    return metrics_df.selectExpr(
        f"stack({len(conditions)}, {stack_args}) AS (check_name, observed, passed)"
    )


def ingestion_summary(payments: DataFrame) -> DataFrame:
    """Return a one-row post-load summary: row count, distinct counts, time range, amounts and status counts."""
    metrics = {
        "total_rows": "count(*)",
        "unique_users": "count(DISTINCT user_id)",
        "unique_merchants": "count(DISTINCT merchant_id)",
        "unique_countries": "count(DISTINCT country_code)",
        "earliest_ts": "min(timestamp)",
        "latest_ts": "max(timestamp)",
    }
    status_counts = {
        f"{status}_count": f"count_if(status = '{status}')" for status in STATUSES
    }
    return payments.agg(
        *aliased_columns(**metrics, amounts=money.sum_amounts(), **status_counts)
    ).selectExpr(
        *metrics,
        f"{money.subtotal_to_amount('amounts')} AS total_amount",
        f"{money.average('amounts', 'total_rows')} AS avg_amount",
        *status_counts,
    )


def rejection_profile(validated_df: DataFrame) -> DataFrame:
    """Return the rejected row count, distinct batch count and share of all rejections per rule and field."""
    return (
        validated_df.filter("outcome = 'rejected'")
        .groupBy("rejection_type", "failed_field")
        .agg(
            *aliased_columns(
                rejected_rows="count(*)", batches="count(DISTINCT batch_id)"
            )
        )
        # The unpartitioned window only processes one row per rule.
        .selectExpr("*", "rejected_rows / sum(rejected_rows) OVER () AS share")
    )


def rejections_by_batch(validated_df: DataFrame) -> DataFrame:
    """Count rejected rows per batch and rejection type, to show senders what to fix."""
    rejected_df = validated_df.filter("outcome = 'rejected'")
    return rejected_df.groupBy("batch_id", "rejection_type").agg(
        *aliased_columns(rejected_rows="count(*)")
    )


def rule_audit(parsed_df: DataFrame, rules: Sequence[Rule] = STRICT_RULES) -> DataFrame:
    """Evaluate each rule independently, counting the parsed rows that violate it and those that violate only it.

    The second count is the number of rows whose outcome would change if that rule were added or removed.
    """
    names = list(dict.fromkeys(rule.name for rule in rules))
    violations = {
        name: f"({' OR '.join(rule.broken for rule in rules if rule.name == name)})"
        for name in names
    }
    patterns_df = (
        parsed_df.filter("error_fields IS NULL")
        .groupBy(*aliased_columns(**violations))
        .count()
    )
    has_one_violation = f"{' + '.join(f'int({name})' for name in names)} = 1"

    def count_where(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    stack_args = ", ".join(
        f"'{name}', {count_where(name)}, {count_where(f'{name} AND {has_one_violation}')}"
        for name in names
    )
    return patterns_df.selectExpr(
        f"stack({len(names)}, {stack_args}) AS (rule_name, failing_rows, only_this_rule)"
    )
