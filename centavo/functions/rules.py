"""Payment validation rules shared by batch jobs, streams and audits."""

from dataclasses import dataclass, replace

from centavo.functions.sql import literal, is_in
from centavo.schema import (
    CATEGORIES,
    COUNTRIES,
    FIELDS,
    MAX_AMOUNT,
    MAX_MERCHANT_ID,
    MAX_USER_ID,
    MIN_AMOUNT,
    STATUSES,
)

IS_FAILED = "status = 'failed'"
IS_COMPLETE = " AND ".join(f"{field} IS NOT NULL" for field in FIELDS)

# Transaction ids must be version 4 UUIDs, except in batch requests, which only require a minimum length.
UUID4 = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
MIN_POSTED_ID_LENGTH = 10

# Range or allowed-value predicate for each field. NaN sorts above all numbers, so it fails the range check.
DOMAIN_CHECKS = {
    "user_id": f"user_id BETWEEN 1 AND {MAX_USER_ID}",
    "merchant_id": f"merchant_id BETWEEN 1 AND {MAX_MERCHANT_ID}",
    "amount": f"amount BETWEEN {literal(MIN_AMOUNT)} AND {literal(MAX_AMOUNT)}",
    "category": is_in("category", CATEGORIES),
    "country_code": is_in("country_code", COUNTRIES),
    "status": is_in("status", STATUSES),
}


def entry_validation_rules(entry: str) -> dict[str, str]:
    """Return per-field predicates for a batch request's ``entry`` struct. Values are already typed and not trimmed."""
    return {
        "transaction_id": f"length({entry}.transaction_id) >= {MIN_POSTED_ID_LENGTH}",
        "timestamp": f"{entry}.timestamp IS NOT NULL",
        "user_id": f"{entry}.user_id BETWEEN 1 AND {MAX_USER_ID}",
        "merchant_id": f"{entry}.merchant_id BETWEEN 1 AND {MAX_MERCHANT_ID}",
        "amount": f"{entry}.amount > 0 AND {entry}.amount <= {literal(MAX_AMOUNT)}",
        "category": is_in(f"{entry}.category", CATEGORIES),
        "country_code": is_in(f"upper({entry}.country_code)", COUNTRIES),
        "status": is_in(f"{entry}.status", STATUSES),
    }


@dataclass(frozen=True)
class Rule:
    """A validation rule for one normalised field. ``name`` is the rejection type assigned to rows that violate it."""

    name: str
    field: str
    holds: str
    complaint: str

    @property
    def broken(self) -> str:
        """Predicate that is true when the rule is violated. A condition that evaluates to null is not a violation."""
        return f"({self.holds}) IS FALSE"

    @property
    def reason(self) -> str:
        """Expression for the rejection message: the field name, its value (if not null) and the error."""
        value = f"""concat('"', cast({self.field} AS string), '"')"""
        return (
            f"concat_ws(' ', {literal(self.field)}, {value}, {literal(self.complaint)})"
        )


# In order of precedence: the first violated rule sets the rejection type. The row's received_at is the reference time.
BUSINESS_RULES = (
    *(
        Rule("null_field", field, f"{field} IS NOT NULL", "is required but missing")
        for field in FIELDS
    ),
    Rule(
        "invalid_transaction_id",
        "transaction_id",
        f"transaction_id RLIKE {literal(UUID4)}",
        "is not a UUID4",
    ),
    Rule(
        "amount_out_of_range",
        "amount",
        DOMAIN_CHECKS["amount"],
        f"is outside {MIN_AMOUNT:.2f} to {MAX_AMOUNT:.2f}",
    ),
    Rule(
        "invalid_category",
        "category",
        DOMAIN_CHECKS["category"],
        "is not a known category",
    ),
    Rule(
        "invalid_country",
        "country_code",
        DOMAIN_CHECKS["country_code"],
        "is not a served country",
    ),
    Rule(
        "future_timestamp",
        "timestamp",
        "timestamp <= received_at + INTERVAL 1 HOUR",
        "is over an hour ahead",
    ),
)

# Variant of BUSINESS_RULES that also accepts refunds: negative amounts whose absolute value is in range.
_AMOUNT_OR_REFUND = (
    f"abs(amount) BETWEEN {literal(MIN_AMOUNT)} AND {literal(MAX_AMOUNT)}"
)
RULES_WITH_REFUNDS = tuple(
    (
        replace(rule, holds=_AMOUNT_OR_REFUND)
        if rule.name == "amount_out_of_range"
        else rule
    )
    for rule in BUSINESS_RULES
)

STRICT_RULES = (
    *BUSINESS_RULES,
    Rule("invalid_status", "status", DOMAIN_CHECKS["status"], "is not a known status"),
    Rule(
        "user_out_of_range",
        "user_id",
        DOMAIN_CHECKS["user_id"],
        f"is outside 1 to {MAX_USER_ID}",
    ),
    Rule(
        "merchant_out_of_range",
        "merchant_id",
        DOMAIN_CHECKS["merchant_id"],
        f"is outside 1 to {MAX_MERCHANT_ID}",
    ),
)

REJECTION_TYPES = tuple(dict.fromkeys(rule.name for rule in BUSINESS_RULES))
