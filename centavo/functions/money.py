"""Exact arithmetic on amounts stored as doubles.

Sums are accumulated as a *subtotal*: a decimal number of cents that is independent of row order and is only cast to
double in the final step. Out-of-range values (magnitude of 1e24 or more, or non-finite) are summed in a separate field.
"""

SUBTOTAL_TYPE = "struct<cents: decimal(38, 0), beyond: double>"

# Cents are summed as three 64-bit digits in this base. This avoids decimal arithmetic for typical amounts and allows
# up to nine trillion rows per sum without overflow.
_BASE = 10**6


def _is_whole_cents(amount: str) -> str:
    return f"rint({amount} * 100) / 100 = {amount}"


def round_to_cents(amount: str) -> str:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return f"if({_is_whole_cents(amount)}, {amount}, round({amount}, 2))"


def _subtotal_aggregates(amount: str) -> tuple[str, str]:
    """Return the aggregate expressions for the two fields of a subtotal."""
    has_one_digit = f"abs({amount}) < {_BASE // 100}"
    cents = f"(try_cast({amount} AS decimal(26, 2)) * 100)"
    digits = (
        f"if({has_one_digit}, bigint(rint({round_to_cents(amount)} * 100)), bigint({cents} % {_BASE}))",
        f"if({has_one_digit}, 0, {cents} % {_BASE**2} div {_BASE})",
        f"if({has_one_digit}, 0, {cents} div {_BASE**2})",
    )
    exact_sum = " + ".join(
        f"sum({digit}) * {_BASE**power}BD" for power, digit in enumerate(digits)
    )
    return exact_sum, f"sum(if(abs({amount}) < 1e24, 0, {amount}))"


def _nearest_double(cents: str, overflow: str) -> str:
    return f"(double(coalesce({cents}, 0) * 0.01BD) + {overflow})"


def sum_amounts(amount: str = "amount") -> str:
    """Aggregate amounts into a subtotal, rounding each to the cent."""
    return f"cast(struct({', '.join(_subtotal_aggregates(amount))}) AS {SUBTOTAL_TYPE})"


def merge_subtotals(subtotals: str) -> str:
    """Aggregate subtotals into a single subtotal."""
    return f"cast(struct(sum({subtotals}.cents), sum({subtotals}.beyond)) AS {SUBTOTAL_TYPE})"


def subtotal_to_amount(subtotal: str) -> str:
    """Convert a subtotal to the nearest double, or null if no rows were aggregated."""
    return _nearest_double(f"{subtotal}.cents", f"{subtotal}.beyond")


def total(amount: str = "amount") -> str:
    """Aggregate amounts into a final total, rounding each to the cent; return null for empty input."""
    return _nearest_double(*_subtotal_aggregates(amount))


def average(subtotal: str, count: str) -> str:
    """Divide a subtotal by its count, rounding to four places (ties away from zero); return null if the count is 0."""
    dividend = f"(200 * abs({subtotal}.cents) + {count})"
    divisor = f"(2 * nullif({count}, 0))"
    magnitude = f"double(({dividend} - {dividend} % {divisor}) / {divisor} * 0.0001BD)"
    return f"(nvl(sign({subtotal}.cents) * {magnitude}, 0) + try_divide({subtotal}.beyond, {count}))"


def is_finite(amount: str) -> str:
    """Check that an amount is neither NaN nor infinite; return null for null input."""
    return f"abs({amount}) < double('inf')"
