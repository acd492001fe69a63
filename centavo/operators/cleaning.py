"""Parse raw strings into typed rows and validate them against the business rules.

Both steps are row-level projections, so they need no shuffle and work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from centavo.functions.parsing import parse_amount, parse_id, parse_timestamp, strip
from centavo.functions.rules import BUSINESS_RULES, Rule
from centavo.functions.sql import with_pushdown_barrier, literal, concat_matching_names
from centavo.schema import FIELDS

# Non-string field -> (parser, description of the expected value for error messages).
_PARSERS = {
    "timestamp": (parse_timestamp, "a time in an accepted format"),
    "user_id": (parse_id, "an integer"),
    "merchant_id": (parse_id, "an integer"),
    "amount": (parse_amount, "a number"),
}
# A blank value is a parse error in these fields; in all others it is treated as null.
_NON_BLANK_FIELDS = ("timestamp", "amount")


def parse_fields(raw_df: DataFrame) -> DataFrame:
    """Parse the eight string fields into typed, normalised values without applying business rules.

    Unparseable fields are set to null and listed in ``error_fields``, which marks the row as a parse error. All other
    rows count as successfully parsed. Extra columns pass through unchanged.
    """
    passthrough_cols = [f"`{name}`" for name in raw_df.columns if name not in FIELDS]
    stripped_df = raw_df.selectExpr(
        *passthrough_cols, *(f"{strip(field)} AS _{field}" for field in FIELDS)
    )

    field_exprs = {field: f"if(_{field} = '', NULL, _{field})" for field in FIELDS}
    field_exprs["country_code"] = f"upper({field_exprs['country_code']})"
    field_exprs |= {field: parse(f"_{field}") for field, (parse, _) in _PARSERS.items()}
    typed_df = stripped_df.selectExpr("*", with_pushdown_barrier(**field_exprs))

    presence_conditions = {
        field: (
            f"_{field} IS NOT NULL" if field in _NON_BLANK_FIELDS else f"_{field} != ''"
        )
        for field in _PARSERS
    }
    error_conditions = {
        field: f"{field} IS NULL AND {is_present}"
        for field, is_present in presence_conditions.items()
    }
    return typed_df.selectExpr(
        *passthrough_cols,
        *FIELDS,
        f"{concat_matching_names(error_conditions)} AS error_fields",
    )


def parse_errors(raw_df: DataFrame) -> DataFrame:
    """Return the original rows that ``parse_fields`` cannot parse, with an error message for each failing field."""
    message_exprs = ", ".join(
        f"""if(find_in_set('{field}', error_fields) > 0,
            concat('{field} "', original.{field}, '" is not {expected}'), NULL)"""
        for field, (_, expected) in _PARSERS.items()
    )
    return (
        parse_fields(raw_df.selectExpr(*FIELDS, "struct(*) AS original"))
        .filter("error_fields IS NOT NULL")
        .selectExpr(
            "original.*",
            "error_fields",
            f"concat_ws('; ', {message_exprs}) AS parse_error",
        )
    )


def validate(parsed_df: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES) -> DataFrame:
    """Apply ``rules`` to the output of ``parse_fields``, using each row's ``received_at`` as the current time.

    ``outcome`` is 'parse_error', 'rejected' or 'valid'. For a rejected row, ``rejection_type``, ``failed_field`` and
    ``rejection_reason`` describe the first rule it violates.
    """
    violation_branches = " ".join(
        f"WHEN {rule.broken} THEN {index}" for index, rule in enumerate(rules)
    )
    failed_rule_index = (
        f"CASE WHEN error_fields IS NOT NULL THEN NULL {violation_branches} END"
    )

    def rule_lookup_expr(values: Iterable[str]) -> str:
        branches = " ".join(
            f"WHEN {index} THEN {value}" for index, value in enumerate(values)
        )
        return f"CASE _rule {branches} END"

    return parsed_df.selectExpr(
        "*", with_pushdown_barrier(_rule=failed_rule_index)
    ).selectExpr(
        "* EXCEPT (_rule)",
        "if(error_fields IS NOT NULL, 'parse_error', if(_rule IS NULL, 'valid', 'rejected')) AS outcome",
        f"{rule_lookup_expr(literal(rule.name) for rule in rules)} AS rejection_type",
        f"{rule_lookup_expr(literal(rule.field) for rule in rules)} AS failed_field",
        f"{rule_lookup_expr(rule.reason for rule in rules)} AS rejection_reason",
    )


def clean(raw_df: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES) -> DataFrame:
    """Run ``parse_fields`` followed by ``validate``."""
    return validate(parse_fields(raw_df), rules)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, which are eligible for loading into the live table."""
    return validated_df.filter("outcome = 'valid'")
