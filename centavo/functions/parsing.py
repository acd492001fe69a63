"""Parsers that extract typed values from untrusted strings.

Every parser returns null for invalid input. A regex guards each cast because Spark's casts are more lenient than the
service: they accept ``83.24d`` as a number and ignore time zone offsets.
"""

from centavo.functions.sql import literal

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted timestamp and number formats.
_TIME_PATTERN = r"\d\d?:\d\d?:\d\d?"
_TIMESTAMP_PATTERN = rf"^(?!0000)\d{{4}}-\d\d?-\d\d?(?: {_TIME_PATTERN}|T{_TIME_PATTERN}(?:Z|\.\d{{1,6}})?)?\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_WHOLE_CENTS_PATTERN = r"^\d{1,12}(?:\.\d{0,2})?\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INFINITY_PATTERN = r"(?i)^[+-]?inf(?:inity)?\z"
_NAN_PATTERN = r"(?i)^[+-]?nan\z"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace.

    Trimming by a character set is slow, so strings that start and end with printable ASCII are returned unchanged.
    """
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def parse_timestamp(text: str) -> str:
    """Parse a date with an optional time, dropping a trailing ``Z`` or fractional seconds."""
    whole_seconds = f"substring_index(trim(TRAILING 'Z' FROM {text}), '.', 1)"
    return f"if({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, try_cast({whole_seconds} AS timestamp_ntz), NULL)"


def parse_id(text: str) -> str:
    """Parse an optionally signed integer that fits in a bigint."""
    return f"if({text} RLIKE {literal(_INTEGER_PATTERN)}, try_cast({text} AS bigint), NULL)"


def parse_amount(text: str) -> str:
    """Parse a number, NaN or infinity, rounding the exact decimal value to two places (ties away from zero)."""
    number = f"cast({text} AS double)"
    # Handle extreme exponents as doubles: rescaling 1e-999999999 as a decimal would take minutes.
    rounded = f"""CASE
        WHEN abs({number}) < 0.001 THEN 0D
        WHEN abs({number}) >= 1e30 THEN {number}
        ELSE cast(cast({text} AS decimal(38, 2)) AS double) END"""
    return f"""CASE
        WHEN {text} RLIKE {literal(_WHOLE_CENTS_PATTERN)} THEN {number}
        WHEN {text} RLIKE {literal(_DECIMAL_PATTERN)} THEN {rounded}
        WHEN {text} RLIKE {literal(_INFINITY_PATTERN)} THEN {number}
        WHEN {text} RLIKE {literal(_NAN_PATTERN)} THEN double('NaN') END"""
