"""Date and time arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert these values through the session time zone, shifting
any that fall in a daylight saving gap. The functions in this module avoid that conversion.
"""

from datetime import timedelta

from centavo.functions.sql import literal

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_BOUND_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def day_of(timestamp: str) -> str:
    """Return the date of a timestamp."""
    return f"cast({timestamp} AS date)"


def interval(duration: timedelta) -> str:
    """Format a duration as an interval literal."""
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"(cast({day_of(timestamp)} AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return the index of the fixed-width bucket containing a timestamp, counting from 0001-01-01."""
    return f"(({timestamp} - TIMESTAMP_NTZ'0001-01-01 00:00:00') div {interval(width)})"


def from_epoch_seconds(seconds: str) -> str:
    """Convert seconds since the Unix epoch to a timestamp."""
    return f"({EPOCH} + ({seconds}) * INTERVAL 1 SECOND)"


def as_utc_timestamp(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` to a timezone-aware timestamp, interpreting it as UTC."""
    return f"timestamp_seconds(cast({timestamp} - {EPOCH} AS decimal(18, 6)))"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, dropping fractional seconds."""
    return f"substring_index(cast({timestamp} AS string), '.', 1)"


def truncate_to_second(timestamp: str) -> str:
    """Truncate a timestamp to whole seconds."""
    return f"cast({format_timestamp(timestamp)} AS timestamp_ntz)"


def descending_time_key(timestamp: str) -> str:
    """Return a sort key that puts the latest timestamp first, for use where only ascending order is supported."""
    return f"({EPOCH} - {timestamp})"


def parse_bound(text: str) -> str:
    """Parse ``YYYY-MM-DD`` (as midnight) or ``YYYY-MM-DD HH:MM:SS``; return null for other input."""
    return f"if({text} RLIKE {literal(_BOUND_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"
