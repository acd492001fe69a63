"""Parse batch files that contain a JSON array of loosely typed payments, stored one file per row."""

from pyspark.sql import DataFrame

from centavo.functions import json_text
from centavo.functions.times import format_timestamp, from_epoch_seconds
from centavo.operators.cleaning import parse_fields
from centavo.schema import FIELDS

# Supported range in Unix epoch seconds, from the start of year 1 to the end of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def unpack(batches: DataFrame) -> DataFrame:
    """Return one raw text row per object, and one row with a null ``position`` per unreadable or empty file.

    A file is ``readable`` if its body is a valid JSON array that contains only objects. A numeric ``timestamp`` is
    treated as epoch seconds and formatted as a timestamp string; ``timestamp_as_sent`` preserves the original value.
    """
    fields = {field: json_text.as_text(f"object.{field}") for field in FIELDS}
    fields["timestamp_as_sent"] = fields.pop("timestamp")
    return (
        batches.selectExpr(
            "* EXCEPT (body)", f"{json_text.parse_objects('body', FIELDS)} AS objects"
        )
        .selectExpr(
            "*",
            "coalesce(forall(objects, object -> object IS NOT NULL), false) AS readable",
        )
        .selectExpr("*", "if(readable, bigint(size(objects)), 0) AS object_count")
        .selectExpr(
            "* EXCEPT (objects)",
            "posexplode_outer(if(readable, objects, NULL)) AS (index, object)",
        )
        .selectExpr(
            "* EXCEPT (index, object)",
            "index + 1L AS position",
            f"{json_text.as_number('object.timestamp')} AS epoch",
            *(f"{value} AS {field}" for field, value in fields.items()),
        )
        .selectExpr(
            "* EXCEPT (epoch)",
            f"coalesce({_format_epoch('epoch')}, timestamp_as_sent) AS timestamp",
        )
    )


def extract_batch_rows(batches: DataFrame) -> DataFrame:
    """Return the objects of readable files as typed, normalised rows with their ``error_fields``."""
    return parse_fields(
        unpack(batches)
        .filter("position IS NOT NULL")
        .select("file_id", "position", *FIELDS)
    )


def _format_epoch(epoch: str) -> str:
    """Build SQL that formats an epoch as a timestamp string, floored to the second, or null if out of range."""
    # Handle extreme exponents as doubles: rescaling 1e-999999999 as a decimal would take minutes.
    seconds = f"""CASE
        WHEN abs(double({epoch})) < 0.5 THEN if({epoch} RLIKE '^-[0.]*+[1-9]', -1L, 0L)
        WHEN abs(double({epoch})) < 1e12 THEN bigint(floor(cast({epoch} AS decimal(38, 25)))) END"""
    is_in_range = f"{seconds} BETWEEN {_EPOCH_RANGE[0]} AND {_EPOCH_RANGE[1]}"
    return f"if({is_in_range}, {format_timestamp(from_epoch_seconds(seconds))}, NULL)"
