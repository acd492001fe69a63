"""Normalise incoming data from every channel to a common schema before it is loaded into the live table.

An intake has one row per incoming payment, with its ``outcome`` after cleaning. A rejected or empty batch has a single
placeholder row with null ``row_id`` and ``outcome``, so that it still gets a report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from centavo.functions import money
from centavo.functions.rules import BUSINESS_RULES, STRICT_RULES, Rule
from centavo.functions.sql import literal, aliased_columns, concat_matching_names
from centavo.functions.times import day_of
from centavo.operators import admission, csv_uploads, json_batches
from centavo.operators.cleaning import clean, parse_errors
from centavo.operators.skew import first_per_key, prefilter_by_keys, spread_join
from centavo.schema import NON_KEY_FIELDS, FIELDS, KEY

# Columns that identify an incoming row.
LINEAGE_COLUMNS = ("channel", "batch_id", "row_id")

# Deduplication order for rows with the same id. Files and requests are applied as a unit, and on equal timestamps
# 'csv' sorts before 'request'. Staged rows are numbered across batches, so their order ignores the batch.
BATCH_ORDER = ("received_at", "channel", "batch_id", "row_id")
ROW_ORDER = ("received_at", "row_id")
FEED_ORDER = ("received_at", "message_id")

COUNT_COLUMNS = (
    "rows_in",
    "parse_errors",
    "extracted",
    "rejected",
    "valid",
    "inserted",
    "duplicates",
)
COUNT_INVARIANTS = (
    "rows_in = extracted + parse_errors",
    "extracted = valid + rejected",
    "valid = inserted + duplicates",
)
# A row's final outcome, once its insert status is known.
FINAL_OUTCOME = "CASE WHEN was_inserted THEN 'inserted' WHEN outcome = 'valid' THEN 'duplicate' ELSE outcome END"


def from_staged_rows(
    raw: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Build an intake from text rows that already have ``row_id``, ``batch_id`` and ``received_at``."""
    return _to_intake(clean(raw, rules), "staged", verdict="'ok'", received="NULL")


def from_csv_uploads(
    uploads: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Build an intake from uploaded CSV files."""
    validated = clean(csv_uploads.explode_records(uploads), rules)
    return _to_intake(
        validated,
        "csv",
        batch_id="upload_id",
        row_id="record_no",
        received="record_count",
    )


def from_json_batches(
    batches: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Build an intake from JSON batch files."""
    validated = clean(json_batches.unpack(batches), rules)
    verdict = "if(readable, 'ok', 'unreadable')"
    return _to_intake(
        validated,
        "json",
        batch_id="file_id",
        row_id="position",
        verdict=verdict,
        received="object_count",
    )


def from_requests(requests: DataFrame) -> DataFrame:
    """Build an intake from posted batches. Admission checks replace the business rules, so all rows are valid."""
    validated = admission.validate_and_explode(requests).selectExpr(
        "*",
        "'valid' AS outcome",
        "string(NULL) AS rejection_type",
        "string(NULL) AS rejection_reason",
    )
    return _to_intake(validated, "request", batch_id="request_id", row_id="position")


def _to_intake(
    validated: DataFrame,
    channel: str,
    batch_id: str = "batch_id",
    row_id: str = "row_id",
    verdict: str = "verdict",
    received: str = "received",
) -> DataFrame:
    return validated.selectExpr(
        f"{literal(channel)} AS channel",
        f"{batch_id} AS batch_id",
        f"{row_id} AS row_id",
        "received_at",
        (
            "file_name"
            if "file_name" in validated.columns
            else "string(NULL) AS file_name"
        ),
        f"{verdict} AS verdict",
        f"bigint({received}) AS received",
        *FIELDS,
        f"if({row_id} IS NULL, NULL, outcome) AS outcome",
        f"if({row_id} IS NULL, NULL, rejection_type) AS rejection_type",
        "rejection_reason",
    )


def find_parse_errors(uploads: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the CSV and JSON rows that failed to parse, with their raw values so that the sender can locate them.

    Each row has its ``source`` ('csv' or 'json'), ``file_id`` and ``position``, and a message for every invalid field.
    """
    csv_rows = csv_uploads.extract_upload_rows(uploads).selectExpr(
        "'csv' AS source",
        "upload_id AS file_id",
        "record_no AS position",
        "timestamp AS timestamp_as_sent",
        *FIELDS,
    )
    json_rows = json_batches.unpack(batches).selectExpr(
        "'json' AS source", *csv_rows.columns[1:]
    )
    raw_fields = (
        "timestamp_as_sent AS timestamp" if field == "timestamp" else field
        for field in FIELDS
    )
    errors = parse_errors(csv_rows.union(json_rows))
    return errors.selectExpr(
        "source", "file_id", "position", *raw_fields, "error_fields", "parse_error"
    )


def quarantine_entries(intake: DataFrame) -> DataFrame:
    """Return rejected rows in the quarantine schema, with their lineage, rejection reason and time of receipt."""
    received_columns = ("received_at", f"{day_of('received_at')} AS day")
    return intake.filter("outcome = 'rejected'").selectExpr(
        *LINEAGE_COLUMNS,
        "file_name",
        *FIELDS,
        "rejection_type",
        "rejection_reason",
        *received_columns,
    )


def new_rows(
    incoming: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate incoming rows by id, keeping the first by ``order_by``, and drop ids that already exist.

    Only the id column of ``existing`` is read, and only ids that may match an incoming row are shuffled.
    """
    return first_per_key(incoming, [KEY], order_by).join(
        prefilter_by_keys(existing.select(KEY), incoming, KEY), KEY, "left_anti"
    )


def with_insert_status(intake: DataFrame, inserted: DataFrame) -> DataFrame:
    """Add a ``was_inserted`` flag that indicates whether the row was actually written to the table."""
    inserted_keys = inserted.selectExpr(*LINEAGE_COLUMNS, "true AS written")
    # Put the highest-cardinality join key first, because Spark's sort is fastest on its first key.
    joined = intake.join(inserted_keys, list(reversed(LINEAGE_COLUMNS)), "left")
    return joined.selectExpr(
        "* EXCEPT (written)", "written IS NOT NULL AS was_inserted"
    )


def row_outcomes(intake_with_status: DataFrame) -> DataFrame:
    """Return each row's final outcome: 'parse_error', 'rejected', 'inserted' or 'duplicate'."""
    incoming = intake_with_status.filter("row_id IS NOT NULL")
    return incoming.selectExpr(
        "row_id", "batch_id", f"{FINAL_OUTCOME} AS outcome", "rejection_type"
    )


def batch_reports(intake_with_status: DataFrame, run_id: str) -> DataFrame:
    """Return one row per batch, with the seven ``COUNT_COLUMNS`` and its ``rejections`` by type.

    Each count is computed independently. ``rows_in`` is the declared size of an accepted file and ``inserted`` comes
    from the table's files, so a row lost or duplicated during processing violates one of the ``COUNT_INVARIANTS``.
    """
    rejection_types = dict.fromkeys(literal(rule.name) for rule in STRICT_RULES)
    rejection_counts = ", ".join(
        f"{name}, count_if(rejection_type = {name})" for name in rejection_types
    )
    return intake_with_status.groupBy(
        "channel", "batch_id", "file_name", "verdict"
    ).agg(
        *aliased_columns(
            run_id=literal(run_id),
            received_at="min(received_at)",
            received="coalesce(max(received), count(*))",
            rows_in="if(verdict IN ('ok', 'accepted'), coalesce(max(received), count(*)), 0)",
            parse_errors="count_if(outcome = 'parse_error')",
            extracted="count_if(outcome != 'parse_error')",
            rejected="count(rejection_type)",
            valid="count_if(outcome = 'valid')",
            inserted="count_if(was_inserted)",
            duplicates="count_if(outcome = 'valid' AND NOT was_inserted)",
            rejections=f"map_filter(map({rejection_counts}), (type, rows) -> rows > 0)",
        )
    )


def find_duplicate_conflicts(
    incoming: DataFrame, existing: DataFrame, order_by: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Return incoming duplicates that an insert-only load skips even though they differ from the retained row.

    ``kept_row_id`` identifies the retained incoming row, or is null if the payment already existed. ``incoming`` is
    scanned several times, so it should be cheap to read.
    """
    payload = f"struct({', '.join(NON_KEY_FIELDS)}) AS kept"
    candidates = incoming.selectExpr(
        KEY, *order_by, payload, "false AS is_stored"
    ).unionByName(
        prefilter_by_keys(existing, incoming, KEY).selectExpr(
            KEY, payload, "true AS is_stored"
        ),
        allowMissingColumns=True,
    )
    deduplicated = first_per_key(
        candidates, [KEY], ["is_stored DESC", *order_by]
    ).selectExpr(KEY, "row_id AS kept_row_id", "kept")
    change_conditions = {field: f"{field} != kept.{field}" for field in NON_KEY_FIELDS}
    change_conditions["amount"] = (
        f"{money.round_to_cents('amount')} != {money.round_to_cents('kept.amount')}"
    )
    return (
        spread_join(incoming.select("row_id", *FIELDS), deduplicated, [KEY])
        .selectExpr(
            "row_id",
            KEY,
            "kept_row_id",
            f"{concat_matching_names(change_conditions)} AS changed_fields",
        )
        .filter("changed_fields IS NOT NULL")
    )
