"""Tests for field parsing and validation. The malformed values are synthetic."""

import math
from datetime import datetime

import pytest

from centavo.functions.rules import STRICT_RULES
from centavo.operators import cleaning
from centavo.plans import ingest
from centavo.plans.catalog import duckdb_sql
from centavo.schema import FIELDS
from tests.builders import (
    make_df,
    make_staged_rows,
    make_raw_row,
    collect_tuples,
    uuid4,
)
from tests.compare import assert_matches_sql, assert_same_rows

PARSABLE_VALUES = {
    "timestamp": {
        "2024-03-15 14:30:00": datetime(2024, 3, 15, 14, 30),
        "2024-03-15T14:30:00Z": datetime(2024, 3, 15, 14, 30),
        "2024-03-15T14:30:00.999999": datetime(2024, 3, 15, 14, 30),
        " 2024-3-5T1:2:3\n": datetime(2024, 3, 5, 1, 2, 3),
        "2024-02-29": datetime(2024, 2, 29),
        "0001-1-1": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        None: None,
    },
    "amount": {
        "99.999": 100.0,
        "2.675": 2.68,
        "-1.005": -1.01,
        "2.67499999999999999999999999999999999999999": 2.67,
        " +.5 ": 0.5,
        "7.": 7.0,
        "1235E-3": 1.24,
        "1e30": 1e30,
        "1e999": math.inf,
        "1e-999999999": 0.0,
        "0e99999999999": 0.0,
        "-Infinity": -math.inf,
        "+iNf": math.inf,
        "-nan": math.nan,
        None: None,
    },
    "user_id": {"+007": 7, "-9223372036854775808": -(2**63), "\xa0": None},
    "country_code": {" mx\N{IDEOGRAPHIC SPACE}": "MX", "\xf1": "\xd1", " ": None},
    "category": {
        "\tfood\x85": "food",
        "a b": "a b",
        "~x ": "~x",
        "x\N{EM SPACE}": "x",
        "\x01x": "\x01x",
        "": None,
    },
}
UNPARSABLE_VALUES = {
    "timestamp": [
        *(
            "",
            "2023-02-29",
            "0000-01-01",
            "24-03-15",
            "2024-03",
            "15/03/2024",
            "1710513000",
        ),
        *(
            f"2024-03-15 {time_part}"
            for time_part in (
                "14:30",
                "14:30:00Z",
                "14:30:00.5",
                "24:00:00",
                "23:59:60",
            )
        ),
        *(f"2024-03-15T14:30:00{suffix}" for suffix in (".5Z", ".1234567", "-06:00")),
    ],
    "amount": [
        "",
        " ",
        ".",
        "1e",
        "1,5",
        "$1",
        "1_000",
        "1.5d",
        "0x10",
        "\N{FULLWIDTH DIGIT ONE}",
    ],
    "user_id": [
        "9223372036854775808",
        "1.0",
        "1e3",
        "1 2",
        "-",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "1\x00",
    ],
}


def create_raw_df(spark, rows):
    return make_df(spark, make_staged_rows(rows), "raw_rows")


def extract_field(spark, field, raw_values):
    parsed_df = cleaning.parse_fields(
        create_raw_df(spark, [make_raw_row(**{field: text}) for text in raw_values])
    )
    return [
        (text, *row)
        for text, row in zip(
            raw_values, collect_tuples(parsed_df, field, "error_fields"), strict=True
        )
    ]


@pytest.mark.parametrize("field", PARSABLE_VALUES)
def test_parses_supported_formats(spark, field):
    expected = [(text, value, None) for text, value in PARSABLE_VALUES[field].items()]
    assert_same_rows(
        extract_field(spark, field, PARSABLE_VALUES[field]), expected, ordered=True
    )


@pytest.mark.parametrize("field", UNPARSABLE_VALUES)
def test_flags_unparsable_values(spark, field):
    assert extract_field(spark, field, UNPARSABLE_VALUES[field]) == [
        (text, None, field) for text in UNPARSABLE_VALUES[field]
    ]


def test_first_failed_rule_determines_rejection_type(spark):
    cases = [
        ({}, None, None),
        (
            {
                "amount": "0.005",
                "timestamp": "2026-01-01 01:00:00",
                "status": "odd",
                "user_id": "-1",
            },
            None,
            None,
        ),
        ({"amount": "5000.004", "transaction_id": uuid4(1).upper()}, None, None),
        ({"transaction_id": "", "status": None}, "null_field", "transaction_id"),
        ({"status": " ", "transaction_id": "x"}, "null_field", "status"),
        (
            {"transaction_id": "amount=1", "amount": "-1"},
            "invalid_transaction_id",
            "transaction_id",
        ),
        (
            {"transaction_id": uuid4(1).replace("-4", "-1")},
            "invalid_transaction_id",
            "transaction_id",
        ),
        ({"amount": "0.004", "category": "x"}, "amount_out_of_range", "amount"),
        ({"amount": "nan"}, "amount_out_of_range", "amount"),
        ({"category": "food", "country_code": "ZZ"}, "invalid_category", "category"),
        (
            {"country_code": "ZZ", "timestamp": "2030-01-01"},
            "invalid_country",
            "country_code",
        ),
        ({"timestamp": "2026-01-01 01:00:01"}, "future_timestamp", "timestamp"),
    ]
    validated_df = cleaning.clean(
        create_raw_df(spark, [make_raw_row(**overrides) for overrides, _, _ in cases])
    )
    expected = [
        ("rejected" if rejection_type else "valid", rejection_type, field)
        for _, rejection_type, field in cases
    ]
    assert (
        collect_tuples(validated_df, "outcome", "rejection_type", "failed_field")
        == expected
    )


def test_rejection_reason_includes_field_and_value(spark):
    validated_df = cleaning.clean(
        create_raw_df(
            spark,
            [
                make_raw_row(category="Pets"),
                make_raw_row(user_id=None),
                make_raw_row(amount="x"),
            ],
        )
    )
    assert collect_tuples(validated_df, "outcome", "rejection_reason") == [
        ("rejected", 'category "Pets" is not a known category'),
        ("rejected", "user_id is required but missing"),
        ("parse_error", None),
    ]


def test_strict_rules_validate_status_user_id_and_merchant_id(spark):
    raw_df = create_raw_df(
        spark,
        [
            make_raw_row(status="refunded"),
            make_raw_row(user_id="50001"),
            make_raw_row(merchant_id="0"),
        ],
    )
    validated_df = cleaning.clean(raw_df, STRICT_RULES)
    assert collect_tuples(validated_df, "rejection_type") == [
        ("invalid_status",),
        ("user_out_of_range",),
        ("merchant_out_of_range",),
    ]


def test_parse_errors_preserve_raw_values(spark):
    errors_df = cleaning.parse_errors(
        create_raw_df(
            spark,
            [make_raw_row(amount=" n/a ", user_id="u-1"), make_raw_row(amount="-5")],
        )
    )
    message = 'user_id "u-1" is not an integer; amount " n/a " is not a number'
    assert collect_tuples(errors_df, "amount", "error_fields", "parse_error") == [
        (" n/a ", "user_id,amount", message)
    ]


def test_sample_data_parse_errors_match_duckdb(spark, data_dir):
    expected_sql = f"""SELECT row_id, batch_id, {', '.join(f'raw_rows.{field}' for field in FIELDS)}, error_fields
        FROM raw_rows JOIN ({duckdb_sql('normalize_raw_rows')}) USING (row_id) WHERE error_fields IS NOT NULL"""
    assert_matches_sql(
        ingest.parse_error_rows(spark, data_dir).drop("parse_error"),
        data_dir,
        expected_sql,
    )
