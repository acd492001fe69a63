"""Tests for parsing CSV uploads and JSON batch files. All malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import datetime

from centavo.operators import csv_uploads, intake, json_batches
from centavo.plans import ingest
from centavo.schema import FIELDS
from tests.builders import NOW, to_csv_text, make_df, make_raw_row, collect_tuples
from tests.compare import assert_same_rows

HEADER = ",".join(FIELDS)


def create_uploads_df(spark, contents, file_names=()):
    rows = [
        {
            "upload_id": upload_id,
            "received_at": NOW,
            "file_name": file_names[upload_id] if file_names else "a.csv",
            "content": content.encode() if isinstance(content, str) else content,
        }
        for upload_id, content in enumerate(contents)
    ]
    return make_df(spark, rows, "csv_uploads")


def create_batches_df(spark, bodies):
    rows = [
        {"file_id": file_id, "received_at": NOW, "body": body}
        for file_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, "json_batches")


def test_validate_structure_returns_expected_verdicts(spark):
    two_row_csv = to_csv_text([make_raw_row(), make_raw_row(category="two\nlines")])
    cases = {
        two_row_csv + "\n\r\n": ("ok", None, 2),
        HEADER.replace("amount", '" amount "') + "\n ": ("ok", None, 1),
        two_row_csv + "x": ("too_many_rows", None, None),
        HEADER + "\r\n\r\n": ("no_rows", None, None),
        two_row_csv.replace("user_id", "User_id").replace("amount", "sum"): (
            "missing_columns",
            "amount,user_id",
            None,
        ),
        two_row_csv.encode("utf-8-sig"): ("missing_columns", "transaction_id", None),
        "\n" + two_row_csv: ("missing_columns", ",".join(sorted(FIELDS)), None),
        " \xa0\r\n": ("empty", None, None),
        None: ("empty", None, None),
        two_row_csv.encode() + b"\xe9": ("not_utf8", None, None),
    }
    validated_df = csv_uploads.validate_structure(
        create_uploads_df(spark, cases), max_records=2
    )
    assert collect_tuples(
        validated_df, "verdict", "missing_columns", "record_count"
    ) == list(cases.values())


def test_file_extension_is_validated_first(spark):
    file_names = ["a.CSV", "a.csv\n", "acsv", None]
    validated_df = csv_uploads.validate_structure(
        create_uploads_df(spark, [b"\xff"] * len(file_names), file_names)
    )
    assert (
        collect_tuples(validated_df, "verdict")
        == [("not_utf8",)] + [("bad_extension",)] * 3
    )


def test_csv_parsing_matches_stdlib_on_random_input(spark):
    rng = random.Random(7)
    tokens = [
        "a",
        "\xf1",
        " ",
        "\\",
        ",",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\N{LINE SEPARATOR}",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randint(0, 60))) for _ in range(1500)]
    expected = [
        (upload_id, record_no, *(record + [None] * 8)[:8])
        for upload_id, body in enumerate(bodies)
        for record_no, record in enumerate(
            filter(None, csv.reader(io.StringIO(body))), 1
        )
    ]
    assert (
        collect_tuples(
            csv_uploads.extract_upload_rows(
                create_uploads_df(spark, [f"{HEADER}\n{body}" for body in bodies])
            )
        )
        == expected
    )


def test_columns_are_resolved_by_name_using_last_occurrence(spark):
    content = (
        f"amount,note,{','.join(reversed(FIELDS))}\nfirst,x,8,7,6,5,4,3,2,1,surplus"
    )
    assert collect_tuples(
        csv_uploads.extract_upload_rows(create_uploads_df(spark, [content])), *FIELDS
    ) == [tuple("12345678")]


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    parsed_df = csv_uploads.extract_upload_rows(
        create_uploads_df(
            spark, [f"{HEADER}\na\rb,c\r\r\n", f'{HEADER}\n"a"\rb,c\r\r\n']
        )
    )
    assert (
        collect_tuples(parsed_df, "transaction_id", "timestamp")
        == [("a\rb", "c\r")] * 2
    )


def test_large_quoted_field_is_not_truncated(spark):
    value = 'x",\n' * 200_000
    parsed_df = csv_uploads.extract_upload_rows(
        create_uploads_df(spark, [to_csv_text([make_raw_row(category=value)])])
    )
    assert collect_tuples(parsed_df, "category", "status") == [(value, "completed")]


def test_json_batch_must_be_valid_array_of_objects(spark):
    valid_bodies = ["[]", " [ {} ,\n{} ] "]
    invalid_bodies = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "[[{}]]",
        "[{},null]",
    ]
    invalid_bodies += [
        '[{},"x"]',
        "[{'a':1}]",
        '[{"a":NaN}]',
        '[{"amount":01.5}]',
        '[{"amount":1.}]',
        '[{"a":"raw\ttab"}]',
    ]
    valid_bodies += ['[{"category":"ok"},{"timestamp":{"a":1,"a":2}}]']
    invalid_bodies += [
        '[{"category":"x"}]],"x":[[1]',
        '[{"category":"y"}]],"whole":true} junk',
        "[{1:2}]",
        '[{},""]',
    ]
    invalid_bodies += [
        '[{}],[{"transaction_id":"\\u0002"}]] junk',
        '[{"a":"\\x"}]',
        '[{"a":-}]',
        '[{"a":truex}]',
    ]
    files_df = (
        json_batches.unpack(create_batches_df(spark, valid_bodies + invalid_bodies))
        .select("file_id", "readable")
        .distinct()
    )
    assert sorted(collect_tuples(files_df)) == list(
        enumerate([True] * len(valid_bodies) + [False] * len(invalid_bodies))
    )


def test_only_json_numbers_are_parsed_as_epoch_seconds(spark):
    cases = {
        "86400.9": datetime(1970, 1, 2),
        "-0.5": datetime(1969, 12, 31, 23, 59, 59),
        "1e3": datetime(1970, 1, 1, 0, 16, 40),
        "-62135596800": datetime(1, 1, 1),
        "253402300799.999999999": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "253402300800",
                "-62135596800.1",
                "1e999",
                '"86400"',
                "true",
                "[]",
                '{"a":1}',
            ]
        ),
    }
    parsed_df = json_batches.extract_batch_rows(
        create_batches_df(spark, [f'[{{"timestamp": {value}}}]' for value in cases])
    )
    expected = [
        (timestamp, None if timestamp else "timestamp") for timestamp in cases.values()
    ]
    assert collect_tuples(parsed_df, "timestamp", "error_fields") == expected


def test_non_epoch_values_are_parsed_from_raw_text(spark):
    body = """[
        {"amount": 2.67499999999999999999, "category": 1.50, "status": false, "timestamp": null, "user_id": 5},
        {"Amount": 1, "more": {"amount": 2}, "user_id": 5.0, "category": "say \\"amount\\": 1.5", "status": [1]}
    ]"""
    parsed_df = json_batches.extract_batch_rows(create_batches_df(spark, [body]))
    assert collect_tuples(
        parsed_df, "position", "amount", "category", "status", "user_id", "error_fields"
    ) == [
        (1, 2.67, "1.50", "false", 5, None),
        (2, None, 'say "amount": 1.5', "[1]", None, "user_id"),
    ]


def test_nested_values_and_numbers_preserve_original_literals(spark):
    values = [
        '{"amount":1.5}',
        "[1.50,1e3,true,null]",
        "-0",
        r'["\u00e9\n\"\\","[",{"{":"\u0001-1"}]',
        '{"a":1,"a":2}',
    ]
    parsed_df = json_batches.unpack(
        create_batches_df(
            spark,
            [f'[{{"category": {value.replace(",", " , ")}}}]' for value in values],
        )
    )
    assert collect_tuples(parsed_df, "category") == [(value,) for value in values]


def test_json_parsing_matches_stdlib_on_random_input(spark):
    rng = random.Random(9)
    tokens = [
        "a",
        "1",
        "[",
        "{",
        ",",
        "\xf1",
        r"\"",
        "\\\\",
        r"\n",
        r"\u0001",
        r"\u0061",
        r"\ud83d\ude00",
        "u0001",
    ]

    def generate_value(depth: int) -> str:
        items = [generate_value(depth - 1) for _ in range(rng.randint(0, depth))]
        string = f'"{"".join(rng.choices(tokens, k=rng.randint(0, 4)))}"'
        nested = [
            f"[{','.join(items)}]",
            f"{{{','.join(f'{string}:{item}' for item in items)}}}",
        ]
        return rng.choice(
            [string, string, string, "-1.50e+2", "0", "true", "null", *nested]
        )

    def generate_body() -> str:
        key = rng.choice(['"status"', r'"st\u0061tus" '])
        text = f'[{{"x":{generate_value(2)}, {key}:{generate_value(2)}}},{{}}]'
        mutation_index = rng.randrange(len(text))
        return rng.choice(
            [
                text,
                text[:mutation_index]
                + rng.choice(["", *'"\\[]{},:-0. \t'])
                + text[mutation_index + rng.randint(0, 1) :],
            ]
        )

    def parse_object_array(text: str) -> list | None:
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        return (
            parsed
            if isinstance(parsed, list)
            and all(isinstance(item, dict) for item in parsed)
            else None
        )

    bodies = [generate_body() for _ in range(4000)]
    first_records_df = json_batches.unpack(create_batches_df(spark, bodies)).filter(
        "position IS NULL OR position = 1"
    )
    for text, (readable, status) in zip(
        bodies, collect_tuples(first_records_df, "readable", "status"), strict=True
    ):
        assert readable == (parse_object_array(text) is not None), text
        if readable and isinstance(
            expected := parse_object_array(text)[0].get("status"), str
        ):
            assert status == expected.encode(errors="replace").decode(), text
        elif readable:
            assert json.loads(status or "null") == expected, text


def test_parse_errors_preserve_raw_values(spark):
    upload = to_csv_text(
        [make_raw_row(), make_raw_row(amount=" 1,5 ", timestamp="2025-01-01 ")]
    )
    body = '[{"timestamp": 1.75e9, "user_id": [1, 2.0], "amount": "much"}, {}]'
    errors_df = intake.find_parse_errors(
        create_uploads_df(spark, [upload, "no header"]),
        create_batches_df(spark, ["[", body]),
    )
    assert collect_tuples(
        errors_df,
        "source",
        "file_id",
        "position",
        "timestamp",
        "amount",
        "error_fields",
    ) == [
        ("csv", 0, 2, "2025-01-01 ", " 1,5 ", "amount"),
        ("json", 1, 1, "1.75e9", "much", "user_id,amount"),
    ]
    assert collect_tuples(errors_df, "parse_error")[1] == (
        'user_id "[1,2.0]" is not an integer; amount "much" is not a number',
    )


def test_parse_error_counts_match_ingest_reports(spark, data_dir):
    error_counts_df = (
        ingest.file_parse_errors(spark, data_dir).groupBy("source", "file_id").count()
    )
    reports_df = ingest.csv_upload_ingest(spark, data_dir).selectExpr(
        "'csv'", "upload_id", "parse_errors"
    )
    reports_df = reports_df.union(
        ingest.json_batch_ingest(spark, data_dir).selectExpr(
            "'json'", "file_id", "parse_errors"
        )
    )
    assert_same_rows(
        error_counts_df.collect(), reports_df.filter("parse_errors > 0").collect()
    )
