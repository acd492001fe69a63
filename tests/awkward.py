"""Synthetic edge-case tables with low cardinality, so that ties, duplicates and boundary values are common.

The data is skewed: one user and one merchant each account for a third of the rows. Some timestamps fall in a
daylight-saving gap.
"""

import json
import math
import random
from datetime import datetime, timedelta

from centavo.schema import FIELDS
from tests.builders import NOW, to_csv_text, uuid4

_DAYS = [
    datetime(2025, 3, 9, 2),
    *(datetime(2025, 12, day) for day in (1, 2, 3, 30, 31)),
    NOW,
]
_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 5, 10, 10, 30, 60)] + [
    timedelta(seconds=-1)
]
_RECEIVED_TIMES = [
    NOW,
    NOW,
    NOW + timedelta(days=1),
    NOW + timedelta(days=8),
    datetime(2026, 2, 1),
]

# Deliberately corrupted values for the text-based ingestion channels.
_DIRTY_VALUES = {
    "transaction_id": [
        "",
        " ",
        "not-an-id",
        "amount=1",
        uuid4(1).upper(),
        f"\u3000{uuid4(2)}\t",
        uuid4(3) + "\n.",
    ],
    "timestamp": [
        "",
        "2025-3-9 2:3:4",
        "2025-03-09T02:30:00Z",
        "2025-02-30",
        "2026-01-01 01:00:01",
        "1767225600",
    ],
    "user_id": ["", "+5", "-0", "5.0", "50001", "9223372036854775808", "\u0665"],
    "merchant_id": ["", "x", "0", " 007 "],
    "amount": [
        "",
        "nan",
        "-INF",
        "2.675",
        "0.004",
        "0.005",
        "5000.004",
        "5e3",
        ".5",
        "7.",
        "1_0",
        "1.5d",
        "1e40",
    ],
    "category": ["", "food", " Food\xa0", 'a "b", c', "two\nlines", "Educaci\xf3n"],
    "country_code": ["", " mx ", "ZZ"],
    "status": ["", "refunded", " failed"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_payment(index: int) -> dict:
        return {
            "transaction_id": uuid4(index),
            "timestamp": choice(_DAYS) + choice(_OFFSETS),
            "user_id": 17 if rng.random() < 1 / 3 else rng.randint(1, 12),
            "merchant_id": 3 if rng.random() < 1 / 3 else rng.randint(1, 14),
            "amount": choice([0.01, 0.1, 0.125, 500.0, 500.01, 5000.0]),
            "category": choice(["Food", "Travel", "Other"]),
            "country_code": choice(["MX", "CO", "BR"]),
            "status": choice(["failed", "completed"]),
        }

    def random_stored_row(index: int) -> dict:
        row = random_payment(index)
        edge_values = {
            "transaction_id": f"{index}-4A%_'\"\\,\u00f1",
            "timestamp": row["timestamp"] + timedelta(microseconds=1),
            "amount": choice([-0.125, -7.0, 0.0, 123456789012.25]),
            "category": choice(
                ["food", "Food ", "", "\U0001f354", "\uff26", "a,\r\nb"]
            ),
            "country_code": choice(["mx", "all"]),
            "status": choice(["FAILED", "failed ", "pending"]),
        }
        return row | {
            field: value for field, value in edge_values.items() if rng.random() < 0.05
        }

    def inject_nulls(row: dict) -> dict:
        return {
            field: None if rng.random() < 0.03 else value
            for field, value in row.items()
        }

    def random_skewed_id() -> int:
        return 450 if rng.random() < 1 / 3 else rng.randint(380, 480)

    def random_dirty_row() -> dict:
        row = random_payment(random_skewed_id())
        return inject_nulls(
            {
                field: (
                    choice(_DIRTY_VALUES[field])
                    if rng.random() < 0.08
                    else str(row[field])
                )
                for field in FIELDS
            }
        )

    def random_csv_upload() -> bytes | None:
        text = to_csv_text(
            [random_dirty_row() for _ in range(rng.randint(0, 8))],
            rng.sample([*FIELDS, "note"], 9),
        )
        parseable = [
            text,
            text.replace("\r\n", "\n"),
            text.replace("\r\n", "\r\n\r\n"),
            text + "a,b\r\n \r\n",
        ]
        malformed = [
            text + '"never closed\n',
            "\ufeff" + text,
            text.replace(",", ";"),
            "\n" + text,
            " \u3000\n",
            "",
        ]
        return choice(
            [
                *(variant.encode() for variant in 3 * parseable + malformed),
                text.encode("utf-16"),
                None,
            ]
        )

    def random_json_body() -> str | None:
        overrides = [
            {},
            {},
            {"timestamp": 1741487400.5},
            {"timestamp": -1.5},
            {"timestamp": 1e15},
            {"amount": 2.675},
        ]
        overrides += [
            {"amount": [1]},
            {"status": 7},
            {"user_id": 5},
            {"category": True},
            {"more": {"amount": "x"}},
        ]
        records = [
            random_dirty_row() | choice(overrides) for _ in range(rng.randint(0, 6))
        ]
        text = json.dumps(records, indent=choice([None, 1]))
        return choice(
            [
                *[text] * 12,
                text[:-1],
                text + "x",
                json.dumps([*records, None]),
                json.dumps(random_dirty_row()),
                "",
                None,
            ]
        )

    def random_entries() -> list | None:
        invalid_overrides = [
            {"amount": math.nan},
            {"amount": 0.0},
            {"transaction_id": "short"},
            {"user_id": 0},
        ]
        valid_overrides = [{"country_code": "mx"}, {"amount": 0.004}, *[{}] * 30]
        rows = [
            inject_nulls(random_payment(random_skewed_id()))
            | choice(invalid_overrides + valid_overrides)
            for _ in range(rng.randint(0, 3))
        ]
        return choice([*[rows] * 10, [*rows, None], None])

    def random_date_bound() -> str | None:
        timestamp = choice(_DAYS) + choice(_OFFSETS)
        malformed = choice(
            [
                "2025-02-30",
                "2025-1-1",
                "2025-12-01T00:00:00",
                "2025-12-01 24:00:00",
                "2025-12-01\n",
            ]
        )
        return choice(
            [
                None,
                "",
                str(timestamp),
                str(timestamp),
                str(timestamp.date()),
                "0001-01-01",
                "9999-12-31",
                malformed,
            ]
        )

    def random_log_line() -> str | None:
        values = {
            "run_id": choice(["a", "a", "b", "c", "A", "7", 7]),
            "timestamp": choice(["t1", "t2", 5, None]),
            "n_requests": choice([0, 30, -2, "30", 1.5, True]),
            "requests_per_endpoint": choice([0, 40, None]),
        }
        text = json.dumps(
            {name: value for name, value in values.items() if rng.random() < 0.8}
        )
        return choice([*[text] * 8, text[:-3], text + "}", f"[{text}]", " ", None])

    history = [random_stored_row(index) for index in range(400)]
    mirror_overrides = [
        {},
        {},
        {},
        {},
        {"amount": 500.004},
        {"status": "x"},
        {"timestamp": "soon"},
    ]
    messages = [
        {
            "message_id": index,
            "received_at": choice(_RECEIVED_TIMES),
            **inject_nulls(random_stored_row(random_skewed_id())),
        }
        for index in range(300)
    ]
    messages[0]["amount"], messages[1]["amount"] = math.nan, math.inf
    return {
        "txn_history": history,
        "txn_mirror": [
            row
            | {"timestamp": f"{row['timestamp']:%Y-%m-%d %H:%M:%S}"}
            | choice(mirror_overrides)
            for row in [*history[10:], random_payment(999)]
        ],
        "txn_edits": [
            inject_nulls(random_payment(0))
            | {
                "edit_id": index,
                "edited_at": choice(_RECEIVED_TIMES),
                "transaction_id": uuid4(rng.randint(380, 405)),
            }
            | {"edit_type": choice([*["change"] * 6, "delete", "DELETE"])}
            for index in range(60)
        ],
        "txn_feed": [*messages, *rng.choices(messages, k=60)],
        "raw_rows": [
            {
                "row_id": index,
                "batch_id": rng.randint(1, 4),
                "received_at": choice(_RECEIVED_TIMES),
                **random_dirty_row(),
            }
            for index in range(400)
        ],
        "csv_uploads": [
            {
                "upload_id": index,
                "received_at": choice(_RECEIVED_TIMES),
                "content": random_csv_upload(),
            }
            | {"file_name": choice([*["a.csv"] * 8, "A.CSV", "a.csv.txt", None])}
            for index in range(70)
        ],
        "json_batches": [
            {
                "file_id": index,
                "received_at": choice(_RECEIVED_TIMES),
                "body": random_json_body(),
            }
            for index in range(60)
        ],
        "batch_requests": [
            {
                "request_id": index,
                "received_at": choice(_RECEIVED_TIMES),
                "entries": rows,
            }
            for index, rows in enumerate(
                [
                    *(random_entries() for _ in range(60)),
                    [random_payment(700)] * 500,
                    [random_payment(701)] * 501,
                ]
            )
        ],
        "lookup_requests": [
            {
                "lookup_id": index,
                "kind": choice(
                    [
                        "transaction",
                        "stats",
                        "range",
                        "range",
                        "history",
                        "history",
                        "History",
                    ]
                ),
                "transaction_id": choice(
                    [None, uuid4(5), uuid4(5).upper(), uuid4(random_skewed_id())]
                ),
                "user_id": choice([17, 17, 17, 1, 2, 99, None]),
                "page": choice([None, None, 1, 2, 3, 0, 2**31 - 1]),
                "page_size": choice([None, None, 1, 7, 100, 101]),
                "date_from": random_date_bound(),
                "date_to": random_date_bound(),
            }
            for index in range(500)
        ],
        "latency_samples": [
            {
                "run_id": choice(["a", "a", "a", "b", "7", "unlogged"]),
                "endpoint": choice(["summary", "summary", "summary", "merchants"]),
                "cache_state": choice(["warm", "warm", "warm", "cold", "WARM"]),
                "taken_at": choice(_DAYS) + choice(_OFFSETS),
                "status_code": choice([200, 200, 200, 500, None]),
                "elapsed_ms": choice(
                    [0.0, 20.0, 20.0, 500.0, None, round(rng.uniform(0, 25), 2)]
                ),
            }
            for _ in range(300)
        ],
        "run_index": [
            {"line_no": index, "line_text": random_log_line()}
            for index in rng.sample(range(60), 60)
        ],
        "bench_timings": [
            {
                "suite_id": rng.randint(1, 4),
                "task": choice(["read", "write"]),
                "variant_name": choice(["csv", "jsonl", "Parquet"]),
                "n_rows": choice([100_000, 500_000, 1_000_000]),
                "elapsed_s": choice([None, 0.0, 0.0001, 0.0002, 0.3]),
                "size_bytes": choice([None, 0, 10, 25]),
            }
            for _ in range(150)
        ],
    }
