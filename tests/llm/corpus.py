"""Builders for small test corpora. All texts in this directory are synthetic."""

import random
import re
import struct
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "one",
    "  two\twords\n",
    "no\xa0break inside \x00 \x1c",
    "É é İ ß 漢字 😀 é",
    "12 345, 6.7 #*$%&|<>",
    "line\nline\n\n \n \nline\r\nline",
    "a" * 3000,
    "ab " * 700,
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    partitions: int = 3,
    **extra_columns: list,
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and any ``extra_columns``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(partitions)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids to the texts and append edge-case texts, a duplicate row, a duplicate id and two null-id rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "the same id with another text"),
        (None, texts[-1]),
        (None, "a text without any id"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi nu ré sa ti vo wen zu bri dal",
) -> str:
    """Generate a text of ``n_words`` words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete up to ``n_edits`` words."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_tokenizer_edge_cases(count: int) -> list[str]:
    """Generate strings that mix token delimiters with similar fragments that should not cause a split."""
    fragments = [*"  \n\t..,'!0aAsΣéİ漢😀\x85\xa0\u1680\u2028\u205f\u3000\u0301\x1c"]
    fragments += ["'ll", "the", " the", "<|endoftext|>", "<|"]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(count)]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
