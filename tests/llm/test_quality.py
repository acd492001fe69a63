import random
import re
from collections import Counter

from centavo.llm import quality, queries
from tests.builders import collect_column
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    random_text,
    with_edge_case_rows,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "base_failed",
]


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(len(words[position]) for position in repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "bé ", "bé ", "A ", "#\n", "\n", "\t"]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    )
    metrics_df = quality.assess_quality(
        make_documents_df(spark, rows, n_words=["theirs"] * len(rows))
    )
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(metrics_df.select("doc_id", *COUNT_COLUMNS).collect(), expected)


def test_detects_full_length_of_maximal_repeats(spark):
    rows = [
        (1, "x a b c d e f y a b c d e f z a b c d e"),
        (2, "w " * 30),
        (3, "a b c d e f"),
    ]
    metrics_df = quality.assess_quality(
        make_documents_df(spark, rows, partitions=1)
    ).select("doc_id", "n_repeats", "longest_repeat")
    assert_same_rows(metrics_df.collect(), [(1, 3, 6), (2, 2, 29), (3, 0, 0)])


def test_each_repetition_threshold_rejects_independently(spark):
    rng = random.Random(4)
    long_passage = random_text(rng, 201)
    phrase = random_text(rng, 8)
    long_words = " ".join(letter * 40 for letter in "abcde")
    rows = [
        (0, f"{phrase} {random_text(rng, 150)} {phrase}"),
        (1, f"{long_passage} {random_text(rng, 3000)} {long_passage}"),
        (2, f"{long_words} {random_text(rng, 60)} {long_words}"),
    ]
    docs_df = make_documents_df(spark, rows, kept=[False] * 3)
    assert not any(collect_column(quality.assess_quality(docs_df), "base_failed"))
    assert_same_rows(quality.drop_repetitive(docs_df).collect(), [(*rows[0], False)])


def test_query_computes_metrics_in_one_pass_without_shuffle(spark, data_dir):
    metrics_df = queries.repetition_rules(spark, data_dir)
    docs = queries.read_documents(spark, data_dir).collect()
    expected = [(row.doc_id, *reference_quality_counts(row.text)) for row in docs]
    assert_same_rows(metrics_df.select("doc_id", *COUNT_COLUMNS).collect(), expected)
    plan = get_executed_plan(metrics_df.filter("kept"))
    assert (plan.count("EvalPython"), plan.count("Exchange")) == (1, 0)
