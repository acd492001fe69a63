import hashlib
import random
import re
from collections import Counter
from itertools import compress

import pytest
from pyspark.sql.functions import udf

from centavo.llm import passages, queries
from tests.builders import write_parquet
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
    split_words,
)


def reference_passage_results(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                keep_mask[start : start + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append(
            (
                *row,
                len(text),
                keep_mask.count(0),
                len(spans),
                spans,
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def reference_shared_lengths(rows: list[tuple], window: int) -> list[int]:
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    shared_starts = (
        [start for start, ngram in enumerate(ngrams) if doc_frequency[ngram] > 1]
        for ngrams in ngrams_by_doc
    )
    return [
        len({start + offset for start in starts for offset in range(window)})
        for starts in shared_starts
    ]


def make_repetitive_corpus() -> list[tuple]:
    rng = random.Random(2)
    passage = random_text(rng, 90)
    original = random_text(rng, 500)
    repeated_text = random_text(rng, 80)
    texts = [
        random_text(rng, 100),
        f"{repeated_text} {random_text(rng, 5)} {repeated_text}",
        f"{random_text(rng, 6000)} {original}",
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 70))} {passage} {random_text(rng, 30)}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, edits) for edits in range(8)]
    texts += [
        random_text(rng, 9) + "xyz" * repeats + random_text(rng, 9)
        for repeats in (100, 134, 135, 400)
    ]
    texts += [(random_text(rng, 2) * 400)[: rng.randint(395, 450)] for _ in range(40)]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("window", [400, 37])
def test_span_removal_matches_brute_force(spark, window):
    rows = make_repetitive_corpus()
    cleaned_df = passages.remove_duplicate_spans(make_documents_df(spark, rows), window)
    assert_same_rows(cleaned_df.collect(), reference_passage_results(rows, window))


def test_reprocessing_skewed_anchors_preserves_results(spark, split_hot_keys):
    rows = make_repetitive_corpus()
    docs_df = make_documents_df(
        spark, rows, n_bytes=["theirs"] * len(rows), key_high=[1] * len(rows)
    )
    cleaned_df = passages.remove_duplicate_spans(docs_df, 400, shard_bytes=1500)
    assert_same_rows(
        cleaned_df.filter("key_high = 1").drop("key_high").collect(),
        reference_passage_results(rows, 400),
    )


def test_duplicate_span_must_reach_min_bytes_within_one_document(spark):
    rows = [
        (1, "<abcdefgh>"),
        (2, "[abcdefgh]"),
        (3, "(abcdefg)"),
        (4, "12345678"),
        (5, "--1234"),
        (6, "5678++"),
    ]
    stripped_df = passages.strip_duplicate_spans(
        make_documents_df(spark, rows, partitions=1), min_bytes=8
    )
    assert_same_rows(stripped_df.collect(), [(1, "<>"), (2, "[]"), *rows[2:]])


def test_stripping_leaves_no_partial_utf8_characters(spark):
    rows = [(1, "1 same text é1"), (2, "2 same text è2"), (3, None), (4, " same text ")]
    stripped_df = passages.strip_duplicate_spans(
        make_documents_df(spark, rows), min_bytes=8
    )
    assert_same_rows(stripped_df.collect(), [(1, "11"), (2, "22"), (3, None), (4, "")])


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    expected = reference_passage_results(rows, 400)
    digests = [
        (doc_id, *counts, hashlib.sha256(cleaned_bytes).hexdigest())
        for doc_id, _, *counts, _, cleaned_bytes in expected
    ]
    digests = [
        (*row, n_shared_words)
        for row, n_shared_words in zip(digests, reference_shared_lengths(rows, 51))
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), digests)


@pytest.mark.parametrize("window", [51, 1])
def test_shared_word_counts_match_brute_force(spark, split_hot_keys, window):
    rng = random.Random(3)
    long_text = random_text(rng, 40_000)
    rows = [
        *make_repetitive_corpus(),
        (1000, long_text),
        (1001, apply_random_edits(rng, long_text, 300)),
    ]
    cleaned_df = passages.remove_duplicate_spans(
        make_documents_df(spark, rows), 400, min_words=window
    )
    expected = zip(
        reference_passage_results(rows, 400), reference_shared_lengths(rows, window)
    )
    assert_same_rows(
        cleaned_df.collect(),
        [(*row, n_shared_words) for row, n_shared_words in expected],
    )


def test_query_reports_shared_passages_below_removal_threshold(spark, tmp_path):
    over_limit, at_limit, self_repeated, duplicate = (
        " ".join(f"{letter}{i}" for i in range(51)) for letter in "abcd"
    )
    at_limit = at_limit.removesuffix(" b50")
    wrapped = over_limit.replace(" ", "\r\n")
    texts = [
        f"p {over_limit} q",
        f"r s {wrapped}",
        f"t {at_limit} u",
        f"v {at_limit} w",
        f"{self_repeated} {self_repeated}",
        duplicate,
        duplicate,
        None,
    ]
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_parquet(tmp_path / "documents.parquet", records, "doc_id long, text string")
    result = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in result] == [0] * len(texts)
    assert [row.n_shared_words for row in result] == [51, 51, 0, 0, 0, 51, 51, 0]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, "", " \n", "too short"],
        ["a b " * 90, "b a " * 4, "c " * 70, "d e " * 40, "d e " * 40],
    ],
    ids=["no rows", "no windows", "periodic"],
)
def test_shared_words_count_only_cross_row_matches(spark, either_way, texts):
    rows = [(None, text) for text in texts]
    cleaned_df = passages.remove_duplicate_spans(
        make_documents_df(spark, rows), min_words=7
    ).select("text", "n_shared_words")
    assert_same_rows(
        cleaned_df.collect(), list(zip(texts, reference_shared_lengths(rows, 7)))
    )


def test_counting_shared_words_reads_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def track_read(text):
        read_count.add(1)
        return text

    rows = make_repetitive_corpus()
    docs_df = make_documents_df(spark, rows).withColumn(
        "text", udf(track_read).asNondeterministic()("text")
    )
    assert passages._count_shared_words(docs_df, 51).count() > 0
    assert read_count.value == len(rows)
