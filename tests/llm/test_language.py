import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from centavo.llm import language, queries
from tests.builders import collect_column, collect_tuples
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, random_text, with_edge_case_rows

SYLLABLES = {
    "aa": "ka lo mi nu ré sa ti vo",
    "bb": "sch ung ei ta ber lich mi au",
    "cc": "ция ка ло ми ну ре",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng, labels = random.Random(6), [*SYLLABLES] * 250
    texts = [random_text(rng, 30, SYLLABLES[label]) for label in labels]
    return make_documents_df(
        spark,
        enumerate([*texts, None, "", "unlabelled"]),
        lang=[*labels, "dd", "dd", None],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return language.fit(labelled)


def reference_ngram_probability(ngram: tuple, counts: Counter) -> float:
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = reference_ngram_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n_singletons, n_doubletons = (
        list(counts.values()).count(frequency) for frequency in (1, 2)
    )
    discount = min(
        max(n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1), 0.9
    )
    smoothed_count = (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    )
    return smoothed_count / sum(context_counts) if context_counts else lower_order_prob


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    code_points = list(map(ord, random_text(random.Random(7), 40)))
    counts = Counter(zip(code_points, code_points[1:], code_points[2:]))
    model = language.KneserNey(
        np.array(list(counts), np.uint32), np.array(list(counts.values()))
    )
    query_ngrams = [
        *counts,
        *(tuple(map(ord, ngram)) for ngram in ("ka!", "!ka", "!!k", "!!!")),
    ]
    expected = [
        -math.log2(reference_ngram_probability(ngram, counts)) for ngram in query_ngrams
    ]
    assert model.bits(np.array(query_ngrams, np.uint32)) == pytest.approx(expected)

    all_continuations = np.column_stack(
        [np.tile(code_points[:2], (0x110000, 1)), np.arange(0x110000)]
    ).astype(np.uint32)
    assert np.sum(2 ** -model.bits(all_continuations)) == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    rng = random.Random(8)
    texts = [
        random_text(rng, 20, syllables)
        for syllables in (*SYLLABLES.values(), "the ing qu ow ly ght")
    ]
    texts.append(f"{texts[0]} {random_text(rng, 5000, SYLLABLES['bb'])}".upper())
    docs = make_documents_df(spark, enumerate(texts), rejected=[True] * 5)
    predictions = sorted(language.identify_language(docs, identifier).collect())
    assert [None if row.rejected else row.lang_pred for row in predictions] == [
        "aa",
        "bb",
        "cc",
        None,
        "bb",
    ]
    assert all(row.score > 0.9 for row in predictions if not row.rejected)
    identified_df = language.drop_unidentified(docs, identifier)
    assert_same_rows(
        identified_df.collect(),
        [(doc_id, texts[doc_id], True) for doc_id in (0, 1, 2, 4)],
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = with_edge_case_rows(["kalo"])
    predictions = language.identify_language(
        make_documents_df(spark, rows), identifier
    ).collect()
    assert_same_rows([row[:2] for row in predictions], rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert row[2:] == ("und", 0, None, True)


def test_model_size_respects_max_grams(spark, labelled):
    pruned_identifier = language.fit(labelled, language.Settings(max_grams=100))
    assert pruned_identifier.languages == list(SYLLABLES)
    assert all(0 < model.size <= 100 for model in pruned_identifier.models)


def test_pruning_keeps_language_with_equally_rare_ngrams(spark):
    ideographs = "".join(map(chr, range(0x4E00, 0x5600)))
    docs = make_documents_df(
        spark, [(1, ideographs), (2, "kalo mi " * 50)], lang=["zz", "aa"]
    )
    pruned_identifier = language.fit(docs, language.Settings(max_grams=1000))
    assert (
        pruned_identifier.languages == ["aa", "zz"]
        and 500 < pruned_identifier.models[1].size <= 1000
    )
    assert sorted(
        collect_tuples(
            language.identify_language(docs, pruned_identifier), "doc_id", "lang_pred"
        )
    ) == [(1, "zz"), (2, "aa")]


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("aa", "aa")])
def test_accepts_texts_with_letters_when_training_data_is_insufficient(
    spark, lang, expected
):
    docs = make_documents_df(
        spark, [(1, "kalo mi"), (2, "other")], lang=[lang, None]
    ).selectExpr("text", "string(lang)")
    assert (
        collect_tuples(
            language.identify_language(docs, language.fit(docs)),
            "lang_pred",
            "rejected",
        )
        == [(expected, False)] * 2
    )


def test_predictions_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions_df = queries.language_predictions(spark, data_dir).join(
        queries.read_documents(spark, data_dir), "doc_id"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out in collect_tuples(predictions_df, "doc_id", "held_out")
    )
    assert (
        collect_column(predictions_df.filter("held_out"), "avg(int(lang_pred = lang))")[
            0
        ]
        > 0.97
    )
