import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from centavo.llm import jaccard, queries
from centavo.llm.partenum import PartEnum
from centavo.operators.skew import spread_join
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    random_text,
    with_edge_case_rows,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(
    rows: list[tuple], width: int, percent: int
) -> list[list[tuple]]:
    shingle_sets, labels = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if not left.isdisjoint(right) and 100 * len(left & right) >= percent * len(
            left | right
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels) if label == group]
        for group in set(labels)
    ]


def min_id_row(group: list[tuple]) -> tuple:
    return min(group, key=lambda row: (row[0] is None, row[0]))


def brute_force_components(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    groups = brute_force_groups(rows, width, percent)
    return [
        (doc_id, len(shingles(text, width)), min_id_row(group)[0])
        for group in groups
        for doc_id, text in group
    ]


def brute_force_links(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    link_counts = Counter()
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if not left.isdisjoint(right) and 100 * len(left & right) >= percent * len(
            left | right
        ):
            link_counts.update([i, j])
    return [(*row, link_counts[index]) for index, row in enumerate(rows)]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build groups above and below the threshold, a long transitive chain, templated texts and exact duplicates."""
    rng, texts = random.Random(1), []
    for length in (2, 6, 15, 40, 90, 300):
        original = random_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 40))
            for _ in range(25)
        ]
    chain_words = random_text(rng, 400).split()
    template = random_text(rng, 70)
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 5)]
    texts += [f"{template} {random_text(rng, rng.randint(1, 25))}" for _ in range(40)]
    texts += (
        [texts[100].upper()]
        + [texts[100]] * 60
        + [random_text(rng, 50) for _ in range(30)]
    )
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


def near_copies_among_strangers() -> list[str]:
    """Build one large near-duplicate cluster, plus unrelated pairs whose signatures collide with some of its texts."""
    rng = random.Random(3)
    original = random_text(rng, 150)
    unrelated_texts = [random_text(rng, 150) for _ in range(80)]
    return (
        [apply_random_edits(rng, original, 1) for _ in range(300)]
        + unrelated_texts
        + [f"{text} end" for text in unrelated_texts]
    )


def pairs_from_one_template() -> list[str]:
    """Build many near-duplicate pairs that share signatures, with no matches between different pairs."""
    rng = random.Random(4)
    template = random_text(rng, 110)
    templated_texts = [f"{template} {random_text(rng, 40)}" for _ in range(200)]
    return templated_texts + [f"{text} end" for text in templated_texts]


@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([30, 80, 85, 100]),
    st.integers(2, 4),
    st.floats(1, 2),
)
def test_sets_at_threshold_share_guaranteed_signature_count(
    n_common, split_ratio, percent, parts, slack
):
    scheme = PartEnum(percent, parts, slack)
    n_differing = n_common * 100 // percent - n_common
    elements = np.random.default_rng(n_common).integers(
        1, 2**64, n_common + n_differing, dtype=np.uint64
    )
    n_left_only = int(split_ratio * n_differing)
    sets = [elements[: n_left_only + n_common], elements[n_left_only:]]

    def shares_enough_signatures(up_flags: tuple[bool, bool]) -> bool:
        sizes = [np.array([len(members)]) for members in sets]
        left, right = (
            set(scheme.sign(*args).values) for args in zip(sets, sizes, up_flags)
        )
        return len(left & right) >= max(
            1, *map(scheme.shared_at_least, sizes, up_flags)
        )

    assert any(
        map(shares_enough_signatures, [(False, False), (False, True), (True, False)])
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 60)])
def test_components_match_brute_force(spark, width, percent):
    rows = make_near_duplicate_corpus()
    components_df = jaccard.components(
        make_documents_df(spark, rows), width, PartEnum(percent)
    )
    assert_same_rows(
        components_df.drop("text").collect(),
        brute_force_components(rows, width, percent),
    )


def test_small_tiles_and_hot_key_splitting_preserve_components(spark, split_hot_keys):
    rows = make_near_duplicate_corpus()
    conflicting_columns = dict.fromkeys(
        ["n_shingles", "key_high", "size", "node"], ["theirs"] * len(rows)
    )
    components_df = jaccard.components(
        make_documents_df(spark, rows, **conflicting_columns), tile_shingles=700
    )
    assert_same_rows(
        components_df.filter("node = 'theirs'")
        .select("doc_id", "n_shingles", "component_id")
        .collect(),
        brute_force_components(rows, 5, 80),
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(5, 80, 700), (2, 60, 1 << 20)]
)
def test_self_join_counts_each_link_once(spark, width, percent, tile_shingles):
    rows = make_near_duplicate_corpus()
    docs = make_documents_df(
        spark, rows, n_links=["theirs"] * len(rows), copies=[0] * len(rows)
    )
    actual = jaccard.self_join(docs, width, PartEnum(percent), tile_shingles).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_links) for row in actual],
        brute_force_links(rows, width, percent),
    )
    components = [(row.doc_id, row.n_shingles, row.component_id) for row in actual]
    assert_same_rows(components, brute_force_components(rows, width, percent))


@pytest.mark.parametrize(
    ("corpus", "teams_met"),
    [(near_copies_among_strangers, 1.5), (pairs_from_one_template, 3)],
)
def test_signature_join_fan_out_is_bounded_for_large_groups(
    spark, monkeypatch, corpus, teams_met
):
    rows, fan_outs = list(enumerate(corpus())), []

    def join_and_record_fan_out(postings, lookup, keys, **options):
        joined_df = spread_join(postings, lookup, keys, **options)
        if keys == ["signature"]:
            fan_outs.append(joined_df.count() / postings.count())
        return joined_df

    monkeypatch.setattr(jaccard, "spread_join", join_and_record_fan_out)
    components_df = jaccard.components(make_documents_df(spark, rows))
    assert_same_rows(
        components_df.drop("text").collect(), brute_force_components(rows, 5, 80)
    )
    assert max(fan_outs) <= teams_met


def test_self_join_handles_empty_input(spark):
    assert jaccard.self_join(make_documents_df(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{index}" for index in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))]
    components_df = jaccard.components(make_documents_df(spark, rows), 1, PartEnum(85))
    assert_same_rows(
        components_df.select("doc_id", "component_id").collect(),
        [(1, 1), (2, 1), (3, 3)],
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = make_near_duplicate_corpus()
    deduplicated_df = jaccard.drop_near_duplicates(
        make_documents_df(spark, rows, row=[7] * len(rows))
    )
    assert_same_rows(
        deduplicated_df.collect(),
        [(*min_id_row(group), 7) for group in brute_force_groups(rows, 5, 80)],
    )


def test_components_query_matches_brute_force(spark, data_dir):
    rows = list(
        map(
            tuple,
            queries.read_documents(spark, data_dir).select("doc_id", "text").collect(),
        )
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, data_dir).collect(),
        brute_force_components(rows, 4, 85),
    )
