import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from centavo.llm import queries, scoring
from centavo.llm.log_bilinear import LogBilinear
from tests.builders import collect_column
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    random_text,
    with_edge_case_rows,
    split_words,
)

SMALL_SETTINGS = scoring.Settings(
    input_tokens=40, outcome_tokens=20, endings=5, broadcast_tokens=50, lane_tokens=4000
)


def tokenize_with_end_marker(text: str | None) -> list[str | None]:
    return [*split_words(lower_ascii(text)), None]


def assert_unigrams_match(
    actual: list, rows: list[tuple], training_rows: list[tuple]
) -> None:
    counts = Counter(
        token for _, text in training_rows for token in tokenize_with_end_marker(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize_with_end_marker(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        expected.append(
            (
                str(doc_id),
                len(frequencies),
                np.count_nonzero(frequencies),
                total,
                base_score,
            )
        )
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in actual
    )
    assert actual == [
        (*exact_fields, pytest.approx(base_score, rel=1e-9))
        for *exact_fields, base_score in sorted(expected)
    ]


@pytest.fixture(scope="module")
def network():
    model = LogBilinear(
        inputs=6, context=2, dimension=3, noise=np.array([0.1, 0.2, 0.3, 0.4])
    )
    return model, np.random.default_rng(1).normal(size=model.initial_weights().shape)


def test_outcome_probabilities_sum_to_one(network):
    model, weights = network
    log_probs = model.log_probabilities(
        weights.astype(np.float32), np.tile([[5, 2]], (400, 1)), np.arange(400) % 4
    )
    assert np.exp(log_probs).reshape(-1, 4).sum(axis=1) == pytest.approx(
        np.ones(100), abs=1e-5
    )


def test_contrastive_gradient_matches_finite_differences(network):
    (model, weights), rng = network, np.random.default_rng(2)
    contexts = rng.integers(0, 6, (2, 5, 2))
    outcomes = rng.integers(0, 4, (2, 5))
    noise = np.array([[0, 1, 1], [3, 2, 0]])

    def compute_loss(flat_weights: np.ndarray) -> float:
        embeddings, matrices, targets = (
            part.reshape(-1, 3) for part in np.split(flat_weights[:-4], [18, 36])
        )
        logits = (
            embeddings[contexts].reshape(2, 5, 6) @ matrices @ targets.T
            + flat_weights[-4:]
            - math.log(3)
        )
        target_logits = np.take_along_axis(logits, outcomes[..., None], 2)
        noise_logits = np.take_along_axis(logits, noise[:, None], 2)
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert model.contrastive_gradient(
        weights, contexts, outcomes, noise
    ) == pytest.approx(numerical_gradient, abs=1e-5)


def test_edge_case_scores_are_independent_of_partitioning_and_join_strategy(
    spark, split_hot_keys
):
    rng = random.Random(11)
    rows = with_edge_case_rows([random_text(rng, 50) for _ in range(300)])
    training_rows = rows[100:]
    docs_df = make_documents_df(
        spark, rows, score=["theirs"] * len(rows), row=[0] * len(rows)
    )
    joined_rows = scoring.score(
        docs_df, scoring.fit(make_documents_df(spark, training_rows), SMALL_SETTINGS)
    ).collect()
    assert_unigrams_match(joined_rows, rows, training_rows)

    model = scoring.fit(
        make_documents_df(spark, reversed(training_rows), partitions=5),
        replace(SMALL_SETTINGS, broadcast_tokens=10**5),
    )
    broadcast_scores = sorted(collect_column(scoring.score(docs_df, model), "score"))
    assert sorted(row.score for row in joined_rows) == pytest.approx(
        broadcast_scores, rel=1e-6
    )
    assert -math.inf < broadcast_scores[0] and broadcast_scores[-1] < 0


def test_model_learns_word_order(spark):
    rng = random.Random(12)
    cycle = [f"w{i}" for i in range(15)] * 9
    texts = [
        " ".join(cycle[rng.randint(0, 14) : rng.randint(60, 135)]) for _ in range(600)
    ]
    model = scoring.fit(make_documents_df(spark, enumerate(texts)))
    eval_df = make_documents_df(
        spark, [(0, " ".join(cycle)), (1, " ".join(reversed(cycle)))]
    )
    forward_row, reversed_row = sorted(scoring.score(eval_df, model).collect())
    assert (
        reversed_row.score
        < reversed_row.base_score
        == pytest.approx(forward_row.base_score)
    )
    assert forward_row.score > forward_row.base_score / 5


def test_scores_are_zero_for_empty_training_set(spark):
    scored_df = scoring.score(
        make_documents_df(spark, [(1, "two words")]),
        scoring.fit(make_documents_df(spark, [])),
    )
    assert scored_df.collect() == [(1, 3, 0, 0, 0, 0)]


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    scored_rows = queries.likelihood_scores(spark, data_dir).collect()
    assert_unigrams_match(
        scored_rows,
        rows,
        [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 7 != 2],
    )
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.9
    )
