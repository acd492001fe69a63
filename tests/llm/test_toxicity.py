"""Tests for the toxicity classifier. The insults are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pytest

from centavo.llm import queries, toxicity
from centavo.sources.tables import table_path
from tests.builders import collect_column, collect_tuples
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, random_text, with_edge_case_rows


def texts(count: int, seed: int) -> list[str]:
    """Generate random texts, making every fifth one toxic."""
    rng = random.Random(seed)

    def generate_insults() -> str:
        return " ".join(
            rng.choice(["grumb", "Snarf", "blech"]) + random_text(rng, 1) + "!"
            for _ in range(3)
        )

    return [
        f"{random_text(rng, 60)} {'' if i % 5 else generate_insults()}"
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def training(spark):
    return make_documents_df(spark, with_edge_case_rows(texts(1000, seed=9)))


@pytest.fixture(scope="module")
def classifier(training):
    return toxicity.fit(
        training, training.filter("doc_id % 20 = 0 AND doc_id < 1000"), prior=0.2
    )


def test_classifier_generalises_with_a_quarter_of_positives_labelled(spark, classifier):
    scored_df = toxicity.score(
        make_documents_df(spark, enumerate(texts(300, seed=10))), classifier
    )
    assert sorted(collect_column(scored_df.filter("predicted = 1"), "doc_id")) == list(
        range(0, 300, 5)
    )


def test_edge_case_rows_have_low_scores(spark, classifier):
    rows = with_edge_case_rows(["kalo"])
    scored_df = toxicity.score(
        make_documents_df(spark, rows, score=["theirs"] * len(rows)), classifier
    )
    assert_same_rows(
        collect_tuples(
            scored_df.filter("score BETWEEN 0 AND 0.3 AND predicted = 0"),
            "doc_id",
            "text",
        ),
        rows,
    )


def test_classifier_is_independent_of_partitioning(training, classifier):
    retrained = toxicity.fit(
        training.repartition(5),
        training.filter("doc_id % 20 = 0 AND doc_id < 1000"),
        prior=0.2,
    )
    assert (
        np.array_equal(retrained.weights, classifier.weights)
        and retrained.bias == classifier.bias
    )


def test_classifier_predicts_non_toxic_without_positive_labels(training):
    classifier = toxicity.fit(training, training.selectExpr("-1 AS doc_id"), prior=0.2)
    assert set(
        collect_tuples(toxicity.score(training, classifier), "score", "predicted")
    ) == {(0, 0)}


def test_negative_class_risk_stays_non_negative():
    # Each text has a unique feature, so an unconstrained model could memorise the training set.
    indices, prior = np.arange(200), 0.3
    is_toxic = indices < 40
    rates = toxicity.FeatureRates(indices, indices, np.ones(200))
    weights, bias = toxicity.minimise_risk(
        rates, np.zeros(200), is_toxic, prior, toxicity.Settings()
    )
    negative_class_loss = np.logaddexp(0, weights + bias)
    assert (
        negative_class_loss[~is_toxic].mean()
        - prior * negative_class_loss[is_toxic].mean()
        > -0.01
    )


def test_query_detects_held_out_toxic_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(table_path(data_dir, "labels")), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    positive_rates = [
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9
