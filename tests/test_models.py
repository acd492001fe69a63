import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from centavo.models.behaviour import SIGNALS, score_recent_payments
from centavo.models.failure import FailureModel
from centavo.models.segments import segment_users
from centavo.models.volume import expected_daily_volume
from centavo.plans import risk
from centavo.schema import CATEGORIES
from centavo.sources.synthetic import generate_payments
from centavo.sources.tables import read_history, table_path
from tests.builders import (
    NOW,
    collect_column,
    make_failed_payment,
    make_df,
    make_payment,
    collect_tuples,
)
from tests.compare import assert_same_rows


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def best_multistart_inertia(points: np.ndarray, num_clusters: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(40):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_failure_model_is_calibrated_and_beats_category_baseline_on_holdout(
    spark, data_root, size
):
    history = pd.read_parquet(table_path(data_root / size, "txn_history"))
    train = history[history.timestamp < "2025-11-01"].assign(
        failed=lambda df: df.status == "failed"
    )
    holdout = history.merge(
        risk.failure_probability_model(spark, data_root / size).toPandas()
    )

    assert len(train) + len(holdout) == len(history)
    assert holdout.failed.equals(holdout.status == "failed")
    assert holdout.failure_probability.mean() == pytest.approx(
        train.failed.mean(), abs=0.01
    )
    baseline_scores = holdout.category.map(
        train.groupby("category").failed.mean()
    ).fillna(train.failed.mean())
    assert area_under_roc(holdout.failed, holdout.failure_probability) > area_under_roc(
        holdout.failed, baseline_scores
    )


def test_loaded_model_matches_trained_model_and_ignores_status(
    spark, data_dir, tmp_path
):
    model = FailureModel.train(read_history(spark, data_dir), tmp_path)
    unseen_rows = [
        make_payment(user_id=-1, merchant_id=-1, category="New", amount=amount)
        for amount in (-5.0, 0.0, 1e300)
    ]
    scores = collect_column(
        model.score(make_df(spark, unseen_rows)), "failure_probability"
    )
    assert all(0 < score < 1 for score in scores)
    failed_payments = make_df(
        spark, [row | {"status": "failed"} for row in unseen_rows]
    )
    assert (
        collect_column(
            FailureModel.load(spark, tmp_path).score(failed_payments),
            "failure_probability",
        )
        == scores
    )


def test_failure_model_does_not_overfit_noise(spark, tmp_path):
    model = FailureModel.train(generate_payments(spark, 100_000, NOW), tmp_path)
    scored = model.score(generate_payments(spark, 5000, NOW, seed=1))
    mean, stddev = scored.selectExpr(
        "avg(failure_probability)", "stddev(failure_probability)"
    ).first()
    assert mean == pytest.approx(0.10, abs=0.005)
    assert stddev < 0.01


def test_failure_model_handles_single_class_training_data(spark, tmp_path):
    payments = make_df(spark, [make_failed_payment() for _ in range(50)])
    assert (
        min(
            collect_column(
                FailureModel.train(payments, tmp_path).score(payments),
                "failure_probability",
            )
        )
        > 0.95
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, data_root, size
):
    history = pd.read_parquet(table_path(data_root / size, "txn_history"))
    history = history[history.category.isin(CATEGORIES)]
    profiles = pd.crosstab(history.user_id, history.category, normalize="index")
    result = (
        risk.user_segments(spark, data_root / size)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert result.tx_count.to_dict() == history.user_id.value_counts().to_dict()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.segment]
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (result.distance**2).sum() <= 1.2 * best_multistart_inertia(
        profiles.to_numpy(), 5
    )


@pytest.mark.parametrize(("seed", "tastes", "loyalty"), [(2, 10, 1.0), (4, 7, 0.9)])
def test_inertia_stays_low_with_more_imbalanced_clusters_than_segments(
    spark, seed, tastes, loyalty
):
    rng = np.random.default_rng(seed)
    preferred_categories = rng.choice(tastes, 1200, p=rng.dirichlet([0.7] * tastes))
    rows = [
        {
            "user_id": user_id,
            "category": CATEGORIES[
                category_index if rng.random() < loyalty else rng.integers(10)
            ],
        }
        for user_id, category_index in enumerate(preferred_categories)
        for _ in range(20)
    ]
    payments = pd.DataFrame(rows)
    profiles = pd.crosstab(
        payments.user_id, payments.category, normalize="index"
    ).to_numpy()
    (inertia,) = collect_column(
        segment_users(make_df(spark, rows)), "sum(distance * distance)"
    )
    assert inertia <= 1.05 * best_multistart_inertia(profiles, 5)


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_one_segment_per_distinct_profile_up_to_k(spark, profiles):
    majority_rows = [make_payment(user_id=user_id) for user_id in range(100, 400)]
    similar_profile_rows = [
        make_payment(user_id=user_id, category=category)
        for user_id in range(1, profiles)
        for category in ["Food"] * 200 + ["Travel"] * user_id**3
    ]
    segments = segment_users(
        make_df(
            spark,
            majority_rows
            + similar_profile_rows
            + [make_payment(user_id=0, category="food")],
        )
    )
    segment_count, user_count, max_distance = segments.selectExpr(
        "count(DISTINCT segment)", "count(*)", "max(distance)"
    ).first()
    assert (segment_count, user_count, max_distance) == (profiles, 299 + profiles, 0)


def test_expected_volume_matches_least_squares_fit_on_training_days(spark):
    volumes = np.random.default_rng(1).poisson(np.linspace(9, 0, 50)) + (
        [1] + [0] * 48 + [1]
    )
    rows = [
        make_payment(timestamp=NOW + timedelta(days=day))
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    design_matrix = np.column_stack([np.eye(7)[np.arange(50) % 7], np.arange(50)])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:22], volumes[:22])[0]

    result = expected_daily_volume(make_df(spark, rows)).orderBy("day")
    assert collect_column(result, "actual_rows") == list(volumes[22:])
    assert collect_column(result, "expected_rows") == pytest.approx(
        fitted[22:].clip(0), abs=1e-6
    )
    assert expected_daily_volume(make_df(spark, rows), held_out_days=37).isEmpty()


@pytest.mark.usefixtures("either_way")
def test_injected_anomalies_rank_first_with_expected_signal(spark):
    rng = random.Random(6)

    def make_typical_payment(user_id: int, days_ago: int) -> dict:
        return make_payment(
            user_id=user_id,
            merchant_id=user_id,
            timestamp=NOW - timedelta(days=days_ago, hours=-5 * user_id),
            amount=round(rng.uniform(0.9, 1.1) * 20 * user_id, 2),
            country_code=["MX", "CO"][user_id % 2],
        )

    anomaly_by_signal = {
        "amount": make_typical_payment(1, 5) | {"amount": 3000.0},
        "hour": make_typical_payment(2, 5) | {"timestamp": datetime(2025, 12, 20, 5)},
        "country": make_typical_payment(3, 5) | {"country_code": "MX"},
        "merchant": make_typical_payment(4, 5) | {"merchant_id": 1},
    }
    typical_rows = [
        make_typical_payment(user_id, days_ago)
        for user_id in (1, 2, 3, 4)
        for days_ago in range(21, 91)
    ]
    new_user_row = make_typical_payment(2, 3) | {"user_id": 9}
    scores = score_recent_payments(
        make_df(spark, [*typical_rows, new_user_row, *anomaly_by_signal.values()]), NOW
    ).orderBy("rank")

    assert collect_column(scores, "rank") == list(range(1, 46))
    expected = [
        (anomaly_by_signal[signal]["transaction_id"], signal) for signal in SIGNALS
    ]
    assert_same_rows(
        collect_tuples(scores.limit(4), "transaction_id", "main_signal"), expected
    )
