import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from centavo.jobs.reviews import review_alert_settings
from centavo.operators import anomalies, graph
from centavo.operators.anomalies import Alert
from tests.builders import (
    NOW,
    make_failed_payment,
    make_df,
    make_payment,
    collect_tuples,
)
from tests.compare import assert_same_rows


@pytest.fixture
def troubled_users(spark):
    """Return 8, 6 and 2 failed payments in the last month for users 1, 2 and 3, plus 9 older ones for user 3."""
    recent_failures = [
        make_failed_payment(user_id=user_id, timestamp=NOW - timedelta(days=3 * i))
        for user_id, count in ((1, 8), (2, 6), (3, 2))
        for i in range(count)
    ]
    return make_df(
        spark, recent_failures + [make_failed_payment(user_id=3) for _ in range(9)]
    )


@pytest.mark.parametrize(
    ("threshold", "flagged"), [(5, [(1, 8), (2, 6)]), (6, [(1, 8)]), (10, [])]
)
def test_alert_counts_only_recent_failures(troubled_users, threshold, flagged):
    result = anomalies.failed_user_anomalies(troubled_users, NOW, Alert(threshold))
    assert collect_tuples(result, "user_id", "failed_count") == flagged


@pytest.mark.parametrize(
    "settings", [{"threshold": -1}, {"window_days": 0}, {"window_days": 366}]
)
def test_alert_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Alert(**settings)


def test_review_alert_settings_writes_flagged_users(spark, troubled_users, tmp_path):
    totals = review_alert_settings(
        troubled_users, NOW, tmp_path, thresholds=[7], windows=[7, 365]
    )
    assert collect_tuples(totals) == [(7, 7, 0), (7, 365, 2)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/flagged_users").collect(),
        [(1, 8, 365, 7), (3, 11, 365, 7)],
    )


def test_attempt_velocity_matches_brute_force_count(spark):
    rng = random.Random(2)
    window_duration = timedelta(minutes=10)
    offsets = [
        timedelta(minutes=rng.randrange(-300, 300, 2), microseconds=rng.randint(0, 1))
        for _ in range(600)
    ]
    rows = [
        make_payment(
            user_id=rng.choice([1, 1, 2, 3]), timestamp=datetime(1970, 1, 1) + offset
        )
        for offset in offsets
    ]
    expected = []
    for user_id in (1, 2, 3):
        timestamps = sorted(
            row["timestamp"] for row in rows if row["user_id"] == user_id
        )
        counts = [
            sum(window_end - window_duration <= ts <= window_end for ts in timestamps)
            for window_end in timestamps
        ]
        expected.append(
            (
                user_id,
                max(counts),
                timestamps[counts.index(max(counts))],
                sum(count > 5 for count in counts),
            )
        )
    assert_same_rows(
        anomalies.attempt_velocity(make_df(spark, rows)).collect(), expected
    )


def test_failure_spike_must_exceed_three_times_baseline_rate(spark):
    def make_merchant_payments(merchant_id, completed_count):
        spike_day_rows = [
            make_failed_payment(merchant_id=merchant_id, user_id=i % 2, timestamp=NOW)
            for i in range(6)
        ]
        return [
            *spike_day_rows,
            make_failed_payment(merchant_id=merchant_id),
            *[make_payment(merchant_id=merchant_id)] * completed_count,
        ]

    no_baseline_rows = [make_failed_payment(merchant_id=3, timestamp=NOW)] * 9
    spikes = anomalies.merchant_failure_spikes(
        make_df(
            spark,
            make_merchant_payments(1, 2)
            + make_merchant_payments(2, 3)
            + no_baseline_rows,
        )
    )
    assert collect_tuples(spikes) == [(2, NOW.date(), 6, 6, 2, 1.0, 0.25)]


def test_merchant_concentration_requires_more_than_half_of_failures(spark):
    merchants_by_user = {1: [1, 1, 1, 2, 2, 3], 2: [1, 1, 1, 1, 2, 3]}
    rows = [
        make_failed_payment(user_id=user, merchant_id=merchant)
        for user, merchants in merchants_by_user.items()
        for merchant in merchants
    ]
    assert collect_tuples(anomalies.merchant_concentration(make_df(spark, rows))) == [
        (2, 6, 1, 4, 4 / 6)
    ]


def test_failure_rate_shift_must_exceed_twice_baseline_rate(spark):
    def make_user_payments(user_id, baseline_failures):
        baseline_rows = [make_failed_payment(user_id=user_id)] * baseline_failures + [
            make_payment(user_id=user_id)
        ] * (6 - baseline_failures)
        return (
            baseline_rows
            + [make_failed_payment(user_id=user_id, timestamp=NOW - timedelta(days=30))]
            * 3
        )

    shifts = anomalies.failure_rate_shifts(
        make_df(
            spark,
            make_user_payments(1, 3)
            + make_user_payments(2, 2)
            + make_user_payments(3, 0),
        ),
        NOW,
    )
    assert sorted(collect_tuples(shifts, "user_id", "earlier_rate")) == [
        (2, 2 / 6),
        (3, 0),
    ]


def test_alert_episodes_split_only_on_unflagged_days(spark):
    rows = [
        make_failed_payment(timestamp=datetime(2025, 1, day)) for day in (1, 3, 3, 6, 9)
    ]
    episodes = anomalies.alert_episodes(
        make_df(spark, rows), Alert(threshold=0, window_days=2)
    )
    spans = [(1, 4, 2), (6, 7, 1), (9, 9, 1)]
    expected = [
        (7, date(2025, 1, start_day), date(2025, 1, end_day), peak)
        for start_day, end_day, peak in spans
    ]
    assert_same_rows(episodes.collect(), expected)


@pytest.mark.usefixtures("either_way")
def test_failure_rings_match_connected_components_on_chain_star_and_random_graphs(
    spark,
):
    rng = random.Random(4)
    chain_users = rng.sample(range(-150, 150), 300)
    edges = {
        (user, position + offset)
        for position, user in enumerate(chain_users)
        for offset in (0, 1)
    }
    edges |= {(user, 1000) for user in range(1000, 1300)}
    edges |= {
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(110)
    }

    component_by_vertex = {}
    for user, merchant in edges:
        endpoints = [("user", user), ("merchant", merchant)]
        component = set(endpoints).union(
            *(component_by_vertex.get(endpoint, ()) for endpoint in endpoints)
        )
        component_by_vertex |= dict.fromkeys(component, component)
    expected = []
    for vertex, component in component_by_vertex.items():
        users = [
            vertex_id for vertex_type, vertex_id in component if vertex_type == "user"
        ]
        expected.append((*vertex, min(users), len(users), len(component) - len(users)))

    rows = [
        make_failed_payment(user_id=user, merchant_id=merchant)
        for user, merchant in [*edges, *edges, (0, 1000)]
    ]
    assert_same_rows(
        graph.failure_rings(make_df(spark, rows), min_failures=2).collect(), expected
    )


@pytest.mark.parametrize("steps", [1, 4, 7])
def test_propagate_risk_matches_personalized_pagerank(spark, steps):
    rng = random.Random(steps)
    pairs = [
        (rng.choice([1, 1, 2, 2, 3, 4, 5, 6]), rng.randint(1, 9)) for _ in range(30)
    ] + [(50, 50)]
    edges = [
        edge
        for u, m in pairs
        for edge in ((("user", u), ("merchant", m)), (("merchant", m), ("user", u)))
    ]
    degree = Counter(source for source, _ in edges)
    flagged_users = [
        vertex for vertex, count in degree.items() if vertex[0] == "user" and count > 5
    ]
    initial_scores = scores = {
        vertex: (vertex in flagged_users) / len(flagged_users) for vertex in degree
    }
    for _ in range(steps):
        contributions = Counter()
        for source, target in edges:
            contributions[target] += scores[source] / degree[source]
        scores = {
            vertex: 0.15 * initial_scores[vertex] + 0.85 * contributions[vertex]
            for vertex in degree
        }

    payments = make_df(
        spark,
        [
            make_failed_payment(user_id=user, merchant_id=merchant, timestamp=NOW)
            for user, merchant in pairs
        ],
    )
    result = graph.propagate_risk(payments, NOW, steps=steps)
    assert_same_rows(
        result.collect(), [(*vertex, score) for vertex, score in scores.items()]
    )
