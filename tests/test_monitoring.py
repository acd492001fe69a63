from datetime import timedelta

from centavo.operators import monitoring
from tests.builders import NOW, collect_column, make_df, make_payment, collect_tuples


def test_growth_is_stalled_only_below_half_of_prior_week_average(spark):
    volumes = [4, 4, 4, 0, 8, 4, 4, 2, 1]
    rows = [
        make_payment(timestamp=NOW + timedelta(days=day))
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    growth = monitoring.volume_growth(make_df(spark, rows)).orderBy("day")
    assert collect_column(growth, "rows_added") == volumes
    assert collect_tuples(growth, "expected_rows", "stalled") == [(None, False)] * 7 + [
        (4, False),
        (26 / 7, True),
    ]


def test_rejection_baseline_uses_previous_seven_calendar_days(spark):
    rejected_count_by_day = {0: 1, 7: 2, 8: 5, 16: 9}
    rows = [
        {
            "received_at": NOW + timedelta(days=day),
            "outcome": "rejected" if i < rejected_count else "valid",
        }
        for day, rejected_count in rejected_count_by_day.items()
        for i in range(10)
    ]
    alerts = monitoring.rejection_rate_alerts(
        make_df(spark, rows, "received_at timestamp_ntz, outcome string")
    )
    actual = collect_tuples(alerts.orderBy("day"), "baseline_rate", "alert")
    assert actual == [(None, False), (0.1, False), (0.2, True), (None, False)]


def test_lateness_buckets_include_upper_bound(spark):
    delays = [-1, 0, 60, 61, 3600, 3601, 86400, 86401]
    rows = [
        {
            "message_id": delay,
            "received_at": NOW,
            "timestamp": NOW - timedelta(seconds=delay),
        }
        for delay in delays
    ]
    null_timestamp_rows = [{"message_id": 5, "received_at": NOW}] * 3
    profile = monitoring.feed_lateness(
        make_df(spark, rows + null_timestamp_rows, "txn_feed")
    )
    assert {
        lateness: tuple(counts) for _, lateness, *counts in collect_tuples(profile)
    } == {
        "early": (1, 0),
        "minute": (2, 0),
        "hour": (2, 0),
        "day": (2, 0),
        "older": (1, 0),
        "unknown": (1, 2),
    }
