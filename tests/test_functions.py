import itertools
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from centavo.functions import money, times
from centavo.functions.sql import (
    literal,
    aliased_columns,
    concat_matching_names,
    is_in,
    rate_exceeds,
)
from tests.builders import collect_column, make_df


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def create_amounts_df(spark, values):
    return make_df(spark, [{"amount": value} for value in values], "amount double")


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash'",
        "${spark.app.name}",
        "a\nb\x00",
        -3,
        0.1,
        date.min,
        datetime(2025, 3, 9, 2, 30),
    ]
    assert evaluate(spark, *map(literal, values)) == values


def test_literal_converts_aware_datetime_to_utc(spark):
    noon_in_lima = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=-5)))
    assert evaluate(spark, literal(noon_in_lima)) == [datetime(2025, 1, 1, 17)]


def test_literal_rejects_unsupported_types():
    with pytest.raises(TypeError):
        literal([1])


def test_sql_helpers_handle_null_and_empty_inputs(spark):
    names_expr = concat_matching_names({"a": "true", "b": "boolean(NULL)", "c": "true"})
    assert evaluate(
        spark, names_expr, concat_matching_names({"a": "false"}), is_in("1", [])
    ) == ["a,c", None, False]


@pytest.mark.parametrize(("extra", "exceeds"), [(0, False), (1, True)])
def test_rate_exceeds_avoids_overflow_and_precision_loss(spark, extra, exceeds):
    baseline_count = 10**17
    denominator = str(9 * 10**17)
    assert evaluate(
        spark,
        rate_exceeds(
            str(2 * baseline_count + extra),
            denominator,
            2,
            str(baseline_count),
            denominator,
        ),
    ) == [exceeds]


def test_total_matches_decimal_sum_of_rounded_amounts(spark):
    rng = random.Random(1)
    values = [
        round(rng.uniform(-5000, 5000), rng.choice([2, 3])) for _ in range(3000)
    ] + [2.675, 1.005, -0.005]
    expected = sum(
        Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) for value in values
    )
    assert collect_column(
        create_amounts_df(spark, values).repartition(5), money.total()
    ) == [float(expected)]


@pytest.mark.parametrize(
    ("values", "total"), [([], None), ([None, 1.5], 1.5), ([1e300, 1e300, 0.01], 2e300)]
)
def test_total_handles_empty_null_and_extreme_inputs(spark, values, total):
    assert collect_column(create_amounts_df(spark, values), money.total()) == [total]


@pytest.mark.parametrize(
    "values",
    [
        *itertools.permutations([1e17, 10000000000000.01, -1e17]),
        [9.9e12] * 10_000,
        [round(1.6e13 + i * 1234567.89, 2) for i in range(150)],
        [9999.995, -12345.675, 1e22, 0.01, -1e22],
    ],
)
def test_total_is_exact_for_large_amounts(spark, values):
    expected = sum(
        Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) for value in values
    )
    assert collect_column(create_amounts_df(spark, values), money.total()) == [
        float(expected)
    ]


def test_merged_subtotals_preserve_cent_precision(spark):
    rows = [
        {"part": 1, "amount": 1e17},
        {"part": 1, "amount": 0.01},
        {"part": 2, "amount": -1e17},
    ]
    subtotals = (
        make_df(spark, rows, "part int, amount double")
        .groupBy("part")
        .agg(*aliased_columns(amounts=money.sum_amounts()))
    )
    assert collect_column(
        subtotals, money.subtotal_to_amount(money.merge_subtotals("amounts"))
    ) == [0.01]


@pytest.mark.parametrize(
    ("total", "count", "average"),
    [
        (0.01, 200, 0.0001),
        (-0.01, 200, -0.0001),
        (1000.0, 20_000_001, 0.0),
        (1e30, 2, 5e29),
        (0.0, 0, None),
    ],
)
def test_average_rounds_once_half_away_from_zero(spark, total, count, average):
    assert collect_column(
        create_amounts_df(spark, [total]),
        money.average(money.sum_amounts(), str(count)),
    ) == [average]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    timestamp_expr = literal(datetime(2025, 3, 9, 2, 30, 15, 500_000))
    results = evaluate(
        spark,
        times.truncate_to_hour(timestamp_expr),
        times.format_timestamp(timestamp_expr),
        times.truncate_to_second(timestamp_expr),
        times.from_epoch_seconds("1741487415"),
        f"unix_millis({times.as_utc_timestamp(timestamp_expr)})",
    )
    truncated = datetime(2025, 3, 9, 2, 30, 15)
    assert results == [
        datetime(2025, 3, 9, 2),
        "2025-03-09 02:30:15",
        truncated,
        truncated,
        1741487415500,
    ]
