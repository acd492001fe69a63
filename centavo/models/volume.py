"""Daily payment volume forecast per country, based on a linear trend and day-of-week seasonality."""

from pyspark.sql import DataFrame

from centavo.functions.sql import aliased_columns
from centavo.functions.times import day_of

# Two weeks give every weekday two observations, so each contributes to the slope.
MIN_TRAINING_DAYS = 14


def expected_daily_volume(payments: DataFrame, held_out_days: int = 28) -> DataFrame:
    """Return actual and expected counts per country for the data's last ``held_out_days``, trained on all prior days.

    The model is a least-squares fit with one intercept per weekday and a shared slope. It has a closed-form solution:
    the slope comes from deviations from each weekday's means. All countries are therefore fitted at once with window
    functions over daily counts, where each country has one row per day regardless of its volume.
    """
    country_volumes = (
        payments.groupBy("country_code", *aliased_columns(day=day_of("timestamp")))
        .count()
        .groupBy("country_code")
        .agg(
            *aliased_columns(
                volumes="map_from_entries(collect_list(struct(day, count)))",
                since="min(day)",
                until="max(day)",
            )
        )
        # These unpartitioned windows only process one row per country.
        .selectExpr(
            "country_code",
            "volumes",
            "min(since) OVER () AS first_day",
            "max(until) OVER () AS last_day",
        )
        .filter(
            f"datediff(last_day, first_day) + 1 >= {held_out_days + MIN_TRAINING_DAYS:d}"
        )
    )
    zero_filled_counts = (
        "transform(sequence(first_day, last_day), day -> coalesce(volumes[day], 0))"
    )
    daily_df = country_volumes.selectExpr(
        "*", f"posexplode({zero_filled_counts}) AS (day_no, actual_rows)"
    ).selectExpr(
        "*",
        "first_day + day_no AS day",
        f"first_day + day_no <= last_day - {held_out_days:d} AS trains",
    )

    def weekday_mean_expr(expr: str) -> str:
        return f"avg(if(trains, {expr}, NULL)) OVER (PARTITION BY country_code, weekday(day))"

    def training_sum_expr(expr: str) -> str:
        return f"sum(if(trains, {expr}, 0)) OVER (PARTITION BY country_code)"

    slope = f"{training_sum_expr('offset * (actual_rows - level)')} / {training_sum_expr('offset * offset')}"
    return (
        daily_df.repartition("country_code")
        .selectExpr(
            "*",
            f"{weekday_mean_expr('actual_rows')} AS level",
            f"day_no - {weekday_mean_expr('day_no')} AS offset",
        )
        .selectExpr(
            "*", f"round(greatest(level + offset * {slope}, 0), 6) AS expected_rows"
        )
        .filter("NOT trains")
        .select("country_code", "day", "actual_rows", "expected_rows")
    )
