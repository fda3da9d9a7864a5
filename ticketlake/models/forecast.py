"""Ticket volume forecasting for staffing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.columns import Sql
from ticketlake.scratch import materialize_with_metrics

DEFAULT_START = date(2024, 12, 1)


def forecast_daily_volume(
    bronze: DataFrame,
    start: date = DEFAULT_START,
    days: int = 28,
    half_life_weeks: float = 16,
) -> DataFrame:
    """Forecast daily new tickets per department for ``days`` days from ``start``, using only earlier data.

    Demand has weekly seasonality, so each prediction is the exponentially weighted mean of the same weekday
    over all earlier weeks. Days without tickets count as 0. ``actual_tickets`` is included for
    backtesting when the forecast covers past dates.
    """
    daily_counts, metrics = materialize_with_metrics(
        bronze.dropna(subset=["aberto", "departamento_id"])
        .groupBy(
            "departamento_id", F.expr(f"datediff(DATE(aberto), DATE'{start}') AS day")
        )
        .count()
        .filter(f"day < {days}"),
        "coalesce(min(day), 0) AS first_day",
    )
    decay = 0.5 ** (1 / half_life_weeks)
    history_days = max(-metrics["first_day"], 1)

    def build_weekday_mean(weekday: int) -> Sql:
        weeks = (history_days + weekday) // 7
        if weeks == 0:
            # The history is too short to contain this weekday, so fall back to the overall daily mean.
            return f"sum(IF(day < 0, count, 0)) / {history_days}"
        weighted_sum = f"sum(IF(day < 0 AND pmod(day, 7) = {weekday}, count * pow({decay}D, (-day - 1) DIV 7), 0))"
        return f"{weighted_sum} / {sum(decay**week for week in range(weeks))}D"

    departments = daily_counts.groupBy("departamento_id").agg(
        F.expr("min(day) < 0 AS has_history"),
        F.expr(f"array({', '.join(map(build_weekday_mean, range(7)))}) AS by_weekday"),
        F.expr(
            "map_from_entries(collect_list(IF(day >= 0, struct(day, count), NULL))) AS actual"
        ),
    )
    return (
        departments.filter("has_history")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS day")
        .selectExpr(
            "departamento_id",
            f"DATE'{start}' + day AS forecast_date",
            "coalesce(actual[day], 0) AS actual_tickets",
            "by_weekday[day % 7] AS predicted_tickets",
        )
    )
