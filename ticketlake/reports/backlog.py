"""Backlog reports: daily open ticket counts, ticket aging and peak load per assignee."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.clock import timestamp_literal, period_index
from ticketlake.helpdesk import DEFAULT_AS_OF, finish_time, is_open
from ticketlake.operators.ordered import SlicedWindow, sum_before
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize_with_metrics


def daily_backlog(bronze: DataFrame) -> DataFrame:
    """Count opened, finished and still-open tickets per department for every day in the data's date range.

    Finish times earlier than the opening time are clamped to it, so the backlog is never negative.
    """
    intervals = bronze.filter("aberto IS NOT NULL").withColumn("finish", finish_time())
    events = _build_open_close_events(
        intervals.withColumn("finish", F.expr("IF(finish < aberto, aberto, finish)"))
    )
    group_keys = ["departamento_id", "backlog_date"]
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_opened", "n_finished")
    ]
    daily_counts, date_range = materialize_with_metrics(
        events.withColumn("backlog_date", F.col("at").cast("date"))
        .groupBy(*group_keys)
        .agg(*totals),
        "coalesce(unix_date(min(backlog_date)), 0) AS first",
        "coalesce(unix_date(max(backlog_date)), 0) AS last",
    )
    dates = f"sequence(date_from_unix_date({date_range['first']}), date_from_unix_date({date_range['last']}))"
    date_spine = (
        daily_counts.select("departamento_id")
        .distinct()
        .selectExpr("*", f"explode({dates}) AS backlog_date")
    )
    cumulative_window = Window.partitionBy("departamento_id").orderBy("backlog_date")
    return (
        daily_counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*totals)
        .withColumn(
            "n_open",
            F.sum(F.col("n_opened") - F.col("n_finished")).over(cumulative_window),
        )
    )


def backlog_aging(bronze: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Count each unit's open tickets by age bucket (in calendar days) and identify the oldest."""
    age = F.datediff(
        timestamp_literal(as_of).cast("date"), F.col("aberto").cast("date")
    )
    age_buckets = {
        "n_week": age <= 7,
        "n_month": age.between(8, 30),
        "n_quarter": age.between(31, 90),
        "n_older": age > 90,
        "n_undated": age.isNull(),
    }
    oldest_ticket = F.min(F.when(age.isNotNull(), F.struct("aberto", TICKET_KEY)))[
        TICKET_KEY
    ]
    return (
        bronze.filter(is_open())
        .groupBy("unidade_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in age_buckets.items()
            ],
            oldest_ticket.alias("oldest_ticket"),
        )
    )


def assignee_peak_load(bronze: DataFrame) -> DataFrame:
    """Return each assignee's peak number of concurrently open tickets and when it was first reached.

    Events at the same timestamp are netted, so a ticket that ends as another begins does not overlap it.
    """
    intervals = bronze.withColumn("finish", finish_time()).filter(
        "responsavel_id IS NOT NULL AND aberto IS NOT NULL AND (finish IS NULL OR finish > aberto)"
    )
    events = _build_open_close_events(intervals)
    net_changes = events.groupBy("responsavel_id", "at").agg(
        F.expr("sum(n_opened) AS n_opened"),
        F.expr("sum(n_opened - n_finished) AS change"),
    )
    assignee_window = SlicedWindow(
        events.select("responsavel_id", "at"),
        ["responsavel_id"],
        period_index(F.col("at")),
    )
    return (
        assignee_window.scan(net_changes, ["at"], before=sum_before(F.col("change")))
        .groupBy("responsavel_id")
        .agg(
            F.expr("sum(n_opened) AS n_tickets"),
            F.expr("max(before + change) AS peak_open"),
            F.expr("min(struct(-(before + change), at)).at AS peak_at"),
        )
    )


def _build_open_close_events(intervals: DataFrame) -> DataFrame:
    """Unpivot each ticket into an open event and, if ``finish`` is set, a close event, timestamped in ``at``."""
    return intervals.selectExpr(
        "*", "stack(2, aberto, 1, 0, finish, 0, 1) AS (at, n_opened, n_finished)"
    ).filter("at IS NOT NULL")
