"""Ticket service-level and satisfaction reports. Null grouping keys form their own group."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.clock import (
    DAY,
    HOUR,
    elapsed,
    timestamp_literal,
    month_start,
    working_seconds,
)
from ticketlake.helpdesk import CLOSED_STATUS, DEFAULT_AS_OF, finish_time, valid_rating
from ticketlake.operators.joins import lookup_join
from ticketlake.operators.ordered import SlicedWindow, sum_before
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize

PERCENTILES = (50, 90, 99)

# Each scan task produces one quantile sketch per group, and a single task merges them.
_MAX_SKETCHES_PER_GROUP = 10_000


def deadline_compliance(
    bronze: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count tickets by deadline outcome for each department and opening month.

    ``compliance`` is the fraction of deadlines met among tickets whose outcome is known at ``as_of``.
    """
    deadline = F.col("resolverestipulado")
    finished_at = finish_time()
    outcomes = {
        "n_met": finished_at <= deadline,
        "n_missed": finished_at > deadline,
        "n_overdue": finished_at.isNull() & (deadline < timestamp_literal(as_of)),
        "n_pending": finished_at.isNull() & (deadline >= timestamp_literal(as_of)),
        "n_no_deadline": deadline.isNull(),
    }
    return (
        bronze.groupBy(
            "departamento_id", month_start(F.col("aberto")).alias("opened_month")
        )
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
        )
        .withColumn(
            "compliance", F.expr("try_divide(n_met, n_met + n_missed + n_overdue)")
        )
    )


def first_response_percentiles(
    bronze: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles of first response time in seconds, per subject.

    Spark's exact percentile holds a group's distinct values in one task's memory. To avoid that, count
    the values with a distributed aggregation and derive the percentiles from the cumulative counts.
    """
    opened_at = F.col("aberto")
    answered_at = F.col("primeirainteracao")
    wait_seconds = F.when(answered_at >= opened_at, elapsed(opened_at, answered_at))
    # A struct join key is never null, so tickets with a null subject still match their totals.
    counts = materialize(
        bronze.groupBy(
            F.struct("assunto_id").alias("subject"), wait_seconds.alias("wait")
        ).count()
    )
    n_answered = F.expr("IF(wait IS NULL, 0, count)")
    subject_window = SlicedWindow(counts, ["subject"], F.coalesce("wait", F.lit(-1)))
    ranked = subject_window.scan(counts, ["wait"], faster=sum_before(n_answered))
    totals = counts.groupBy("subject").agg(
        F.sum("count").alias("n_tickets"), F.sum(n_answered).alias("n_answered")
    )
    return (
        lookup_join(ranked, totals, ["subject"], ["wait"], key_source=counts)
        .groupBy("subject.assunto_id", "n_tickets", "n_answered")
        .agg(
            *[
                F.expr(
                    f"max(IF(100 * faster < {p} * n_answered, wait, NULL)) AS p{p}_seconds"
                )
                for p in percentiles
            ]
        )
    )


def resolution_quantiles(
    bronze: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 500
) -> DataFrame:
    """Compute approximate percentiles of resolution time in seconds, per unit and overall.

    The relative rank error is ``1 / accuracy``.
    """
    resolution_seconds = elapsed(F.col("aberto"), F.col("resolvido"))
    quantiles = F.percentile_approx(
        resolution_seconds, [p / 100 for p in percentiles], accuracy
    )
    return (
        bronze.filter("resolvido >= aberto")
        .coalesce(_MAX_SKETCHES_PER_GROUP)
        .rollup("unidade_id")
        .agg(
            (F.grouping_id() == 1).alias("is_total"),
            F.count("*").alias("n_tickets"),
            quantiles.alias("q"),
        )
        .selectExpr(
            "is_total",
            "unidade_id",
            "n_tickets",
            *[f"q[{i}] AS p{p}_seconds" for i, p in enumerate(percentiles)],
        )
    )


def business_hours_resolution(
    bronze: DataFrame,
    workday_start: timedelta = 8 * HOUR,
    workday_end: timedelta = 18 * HOUR,
) -> DataFrame:
    """Return each resolved ticket's resolution time, both in total and within business hours (Monday to Friday)."""
    opened_at = F.col("aberto")
    resolved_at = F.col("resolvido")
    return bronze.filter(resolved_at >= opened_at).select(
        TICKET_KEY,
        elapsed(opened_at, resolved_at).alias("elapsed_seconds"),
        working_seconds(opened_at, resolved_at, workday_start, workday_end).alias(
            "working_seconds"
        ),
    )


def resolution_survival(
    bronze: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each department's Kaplan-Meier survival curve: the fraction of tickets still open by age in days.

    Tickets unfinished at ``as_of`` are right-censored and count as at risk up to their age at that time.
    Excluding them would bias resolution times downward.
    """
    opened_at = F.col("aberto")
    cutoff = timestamp_literal(as_of)
    end_time = F.least(finish_time(), cutoff)
    counts_by_age = (
        bronze.filter((opened_at < cutoff) & (end_time >= opened_at))
        .groupBy(
            "departamento_id",
            elapsed(opened_at, end_time, DAY).cast("int").alias("age_days"),
        )
        .agg(
            F.count("*").alias("n_tickets"),
            F.count_if(end_time < cutoff).alias("n_finished"),
        )
    )
    department_window = Window.partitionBy("departamento_id")
    survival_prob = F.product(1 - F.col("n_finished") / F.col("n_at_risk")).over(
        department_window.orderBy("age_days")
    )
    return (
        counts_by_age.withColumn(
            "n_at_risk",
            F.sum("n_tickets").over(department_window.orderBy(F.desc("age_days"))),
        )
        .filter("n_finished > 0")
        .select(
            "departamento_id",
            "age_days",
            "n_at_risk",
            "n_finished",
            survival_prob.alias("still_open"),
        )
    )


def satisfaction_by_assignee(bronze: DataFrame) -> DataFrame:
    """Aggregate closed-ticket ratings per assignee. Ratings of 4 and 5 count as satisfied."""
    closed_tickets = bronze.filter(F.col("situacao") == CLOSED_STATUS).withColumn(
        "rating", valid_rating()
    )
    return closed_tickets.groupBy("responsavel_id").agg(
        F.expr("count(*) AS n_closed"),
        F.expr("count(rating) AS n_rated"),
        F.expr("count(avaliacaonota) - count(rating) AS n_invalid"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("avg(INT(rating >= 4)) AS satisfied_share"),
    )
