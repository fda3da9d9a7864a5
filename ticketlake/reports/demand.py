"""Demand reports: repeat tickets, volume spikes, active requesters and tag co-occurrence."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.clock import DAY, elapsed, interval_literal, period_index
from ticketlake.operators.joins import lookup_join
from ticketlake.operators.ordered import SlicedWindow, last_before
from ticketlake.operators.pairs import aggregate_co_occurrences
from ticketlake.plans.lists import distinct_tags
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def repeat_tickets(bronze: DataFrame, max_gap: timedelta = 7 * DAY) -> DataFrame:
    """Find tickets opened within ``max_gap`` after another with the same requester and subject was resolved.

    Implemented as an as-of join over a combined timeline of open and resolve events. Each open event
    looks up the last two resolutions, since the latest may belong to the same ticket. The timeline
    therefore needs only two tickets per timestamp, and avoids a quadratic self-join for high-volume
    requesters.
    """
    partition_keys = ["solicitante_id", "assunto_id"]
    tickets = bronze.select(TICKET_KEY, *partition_keys, "aberto", "resolvido").dropna(
        subset=partition_keys
    )
    events = tickets.selectExpr(
        *partition_keys,
        TICKET_KEY,
        "stack(2, resolvido, false, aberto, true) AS (at, is_opening)",
    )
    events = events.filter("at IS NOT NULL")
    tie_break_window = Window.partitionBy(*partition_keys, "at", "is_opening").orderBy(
        F.desc(TICKET_KEY)
    )
    timeline = events.withColumn("place", F.row_number().over(tie_break_window)).filter(
        "place <= 2"
    )

    event_window = SlicedWindow(events, partition_keys, period_index(F.col("at")))
    sort_keys = ["at", "is_opening", TICKET_KEY]
    is_resolution = ~F.col("is_opening")
    timeline = event_window.scan(
        timeline,
        sort_keys,
        last=last_before(F.when(is_resolution, F.struct("at", TICKET_KEY))),
    )
    timeline = event_window.scan(
        timeline,
        sort_keys,
        second_last=last_before(F.when(is_resolution, F.col("last"))),
    )
    open_events = timeline.filter("is_opening AND place = 1").filter(
        F.col("at") - F.col("last.at") <= interval_literal(max_gap)
    )
    prior_resolutions = materialize(
        open_events.selectExpr(*partition_keys, "at AS aberto", "last", "second_last")
    )

    opened_at = F.col("aberto")
    resolved_at = F.col("previous.at")
    return (
        lookup_join(
            tickets,
            prior_resolutions,
            [*partition_keys, "aberto"],
            [TICKET_KEY],
            "inner",
        )
        .withColumn(
            "previous",
            F.expr(f"IF(last.{TICKET_KEY} = {TICKET_KEY}, second_last, last)"),
        )
        .filter(opened_at - resolved_at <= interval_literal(max_gap))
        .select(
            TICKET_KEY,
            F.col(f"previous.{TICKET_KEY}").alias("previous_ticket"),
            elapsed(resolved_at, opened_at).alias("gap_seconds"),
        )
    )


def subject_spikes(
    bronze: DataFrame, baseline_days: int = 28, factor: int = 4, min_tickets: int = 3
) -> DataFrame:
    """Find days when a subject's ticket count reached ``factor`` times its daily mean over the prior ``baseline_days``.

    Days without a full baseline period are excluded.
    """
    tickets = bronze.dropna(subset=["assunto_id", "aberto"]).withColumn(
        "spike_date", F.col("aberto").cast("date")
    )
    baseline_window = (
        Window.partitionBy("assunto_id")
        .orderBy(F.unix_date("spike_date"))
        .rangeBetween(-baseline_days, -1)
    )
    first_eligible_date = tickets.agg(
        F.date_add(F.min("spike_date"), baseline_days)
    ).scalar()
    n_tickets = F.col("n_tickets")
    return (
        tickets.groupBy("assunto_id", "spike_date")
        .agg(
            F.count("*").alias("n_tickets"),
            F.count_distinct("unidade_id").alias("n_units"),
        )
        .withColumn(
            "n_prior", F.coalesce(F.sum(n_tickets).over(baseline_window), F.lit(0))
        )
        .filter(
            (n_tickets >= min_tickets)
            & (n_tickets * baseline_days >= F.col("n_prior") * factor)
        )
        .filter(F.col("spike_date") >= first_eligible_date)
        .select("assunto_id", "spike_date", "n_tickets", "n_prior", "n_units")
    )


def daily_requester_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the ticket count and a HyperLogLog sketch of ``requesters`` per department and opening date.

    Sketches can be merged over any date range with ``hll_union_agg`` without rescanning the tickets.
    """
    return (
        bronze.dropna(subset=["aberto", "solicitante_id"])
        .groupBy("departamento_id", F.col("aberto").cast("date").alias("opened_date"))
        .agg(
            F.count("*").alias("n_tickets"),
            F.hll_sketch_agg("solicitante_id", _SKETCH_PRECISION).alias("requesters"),
        )
    )


def active_requesters(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate rolling (last ``days`` days) and cumulative distinct requesters from the daily sketches."""
    date_window = Window.partitionBy("departamento_id").orderBy(
        F.unix_date("opened_date")
    )
    windows = {
        f"requesters_{days}d": date_window.rangeBetween(1 - days, 0),
        "requesters_to_date": date_window,
    }
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg("requesters").over(window))
        for name, window in windows.items()
    }
    return sketches.withColumns(estimates).drop("requesters")


def tag_pairs(bronze: DataFrame) -> DataFrame:
    """Count co-occurring tag pairs. ``lift`` is the observed count over the count expected under independence."""
    ticket_tags = bronze.selectExpr(f"sort_array({distinct_tags()}.tag_id) AS tags")
    tag_sets = materialize(
        ticket_tags.groupBy("tags").agg(F.count("*").alias("n_tickets"))
    ).filter("size(tags) > 0")
    tag_counts = (
        tag_sets.select(F.explode("tags").alias("tag"), "n_tickets")
        .groupBy("tag")
        .sum("n_tickets")
    )
    pairs = aggregate_co_occurrences(tag_sets, "tags", n_tickets=F.sum)
    with_counts = lookup_join(
        pairs, tag_counts.toDF("first", "n_first"), ["first"], ["second"]
    )
    with_counts = lookup_join(
        with_counts,
        tag_counts.toDF("second", "n_second"),
        ["second"],
        ["first"],
        key_source=pairs,
    )
    n_tagged_tickets = tag_sets.agg(F.sum("n_tickets").cast("double")).scalar()
    lift = (
        F.col("n_tickets")
        * n_tagged_tickets
        / (F.col("n_first").cast("double") * F.col("n_second"))
    )
    return with_counts.select(
        F.col("first").alias("tag_a"),
        F.col("second").alias("tag_b"),
        "n_tickets",
        lift.alias("lift"),
    )
