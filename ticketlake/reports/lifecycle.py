"""Ticket lifecycle reports: status and assignee changes over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.clock import elapsed
from ticketlake.helpdesk import is_done, is_open
from ticketlake.operators.ordered import last_before
from ticketlake.plans.history import TicketHistory, union_bronze_and_deliveries
from ticketlake.plans.upserts import drop_null_keys
from ticketlake.schemas import TICKET_KEY


def status_snapshots(
    bronze: DataFrame, deliveries: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count tickets by status as of the start of each date in ``dates``.

    A ticket's point-in-time state is a ``max`` aggregate over its versions, so no ordering is needed.
    """
    versions = union_bronze_and_deliveries(
        bronze,
        drop_null_keys(deliveries),
        ["ultimaalteracao", "situacao", "responsavel_id"],
    )
    version_struct = "struct(ultimaalteracao, arrival_id, situacao, responsavel_id)"
    snapshot_entries = ", ".join(
        f"DATE'{day}', max(IF(ultimaalteracao <= TIMESTAMP_NTZ'{day}', {version_struct}, NULL))"
        for day in sorted(set(dates))
    )
    return (
        versions.groupBy(TICKET_KEY)
        .agg(F.expr(f"map({snapshot_entries}) AS standings"))
        .selectExpr("explode_outer(standings) AS (snapshot_date, standing)")
        .filter("standing IS NOT NULL")
        .groupBy("snapshot_date", "standing.situacao")
        .agg(
            F.expr("count(*) AS n_tickets"),
            F.expr("count_if(standing.responsavel_id IS NULL) AS n_unassigned"),
            F.expr("count(DISTINCT standing.responsavel_id) AS n_assignees"),
        )
    )


def status_transitions(history: TicketHistory) -> DataFrame:
    """Count transitions between each pair of statuses, with the mean and max time in the previous status."""
    status_changes = history.scan(
        history.changes("situacao"),
        left=last_before(F.struct("situacao", "ultimaalteracao")),
    )
    time_in_status = elapsed(F.col("left.ultimaalteracao"), F.col("ultimaalteracao"))
    return (
        status_changes.filter(F.isnotnull("left"))
        .groupBy(
            F.col("left.situacao").alias("from_situacao"),
            F.col("situacao").alias("to_situacao"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct(TICKET_KEY).alias("n_tickets"),
            F.avg(time_in_status).alias("mean_seconds"),
            F.max(time_in_status).alias("max_seconds"),
        )
    )


def ticket_rework(history: TicketHistory) -> DataFrame:
    """Find tickets that were reopened or reassigned.

    ``came_back`` flags tickets that returned to a previous assignee. If every handoff goes to a new
    assignee, ``n_assignees`` is ``n_handoffs + 1``, so a lower count implies a repeat.
    """
    versions = history.scan(
        history.versions,
        before=last_before(F.struct("situacao")),
        holder=last_before(F.col("responsavel_id")),
    )
    return (
        versions.groupBy(TICKET_KEY)
        .agg(
            F.count_if(is_done("before.situacao") & is_open()).alias("n_reopenings"),
            F.count_if(F.col("holder") != F.col("responsavel_id")).alias("n_handoffs"),
            F.count_distinct("responsavel_id").alias("n_assignees"),
        )
        .filter("n_reopenings > 0 OR n_handoffs > 0")
        .withColumn("came_back", F.expr("n_handoffs > 0 AND n_handoffs >= n_assignees"))
    )
