"""Entry points that run each report against the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketlake.plans.folder import silver_rows
from ticketlake.plans.history import TicketHistory
from ticketlake.reports import (
    backlog,
    dashboards,
    demand,
    lifecycle,
    network,
    service_levels,
    titles,
)
from ticketlake.sources.tables import load_table, load_tables
from ticketlake.warehouse import Warehouse

SNAPSHOT_DATES = tuple(date(2025, month, 1) for month in range(1, 8))


def department_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver by assignee department, month and status, with subtotals."""
    return dashboards.department_status_rollup(silver_rows(spark, data_dir))


def person_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's monthly ticket counts by role and their share of the workload."""
    return dashboards.person_workload(silver_rows(spark, data_dir))


def department_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by requester and assignee department."""
    return dashboards.department_flow(silver_rows(spark, data_dir))


def top_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five subjects by ticket count per requester department and year."""
    return dashboards.top_subjects(silver_rows(spark, data_dir))


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared tickets per pair of workers."""
    return network.collaboration_pairs(silver_rows(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of workers linked by five or more shared tickets."""
    return network.collaboration_groups(silver_rows(spark, data_dir))


def working_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the collaboration graph."""
    return network.working_communities(silver_rows(spark, data_dir))


def supporter_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score people by PageRank over assignee-to-supporter edges."""
    return network.supporter_pagerank(silver_rows(spark, data_dir))


def status_snapshots(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Count tickets by status as of each snapshot date (month starts by default)."""
    return lifecycle.status_snapshots(
        *load_tables(spark, data_dir, "bronze_tickets", "ticket_updates"), dates
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions and the time spent in the previous status."""
    return lifecycle.status_transitions(
        TicketHistory(*load_tables(spark, data_dir, "bronze_tickets", "ticket_updates"))
    )


def ticket_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that were reopened or reassigned."""
    return lifecycle.ticket_rework(
        TicketHistory(*load_tables(spark, data_dir, "bronze_tickets", "ticket_updates"))
    )


def deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count met and missed deadlines per department and opening month."""
    return service_levels.deadline_compliance(
        load_table(spark, data_dir, "bronze_tickets")
    )


def first_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of first response time per subject."""
    return service_levels.first_response_percentiles(
        load_table(spark, data_dir, "bronze_tickets")
    )


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of resolution time, per unit and overall."""
    return service_levels.resolution_quantiles(
        load_table(spark, data_dir, "bronze_tickets")
    )


def business_hours_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's resolution time in business hours."""
    return service_levels.business_hours_resolution(
        load_table(spark, data_dir, "bronze_tickets")
    )


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's survival curve: the share of tickets still unresolved, by age."""
    return service_levels.resolution_survival(
        load_table(spark, data_dir, "bronze_tickets")
    )


def satisfaction_by_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize satisfaction ratings of closed tickets per assignee."""
    return service_levels.satisfaction_by_assignee(
        load_table(spark, data_dir, "bronze_tickets")
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, finished and still-open tickets per department and day."""
    return backlog.daily_backlog(load_table(spark, data_dir, "bronze_tickets"))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each unit's open tickets by age bucket."""
    return backlog.backlog_aging(load_table(spark, data_dir, "bronze_tickets"))


def assignee_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignee's peak number of concurrently open tickets."""
    return backlog.assignee_peak_load(load_table(spark, data_dir, "bronze_tickets"))


def repeat_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets where a requester raises the same subject within a week of its resolution."""
    return demand.repeat_tickets(load_table(spark, data_dir, "bronze_tickets"))


def subject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a subject's ticket count spiked above its trailing four-week baseline."""
    return demand.subject_spikes(load_table(spark, data_dir, "bronze_tickets"))


def approx_active_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling and cumulative distinct requesters per department from stored daily sketches."""
    sketches = demand.daily_requester_sketches(
        load_table(spark, data_dir, "bronze_tickets")
    )
    return demand.active_requesters(
        Warehouse.scratch(spark).store("daily_requesters", sketches)
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring tag pairs."""
    return demand.tag_pairs(load_table(spark, data_dir, "bronze_tickets"))


def duplicate_ticket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate tickets that report the same incident."""
    return titles.find_duplicate_clusters(load_table(spark, data_dir, "bronze_tickets"))


def similar_resolved_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three resolved tickets with a similar title for each open ticket."""
    return titles.find_similar_resolved_tickets(
        load_table(spark, data_dir, "bronze_tickets")
    )
