"""Collaboration graph reports. A ticket's *workers* are its assignee and supporters in silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.graph import (
    connected_components,
    modularity_communities,
    pagerank,
)
from ticketlake.operators.joins import lookup_join
from ticketlake.operators.pairs import aggregate_co_occurrences
from ticketlake.reports.dashboards import aggregate_per_ticket, distinct_workers
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize


def collaboration_pairs(silver: DataFrame) -> DataFrame:
    """Count shared tickets per pair of workers, with the first and last reference dates."""
    tickets = aggregate_per_ticket(
        silver, "responsavel_id", "data_referencia"
    ).withColumn("workers", distinct_workers())
    ticket_metrics = tickets.selectExpr(
        "workers",
        "1L AS shared_tickets",
        "data_referencia first_date",
        "data_referencia last_date",
    )
    pairs = aggregate_co_occurrences(
        ticket_metrics,
        "workers",
        shared_tickets=F.sum,
        first_date=F.min,
        last_date=F.max,
    )
    return pairs.withColumnsRenamed({"first": "id_a", "second": "id_b"})


def collaboration_groups(silver: DataFrame, min_shared: int = 5) -> DataFrame:
    """Find informal teams as connected components of workers linked by at least ``min_shared`` shared tickets."""
    return connected_components(
        _build_collaboration_edges(silver, min_shared).drop("weight")
    ).toDF("id_pessoa", "group_id", "group_size")


def working_communities(silver: DataFrame, min_shared: int = 2) -> DataFrame:
    """Detect communities in the collaboration graph by modularity, for comparison with official departments."""
    return modularity_communities(_build_collaboration_edges(silver, min_shared)).toDF(
        "id_pessoa", "link_weight", "community_id"
    )


def supporter_pagerank(
    silver: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Identify key support staff by running weighted PageRank over assignee-to-supporter edges."""
    edges = (
        silver.filter("id_pessoa_apoio != responsavel_id")
        .groupBy("responsavel_id", "id_pessoa_apoio")
        .count()
    )
    return pagerank(edges.toDF("source", "target", "weight"), iterations, damping).toDF(
        "id_pessoa", "score"
    )


def _build_collaboration_edges(silver: DataFrame, min_shared: int) -> DataFrame:
    """Return worker pairs sharing at least ``min_shared`` tickets, pruning workers with fewer before pairing."""
    ticket_workers = silver.selectExpr(
        TICKET_KEY, "explode(array(responsavel_id, id_pessoa_apoio)) AS worker"
    )
    ticket_workers = materialize(ticket_workers.dropna().distinct())
    eligible_workers = (
        ticket_workers.groupBy("worker").count().filter(F.col("count") >= min_shared)
    )
    by_ticket = lookup_join(
        ticket_workers, eligible_workers, ["worker"], [TICKET_KEY], "left_semi"
    ).groupBy(TICKET_KEY)
    pairs = aggregate_co_occurrences(
        by_ticket.agg(F.expr("collect_list(worker) team"), F.expr("1L weight")),
        "team",
        weight=F.sum,
    )
    return pairs.filter(F.col("weight") >= min_shared).toDF("a", "b", "weight")
