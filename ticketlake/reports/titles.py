"""Ticket similarity reports based on title words, ignoring case, accents and word order."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.clock import HOUR, MICROSECOND, period_index
from ticketlake.functions.text import hashed_word_set
from ticketlake.helpdesk import is_done, is_open
from ticketlake.operators.graph import connected_components
from ticketlake.operators.similarity import (
    find_top_k_similar,
    find_near_duplicate_edges,
)
from ticketlake.schemas import TICKET_KEY


def find_duplicate_clusters(
    bronze: DataFrame,
    max_time_gap: timedelta = 72 * HOUR,
    threshold: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Cluster tickets that report the same incident using connected components.

    Two tickets are linked if they share a unit and subject, have near-duplicate titles and were opened
    within ``max_time_gap`` of each other.
    """
    blocking_keys = ["unidade_id", "assunto_id"]
    tickets = _with_title_word_hashes(bronze.dropna(subset=[*blocking_keys, "aberto"]))
    candidates = tickets.select(
        "id", *blocking_keys, "words", period_index(F.col("aberto")).alias("time")
    )
    edges = find_near_duplicate_edges(
        candidates, blocking_keys, max_time_gap // MICROSECOND, threshold
    )
    return connected_components(edges).toDF(TICKET_KEY, "cluster_id", "cluster_size")


def find_similar_resolved_tickets(
    bronze: DataFrame, limit: int = 3, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return the resolved tickets with the most similar titles for each open ticket."""
    open_df = _with_title_word_hashes(bronze.filter(is_open()))
    resolved_df = _with_title_word_hashes(bronze.filter(is_done()))
    return find_top_k_similar(open_df, resolved_df, limit, threshold).toDF(
        TICKET_KEY, "solved_ticket", "similarity"
    )


def _with_title_word_hashes(tickets: DataFrame) -> DataFrame:
    return tickets.selectExpr(
        "*", f"{TICKET_KEY} AS id", f"{hashed_word_set('titulo')} AS words"
    )
