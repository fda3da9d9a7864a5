"""Helpdesk domain definitions: status codes, system accounts and business rules shared across jobs."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket service status codes and their labels in silver.
STATUS_LABELS = {
    1: "NOVO CHAMADO",
    2: "CONCLUÍDO",
    3: "RESOLVIDO",
    4: "EM ANDAMENTO",
    5: "AGUARDANDO SOLICITANTE",
    6: "AGUARDANDO RESPONSÁVEL",
}
UNKNOWN_STATUS_LABEL = "SITUAÇÃO DESCONHECIDA"
OPEN_STATUSES = (1, 4, 5, 6)
DONE_STATUSES = (2, 3)
CLOSED_STATUS = 2

# Person ids of system accounts, which are excluded from silver.
SYSTEM_ACCOUNTS = (1, 41)

SOURCE_TAG = "HELPDESK"

# Default as-of timestamp for evaluating open tickets in reports.
DEFAULT_AS_OF = datetime(2025, 1, 1)


def is_open(status_column: str = "situacao") -> Column:
    """Return whether the ticket is still open, or null if the status is null."""
    return F.col(status_column).isin(*OPEN_STATUSES)


def is_done(status_column: str = "situacao") -> Column:
    """Return whether the ticket is resolved or closed, or null if the status is null."""
    return F.col(status_column).isin(*DONE_STATUSES)


def finish_time() -> Column:
    """Return the ticket's resolution timestamp, falling back to its close timestamp."""
    return F.coalesce("resolvido", "concluido")


def valid_rating() -> Column:
    """Parse the rating as an integer from 1 to 5, or null if invalid. Bronze stores it as ``4`` or ``4.0``."""
    return F.regexp_extract("avaliacaonota", r"^([1-5])(\.0)?\z", 1).try_cast("int")
