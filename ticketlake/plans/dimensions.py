"""Unit, department and subject dimensions, derived from the denormalized columns of bronze tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("unidade", "departamento", "assunto")


def build_ticket_dimensions(bronze: DataFrame) -> DataFrame:
    """Return one row per ``dimension`` and ``member_id``, with its ticket count and current name.

    Each ticket stores the member's name as of its last delivery, so the current name is the non-empty
    name on the most recently updated ticket. ``n_names`` greater than 1 indicates a renamed member.
    """
    stack_args = ", ".join(
        f"'{name}', STRING({name}_id), nullif({name}_nome, '')" for name in DIMENSIONS
    )
    return (
        bronze.selectExpr(
            "ultimaalteracao",
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member_id, name)",
        )
        .filter("member_id IS NOT NULL")
        .groupBy("dimension", "member_id", "name")
        .agg(F.expr("count(*) AS n"), F.expr("max(ultimaalteracao) AS last_used"))
        .groupBy("dimension", "member_id")
        .agg(
            F.expr(
                "max(IF(name IS NOT NULL, struct(last_used, name), NULL)).name AS member_name"
            ),
            F.expr("count(name) AS n_names"),
            F.expr("sum(n) AS n_tickets"),
        )
    )
