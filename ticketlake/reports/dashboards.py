"""Dashboard aggregates. Silver has one row per ticket and supporter, so these must avoid double-counting tickets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.clock import month_start
from ticketlake.schemas import TICKET_KEY

_ASKING = "departamento_solicitante_nome"
_ANSWERING = "departamento_responsavel_nome"


def aggregate_per_ticket(silver: DataFrame, *columns: str | Column) -> DataFrame:
    """Aggregate to one row per ticket with the given ticket-level columns, ``supporters`` and ``n_rows``."""
    supporters = F.collect_list("id_pessoa_apoio").alias("supporters")
    return silver.groupBy(TICKET_KEY, *columns).agg(
        supporters, F.count("*").alias("n_rows")
    )


def distinct_workers() -> Column:
    """Return the distinct assignee and supporter IDs of an :func:`aggregate_per_ticket` row."""
    return F.array_union(F.array("responsavel_id"), "supporters")


def department_status_rollup(silver: DataFrame) -> DataFrame:
    """Count rows, tickets and distinct supporters by assignee department, month and status, with subtotals.

    Each ticket belongs to exactly one group at the finest grain, so ticket counts are additive. Only
    supporters need a distinct count; they are pre-aggregated to one row per group and supporter before
    the rollup expands the rows.
    """
    dimensions = [_ANSWERING, "ref_month", "situacao_nome"]
    tickets = aggregate_per_ticket(
        silver.withColumn("ref_month", month_start(F.col("data_referencia"))),
        *dimensions,
    )
    by_supporter = (
        tickets.selectExpr(
            *dimensions, "n_rows", "posexplode_outer(supporters) AS (pos, supporter)"
        )
        .groupBy(*dimensions, "supporter")
        .agg(
            F.expr("sum(IF(pos > 0, 0, n_rows)) AS n_rows"),
            F.expr("sum(IF(pos > 0, 0, 1)) AS n_tickets"),
        )
    )
    return (
        by_supporter.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("group_depth"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_tickets").alias("n_tickets"),
            F.count_distinct("supporter").alias("n_supporters"),
        )
        .select("group_depth", *dimensions, "n_rows", "n_tickets", "n_supporters")
    )


def person_workload(silver: DataFrame) -> DataFrame:
    """Count tickets per person, month and role. ``work_share`` splits each ticket evenly among its workers."""
    ref_month = month_start(F.col("data_referencia")).alias("ref_month")
    tickets = aggregate_per_ticket(
        silver, "solicitante_id", "responsavel_id", ref_month
    ).withColumn("share", 1 / F.size(distinct_workers()))
    participants_expr = """concat(
        array(struct(solicitante_id id_pessoa, 'requested' role, 0D share),
              struct(responsavel_id id_pessoa, 'assigned' role, share)),
        transform(supporters, id -> struct(
            id id_pessoa, 'supported' role, IF(id = responsavel_id, 0D, share) share)))"""
    role_counts = [
        F.expr(f"count_if(role = '{role}') AS n_{role}")
        for role in ("requested", "assigned", "supported")
    ]
    return (
        tickets.selectExpr("ref_month", f"inline({participants_expr})")
        .groupBy("id_pessoa", "ref_month")
        .agg(*role_counts, F.sum("share").alias("work_share"))
    )


def department_flow(silver: DataFrame) -> DataFrame:
    """Count tickets by requester and assignee department, and how many had any or cross-department support."""
    tickets = silver.groupBy(TICKET_KEY, _ASKING, _ANSWERING).agg(
        F.expr("count(id_pessoa_apoio) > 0 AS supported"),
        F.expr(f"any(departamento_apoio_nome != {_ANSWERING}) AS outside_help"),
    )
    flows = tickets.groupBy(_ASKING, _ANSWERING).agg(
        F.count("*").alias("n_tickets"),
        F.count_if("supported").alias("n_supported"),
        F.count_if("outside_help").alias("n_outside_help"),
    )
    return flows.withColumn(
        "ticket_share",
        F.col("n_tickets") / F.sum("n_tickets").over(Window.partitionBy(_ASKING)),
    )


def top_subjects(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top subjects by ticket count per requester department and year, with prior-year counts."""
    yearly_counts = (
        silver.filter("assunto_id IS NOT NULL")
        .groupBy(_ASKING, F.year("data_referencia").alias("ref_year"), "assunto_id")
        .agg(
            F.min("assunto_nome").alias("assunto_nome"),
            F.count_distinct(TICKET_KEY).alias("n_tickets"),
        )
    )
    prior_year_window = (
        Window.partitionBy(_ASKING, "assunto_id")
        .orderBy("ref_year")
        .rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy(_ASKING, "ref_year").orderBy(
        F.desc("n_tickets"), "assunto_id"
    )
    return (
        yearly_counts.withColumn(
            "n_previous_year",
            F.coalesce(F.sum("n_tickets").over(prior_year_window), F.lit(0)),
        )
        .withColumn("subject_rank", F.row_number().over(rank_window))
        .filter(F.col("subject_rank") <= limit)
        .select(
            _ASKING,
            "ref_year",
            "subject_rank",
            "assunto_id",
            "assunto_nome",
            "n_tickets",
            "n_previous_year",
        )
    )
