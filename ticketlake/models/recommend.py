"""Supporter recommendations for ticket assignees."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.operators.joins import lookup_join
from ticketlake.scratch import materialize

DEFAULT_TRAIN_UNTIL = date(2024, 7, 1)

_DEPARTMENT_COLUMN = "departamento_responsavel_nome"


def recommend_supporters(
    silver: DataFrame, top_k: int = 5, train_until: date = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Recommend the ``top_k`` supporters for each assignee who requested support before ``train_until``.

    Assignees tend to ask the same few colleagues, so their past supporters rank first, scored by request
    count. Remaining slots are filled with the most popular supporters of the assignee's department (scores
    between 0 and 1), then of the whole help desk (between -1 and 0). Each fallback needs only ``top_k + 1``
    candidates, since only the assignee is ever excluded.
    """
    history = silver.filter(
        (F.col("data_referencia") < train_until)
        & F.expr("id_pessoa_apoio != responsavel_id")
    )
    pair_counts = materialize(
        history.groupBy("responsavel_id", _DEPARTMENT_COLUMN, "id_pessoa_apoio").agg(
            F.expr("count(*) AS n")
        )
    )
    assignees = pair_counts.select("responsavel_id", _DEPARTMENT_COLUMN).distinct()
    popularity_order = [F.desc("n"), "id_pessoa_apoio"]

    top_by_department = (
        pair_counts.groupBy(_DEPARTMENT_COLUMN, "id_pessoa_apoio")
        .agg(F.expr("sum(n) AS n"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(_DEPARTMENT_COLUMN).orderBy(*popularity_order)
            ),
        )
        .filter(F.col("place") <= top_k + 1)
    )
    top_overall = (
        pair_counts.groupBy("id_pessoa_apoio")
        .agg(F.expr("sum(n) AS n"))
        .orderBy(*popularity_order)
        .limit(top_k + 1)
    )
    top_overall_array = top_overall.agg(
        F.expr("collect_list(struct(id_pessoa_apoio, n))")
    ).scalar()

    def score_candidates(candidates: DataFrame, score_expr: str) -> DataFrame:
        return candidates.selectExpr(
            "responsavel_id", "id_pessoa_apoio", f"DOUBLE({score_expr}) AS score"
        )

    department_candidates = lookup_join(
        assignees, top_by_department, [_DEPARTMENT_COLUMN], ["responsavel_id"], "inner"
    )
    global_candidates = assignees.withColumn(
        "favourites", top_overall_array
    ).selectExpr("responsavel_id", "inline_outer(favourites)")
    rank_window = Window.partitionBy("responsavel_id").orderBy(
        F.desc("score"), "id_pessoa_apoio"
    )
    return (
        score_candidates(pair_counts, "n")
        .union(score_candidates(department_candidates, "n / (n + 1)"))
        .union(score_candidates(global_candidates, "-1 / (n + 1)"))
        .filter("id_pessoa_apoio != responsavel_id")
        .groupBy("responsavel_id", "id_pessoa_apoio")
        .agg(F.expr("max(score) AS score"))
        .select(
            "responsavel_id",
            F.row_number().over(rank_window).alias("suggestion_rank"),
            "id_pessoa_apoio",
            "score",
        )
        .filter(F.col("suggestion_rank") <= top_k)
    )
