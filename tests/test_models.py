"""Test the models on held-out tickets and degenerate training data."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import connect_duckdb, create_df, rows
from ticketlake import schemas
from ticketlake.models import forecast, predictors, queries, recommend, topics
from ticketlake.sources.tables import load_table
from ticketlake.statements import load_statement

EARLY_TIMESTAMP = datetime(2024, 1, 1)


def held_out_auc(scored: pd.DataFrame, label_col: str) -> float:
    assert scored.risk.between(0, 1).all()
    held_out = scored[~scored.is_train & scored[label_col].notna()]
    is_positive = held_out[label_col].astype(bool)
    return (held_out.risk.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_predicts_subjects_and_saved_model_scores_new_titles(spark, data_dir, tmp_path):
    model_path = str(tmp_path / "model")
    scored = predictors.predict_subject(
        load_table(spark, data_dir, "bronze_tickets"), model_path
    ).toPandas()
    held_out = scored[~scored.is_train & scored.assunto_id.notna()]
    assert (held_out.assunto_id == held_out.predicted_assunto_id).mean() > 0.4

    titles = ["Dúvida sobre pedágio", "DUVIDA SOBRE PEDAGIO", "", None]
    new_tickets_df = create_df(
        spark, "id_chamado long, titulo string", enumerate(titles)
    )
    predicted = [
        subject
        for _, subject in rows(predictors.SUBJECT.score(new_tickets_df, model_path))
    ]
    assert predicted[0] == predicted[1] and set(predicted) <= set(
        scored.assunto_id[scored.is_train]
    )


def test_deadline_risk_ranks_breaches_higher(spark, data_dir):
    assert (
        held_out_auc(
            queries.predict_deadline_breach(spark, data_dir).toPandas(), "breached"
        )
        > 0.62
    )


def test_predicts_low_ratings_from_comments(spark, data_dir):
    assert (
        held_out_auc(queries.predict_low_rating(spark, data_dir).toPandas(), "is_low")
        > 0.8
    )


def test_resolution_time_model_outperforms_median_baseline(spark, data_dir):
    scored = queries.predict_resolution_time(spark, data_dir).toPandas()
    held_out = scored[~scored.is_train & scored.actual_hours.notna()]

    def compute_log_mae(predicted) -> float:
        return (np.log1p(held_out.actual_hours) - np.log1p(predicted)).abs().mean()

    assert (
        np.isfinite(scored.predicted_hours).all()
        and (scored.predicted_hours >= 0).all()
    )
    assert compute_log_mae(held_out.predicted_hours) < 0.85 * compute_log_mae(
        scored.actual_hours[scored.is_train].median()
    )


@pytest.mark.parametrize(
    "opened, predicted",
    [(None, None), (EARLY_TIMESTAMP, "80")],
    ids=["no training row", "no word"],
)
def test_subject_model_handles_empty_training_set_or_vocabulary(
    spark, tmp_path, opened, predicted
):
    tickets_df = create_df(
        spark, schemas.BRONZE, [{"id_chamado": 1, "assunto_id": "80", "aberto": opened}]
    )
    assert rows(predictors.predict_subject(tickets_df, str(tmp_path / "model"))) == [
        (1, opened is not None, "80", predicted)
    ]


def test_train_test_splits_and_labels_at_time_boundaries(spark, tmp_path):
    cutoff = datetime(2024, 7, 1)
    now = datetime(2025, 1, 1)
    microsecond = timedelta(microseconds=1)
    deadline = cutoff + timedelta(hours=36)
    columns = ["id_chamado", "aberto", "resolverestipulado", "resolvido", "concluido"]
    records = [
        (1, cutoff - timedelta(hours=12), deadline, deadline, None),
        (2, cutoff - microsecond, deadline, None, deadline + microsecond),
        (3, cutoff, now - microsecond, None, None),
        (4, cutoff - microsecond, now, cutoff - microsecond, None),
        (5, cutoff, None, cutoff - microsecond, None),
        (6, None, deadline, deadline, None),
    ]
    tickets_df = create_df(
        spark, schemas.BRONZE, [dict(zip(columns, record)) for record in records]
    )
    breaches_df = predictors.predict_deadline_breach(
        tickets_df, str(tmp_path / "breach")
    )
    durations_df = predictors.predict_resolution_time(
        tickets_df, str(tmp_path / "time")
    )
    assert [row[1:3] for row in rows(breaches_df)] == [
        (True, False),
        (True, True),
        (False, True),
        (False, None),
    ]
    assert [row[1:3] for row in rows(durations_df)] == [
        (True, 48),
        (False, None),
        (False, None),
        (True, 0),
        (False, None),
    ]


def test_risk_model_handles_single_class_training_data(spark, tmp_path):
    tickets = [
        {
            "id_chamado": 1,
            "aberto": EARLY_TIMESTAMP,
            "avaliacaonota": "5",
            "avaliacaoobservacao": "!",
        },
        {"id_chamado": 2},
    ]
    scored_df = predictors.predict_low_rating(
        create_df(spark, schemas.BRONZE, tickets), str(tmp_path / "model")
    )
    assert rows(scored_df) == [(1, True, False, 0.0)]


def test_recommendations_predict_held_out_supporters(spark, data_dir):
    recommended = rows(
        queries.recommend_supporters(spark, data_dir),
        "responsavel_id",
        "id_pessoa_apoio",
    )
    interactions = (
        connect_duckdb(data_dir)
        .sql(load_statement("silver_fact"))
        .filter("id_pessoa_apoio <> responsavel_id")
    )
    train_assignees = {
        row[0]
        for row in interactions.filter("data_referencia < '2024-07-01'")
        .select("responsavel_id")
        .fetchall()
    }
    held_out = (
        interactions.filter("data_referencia >= '2024-07-01'")
        .select("responsavel_id, id_pessoa_apoio")
        .fetchall()
    )

    assert Counter(assignee for assignee, _ in set(recommended)) == dict.fromkeys(
        train_assignees, 5
    )
    assert (
        np.mean(
            [pair in recommended for pair in held_out if pair[0] in train_assignees]
        )
        > 0.6
    )


def test_recommendations_exclude_assignee_and_ignore_tickets_after_cutoff(spark):
    interactions = [
        (1, 2, 2023),
        (1, 1, 2023),
        (2, 1, 2023),
        (2, 3, 2023),
        (2, 3, 2023),
        (1, 9, 2025),
        (4, None, 2023),
    ]
    records = [
        {"responsavel_id": a, "id_pessoa_apoio": s, "data_referencia": date(year, 1, 1)}
        for a, s, year in interactions
    ]
    recommendations_df = recommend.recommend_supporters(
        create_df(spark, schemas.SILVER, records)
    )
    assert [row[:3] for row in rows(recommendations_df)] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 3),
        (2, 2, 1),
    ]


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    monday = datetime(2024, 12, 2)
    history = [("3", monday - timedelta(weeks=week)) for week in range(1, 6)] * 2
    other_records = [
        ("3", monday),
        ("new", monday),
        (None, EARLY_TIMESTAMP),
        ("3", None),
    ]
    tickets_df = create_df(
        spark, "departamento_id string, aberto timestamp_ntz", history + other_records
    )
    forecast_rows = rows(forecast.forecast_daily_volume(tickets_df, days=9))
    assert [row[2] for row in forecast_rows] == [0, 1, 0, 0, 0, 0, 0, 0, 0]
    assert [row[3] for row in forecast_rows] == pytest.approx(
        [0, 2, 0, 0, 0, 0, 0, 0, 2]
    )


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.forecast_daily_volume(spark, data_dir).toPandas()
    baseline = connect_duckdb(data_dir).sql(
        """SELECT departamento_id, count(*) / (DATE '2024-12-01' - min(min(aberto::DATE)) OVER ())
           FROM bronze_tickets WHERE aberto < '2024-12-01' GROUP BY departamento_id"""
    )
    baseline_mae = (
        (scored.actual_tickets - scored.departamento_id.map(dict(baseline.fetchall())))
        .abs()
        .mean()
    )
    assert (
        scored.actual_tickets - scored.predicted_tickets
    ).abs().mean() < 0.85 * baseline_mae


def test_topic_model_separates_synthetic_topics(spark):
    titles = (
        [("Impressora sem papel", "1")] * 6
        + [("SENHA bloqueada", str(n)) for n in range(4)]
        + [
            (None, "1"),
            ("de raro", "1"),
        ]
    )
    tickets_df = create_df(
        spark,
        "id_chamado long, titulo string, assunto_id string",
        [(n, *t) for n, t in enumerate(titles)],
    )
    actual = rows(
        topics.assign_title_topics(tickets_df, topics=2),
        "id_chamado",
        "topic_words",
        "topic_tickets",
        "main_subject_share",
    )
    printer_topic = ("impressora papel", 6, 1.0)
    password_topic = ("bloqueada senha", 4, 0.25)
    no_topic = (None, None, None)
    assert [row[1:] for row in actual] == [printer_topic] * 6 + [password_topic] * 4 + [
        no_topic
    ] * 2


def test_most_frequent_title_forms_a_topic_and_no_recurring_word_is_dropped(spark):
    # Each non-printer title shares ten synthetic words with exactly one other title, for 9,000 distinct words.
    titles = ["Impressora sem papel"] * 200 + [
        " ".join(f"abc{n // 2}x{k}" for k in range(10)) for n in range(1800)
    ]
    tickets_df = create_df(
        spark, "id_chamado long, titulo string, assunto_id string", enumerate(titles)
    )
    actual = rows(
        topics.assign_title_topics(tickets_df, topics=8),
        "id_chamado",
        "topic",
        "topic_words",
    )
    assert {row[2] for row in actual[:200]} == {"impressora papel"}
    assert all(topic is not None for _, topic, _ in actual)
