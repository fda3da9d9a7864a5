import json
import re
from datetime import date, datetime

import pytest

from tests.support import create_df, get_executed_plan, rows
from ticketlake import schemas
from ticketlake.plans import fact, folder, silver
from ticketlake.plans.lists import SupporterFormat
from ticketlake.warehouse import Warehouse

# All names are fictional.
PEOPLE = [
    (10, "Ana Souza", "TI"),
    (20, "Bruno Lima", None),
    (30, None, "RH"),
    (31, "Davi Reis", "Compras"),
]


def make_ticket(ticket_id: int, *supporters: tuple, **overrides) -> dict:
    return {
        "id_chamado": ticket_id,
        "situacao": 1,
        "aberto": datetime(2024, 3, 10, 23, 30),
        "solicitante_id": 10,
        "solicitante_nome": "ana",
        "responsavel_id": 20,
        "responsavel_nome": "bruno",
        "apoio": json.dumps(
            [
                {"pessoa": {"id": person_id, "nome": name}}
                for person_id, name in supporters
            ]
        ),
        **overrides,
    }


TICKETS = [
    make_ticket(101, apoio=None),
    make_ticket(
        102, (30, "carla"), (31, "davi"), situacao=2, resolvido=datetime(2024, 3, 12, 8)
    ),
    make_ticket(103, situacao=3, aberto=None),
    make_ticket(104, (31, "davi"), (31, "davi"), situacao=4),
    make_ticket(105, (41, "b"), (99, None), situacao=5),
    make_ticket(106, (1, "a"), (41, "b")),
    make_ticket(107, solicitante_id=1),
    make_ticket(108, responsavel_id=41),
    make_ticket(109, responsavel_id=None),
    make_ticket(
        110,
        situacao=6,
        solicitante_id=77,
        solicitante_nome="eva",
        responsavel_id=30,
        responsavel_nome="carla",
    ),
    make_ticket(111, (None, "no id"), situacao=None),
]


@pytest.fixture(scope="module")
def people(spark):
    return create_df(spark, schemas.PEOPLE, PEOPLE)


def test_fact_rows_apply_status_labels_and_fallbacks(spark, people):
    silver_df = fact.silver_rows(create_df(spark, schemas.BRONZE, TICKETS), people)
    opened = date(2024, 3, 10)
    resolved = date(2024, 3, 12)
    defaults = ("Ana Souza", "TI", "Bruno Lima", "Não Informado")
    columns = [
        "id_fato_chamado",
        "data_referencia",
        *[name for name in silver_df.columns[7:] if "nome" in name],
    ]
    assert rows(silver_df, *columns) == [
        ("101-0", opened, "NOVO CHAMADO", *defaults, None, None),
        ("102-30", resolved, "CONCLUÍDO", *defaults, "carla", "RH"),
        ("102-31", resolved, "CONCLUÍDO", *defaults, "Davi Reis", "Compras"),
        ("103-0", date(1900, 1, 1), "RESOLVIDO", *defaults, None, None),
        ("104-31", opened, "EM ANDAMENTO", *defaults, "Davi Reis", "Compras"),
        (
            "105-99",
            opened,
            "AGUARDANDO SOLICITANTE",
            *defaults,
            "Nome não informado",
            "Departamento não informado",
        ),
        (
            "110-0",
            opened,
            "AGUARDANDO RESPONSÁVEL",
            "eva",
            "Não Informado",
            "carla",
            "RH",
            None,
            None,
        ),
        ("111-0", opened, "SITUAÇÃO DESCONHECIDA", *defaults, None, None),
    ]


def test_unknown_person_key_yields_one_row_per_ticket(spark, people):
    rules = fact.SilverRules(supporters=SupporterFormat(person_key="Pessoa"))
    silver_df = fact.silver_rows(
        create_df(spark, schemas.BRONZE, TICKETS), people, rules
    )
    assert rows(silver_df, "id_fato_chamado") == [
        (f"{ticket_id}-0",) for ticket_id in (101, 102, 103, 104, 105, 106, 110, 111)
    ]


def test_collation_deduplicates_supporter_name_variants(spark, people):
    tickets_df = create_df(
        spark, schemas.BRONZE, [make_ticket(1, (50, "José "), (50, "JOSE"))]
    )
    rules = fact.SilverRules(supporters=SupporterFormat(collated=True))
    assert rows(
        fact.silver_rows(tickets_df, people, rules), "id_fato_chamado", "nome_apoio"
    ) == [("1-50", "JOSE")]


def test_invalid_rows_are_quarantined_and_fail_strict_refresh(spark, warehouse, people):
    silver.refresh_silver(
        create_df(spark, schemas.BRONZE, [make_ticket(9)]),
        people,
        warehouse,
        strict=True,
    )
    duplicate_people = [
        (60, "Eva", "TI"),
        (60, "Eva", "RH"),
        *[(70, f"Fay {n}", "d" * (200 + n)) for n in range(100)],
    ]
    tickets = [
        make_ticket(1, (30, "carla"), (30, "carla m"), (31, "davi")),
        make_ticket(2, (0, "x"), (None, "x")),
        make_ticket(3, solicitante_id=60),
        make_ticket(4, assunto_nome="é" * 256),
        make_ticket(5, assunto_nome="é" * 255, apoio="[cut off"),
        make_ticket(6, solicitante_id=70, responsavel_id=70),
    ]
    inputs = create_df(spark, schemas.BRONZE, tickets), create_df(
        spark, schemas.PEOPLE, PEOPLE + duplicate_people
    )
    with pytest.raises(silver.RefreshRefusedError) as exc_info:
        silver.refresh_silver(*inputs, warehouse, strict=True)

    report = exc_info.value.report
    assert (report.valid_rows, report.withheld_rows, report.unreadable_lists) == (
        2,
        7 + 100**2,
        1,
    )
    assert report.overlong_rows == 1 + 100**2 - 56**2
    assert rows(warehouse.read("silver"), "id_fato_chamado") == [("9-0",)]
    quarantine_df = warehouse.read("silver_quarantine")
    fanout_rows = [
        (
            "6-0",
            None,
            "d" * (200 + requester),
            ["repeated_key"] + ["too_long"] * (max(requester, assignee) > 55),
        )
        for requester in range(100)
        for assignee in range(100)
    ]
    assert rows(
        quarantine_df,
        "id_fato_chamado",
        "nome_apoio",
        "departamento_solicitante_nome",
        "reasons",
    ) == [
        ("1-30", "carla", "TI", ["repeated_key"]),
        ("1-30", "carla m", "TI", ["repeated_key"]),
        ("2-0", None, "TI", ["repeated_key"]),
        ("2-0", "x", "TI", ["repeated_key"]),
        ("3-0", None, "RH", ["repeated_key"]),
        ("3-0", None, "TI", ["repeated_key"]),
        ("4-0", None, "TI", ["too_long"]),
        *fanout_rows,
    ]


def test_duplicate_people_rows_fan_out_without_broadcast(large_spark, tmp_path):
    warehouse = Warehouse(large_spark, str(tmp_path))
    duplicates_df = create_df(large_spark, schemas.PEOPLE, PEOPLE[2:3] * 9)
    silver.refresh_silver(
        create_df(large_spark, schemas.BRONZE, [make_ticket(1, (30, "carla"))]),
        duplicates_df,
        warehouse,
    )
    quarantine_df = warehouse.read("silver_quarantine")
    assert (
        rows(quarantine_df, "id_fato_chamado", "departamento_apoio_nome")
        == [("1-30", "RH")] * 9
    )


def test_incremental_update_deletes_rows_and_is_idempotent(spark, warehouse, people):
    silver.refresh_silver(
        create_df(spark, schemas.BRONZE, TICKETS[:4]), people, warehouse
    )
    updates = [
        make_ticket(101, (31, "davi")),
        make_ticket(102, (31, "davi")),
        make_ticket(103, responsavel_id=41),
        TICKETS[3],
    ]
    changes_df = silver.update_silver(
        create_df(spark, schemas.BRONZE, updates), people, warehouse
    )

    assert rows(changes_df, "id_fato_chamado", "change_type") == [
        ("101-0", "delete"),
        ("101-31", "insert"),
        ("102-30", "delete"),
        ("102-31", "update"),
        ("103-0", "delete"),
    ]
    assert silver.update_silver(
        create_df(spark, schemas.BRONZE, updates), people, warehouse
    ).isEmpty()
    assert rows(warehouse.read("silver"), "id_fato_chamado") == [
        ("101-31",),
        ("102-31",),
        ("104-31",),
    ]


def test_large_dimension_is_prefiltered_to_people_in_batch(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    people_df = create_df(
        spark,
        schemas.PEOPLE,
        [(person_id, "x", "y") for person_id in [*range(200), 31]],
    )
    filtered_df = fact.prefilter_people(
        create_df(spark, schemas.BRONZE, TICKETS[:2]), people_df
    )
    assert rows(filtered_df, "id_pessoa") == [(10,), (20,), (30,), (31,), (31,)]


def test_fact_plan_has_no_ticket_shuffle_or_python_udfs(spark, data_dir):
    plan = get_executed_plan(folder.silver_rows(spark, data_dir))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert all("hashpartitioning(id_pessoa#" in line for line in shuffles)
    assert plan.count("BroadcastHashJoin") == 3
    assert "Python" not in plan and "avaliacaoobservacao" not in plan
    assert "PushedFilters: [IsNotNull(solicitante_id)" in plan


def test_titles_are_shuffled_once_when_the_dimension_is_too_large_to_broadcast(
    spark, large_spark, data_dir, capsys
):
    silver_df = folder.silver_rows(large_spark, data_dir)
    silver_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\s+Input \[\d+]: (.*)", capsys.readouterr().out
    )
    assert sum("titulo" in columns for columns in shuffle_inputs) == 1
    assert rows(silver_df) == rows(folder.silver_rows(spark, data_dir))
