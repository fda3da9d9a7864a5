import dataclasses
import json
import urllib.parse

import pytest

from tests.odd_tables import write_tables
from tests.support import NOON, make_delivery, create_df, make_page, rows
from ticketlake import cli, schemas
from ticketlake.sources.tables import table_path


@pytest.fixture
def data(tmp_path) -> str:
    record = {
        "id": 1,
        "solicitante": {"id": 41},
        "responsavel": {"id": 20},
        "apoio": [{"pessoa": {"id": 30}}],
    }
    return write_tables(
        tmp_path,
        ticket_pages=[
            make_page(1, 0, [record, record | {"id": 2}]),
            make_page(1, 1, None, http_status=500),
        ],
        bronze_tickets=[
            {"id_chamado": 2},
            {"id_chamado": 3, "solicitante_id": 5, "responsavel_id": 20},
        ],
    )


def test_sync_reports_both_layers_and_failed_run_leaves_silver_unchanged(
    warehouse, data, capsys
):
    sync_args = ["sync", "--warehouse", warehouse.root, "--exclude", "5"]
    inputs = {
        "--pages": "ticket_pages",
        "--people": "people",
        "--initial-bronze": "bronze_tickets",
    }
    for option, table in inputs.items():
        sync_args += [option, table_path(data, table)]

    assert cli.main([*sync_args, "--on-error", "fail"]) == 1
    assert warehouse.silver().is_new() and warehouse.bronze().version().number == 0

    assert cli.main(sync_args) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["bronze_rows"], report["silver_rows"]) == (3, 2)
    assert (
        report["bronze"].items()
        >= {
            "inserted": 1,
            "updated": 1,
            "affected_rows": 3,
            "syncs_cut_short": 1,
        }.items()
    )
    assert rows(warehouse.read("silver"), "id_fato_chamado") == [("1-30",), ("2-30",)]


def test_run_fails_when_input_is_missing_required_columns(warehouse, data):
    assert (
        cli.main(
            [
                "bronze",
                "--warehouse",
                warehouse.root,
                "--pages",
                table_path(data, "people"),
            ]
        )
        == 1
    )


def test_query_writes_result_and_does_not_overwrite_existing_output(
    spark, data, tmp_path
):
    query_args = [
        "query",
        "exclude_ids",
        "--data",
        data,
        "--output",
        str(tmp_path / "result"),
    ]
    assert cli.main(query_args) == 0
    assert cli.main(query_args) == 1
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [(3, 5, 20)]


def test_typed_deliveries_are_loaded_streamed_and_exported(spark, warehouse, tmp_path):
    deliveries_path, records_path, output_path = (
        str(tmp_path / name) for name in ("deliveries", "records", "output")
    )
    delivery = make_delivery(1, 5, situacao=4, responsavel_id=20, ultimaalteracao=NOON)
    create_df(spark, schemas.TICKET_UPDATES, [delivery]).write.parquet(deliveries_path)
    create_df(
        spark, schemas.RAW_TICKETS, [{"arrival_id": 1, "id": "6.0", "situacao": "1"}]
    ).write.parquet(records_path)
    for command in (
        ["backfill", "--records", records_path],
        ["upsert", "--deliveries", deliveries_path, "--newest-wins", "--strict"],
        ["catch-up", "--deliveries", deliveries_path],
        ["compact", "bronze"],
        ["stream", "board", "--source", deliveries_path],
        ["export", "open_board", "--output", output_path],
    ):
        assert cli.main([*command, "--warehouse", warehouse.root]) == 0
    assert rows(spark.read.parquet(output_path)) == [
        (None, 1, 1, None),
        (20, 4, 1, None),
    ]


def test_extract_without_token_fails_and_writes_no_pages(warehouse):
    api_args = [
        "--url",
        "https://tickets.example/api",
        "--token-variable",
        "NO_SUCH_TOKEN",
        "--filter",
        "situacao=4",
    ]
    assert cli.main(["extract", *api_args, "--warehouse", warehouse.root]) == 1
    assert warehouse.read("pages").isEmpty()


def test_streams_apply_configured_rules_and_reject_mismatched_rules(
    spark, warehouse, tmp_path
):
    updates = [
        make_delivery(ticket_id, ticket_id, solicitante_id=ticket_id, responsavel_id=20)
        for ticket_id in (5, 41)
    ]
    data_dir = write_tables(tmp_path)
    create_df(spark, schemas.TICKET_UPDATES, updates).write.parquet(
        f"{data_dir}/updates"
    )
    create_df(spark, schemas.RAW_TICKETS, [{"arrival_id": 1, "id": "6"}]).write.parquet(
        f"{data_dir}/records"
    )
    warehouse_args = ["--warehouse", warehouse.root]
    silver_args = [*warehouse_args, "--people", table_path(data_dir, "people")]

    assert (
        cli.main(
            [
                "stream",
                "bronze",
                *warehouse_args,
                "--source",
                f"{data_dir}/records",
                "--source-tag",
                "CHAT",
            ]
        )
        == 0
    )
    assert cli.main(["silver", *silver_args, "--exclude", "5"]) == 0
    assert (
        cli.main(["stream", "silver", *silver_args, "--source", f"{data_dir}/updates"])
        == 1
    )
    assert (
        cli.main(
            [
                "stream",
                "silver",
                *silver_args,
                "--source",
                f"{data_dir}/updates",
                "--exclude",
                "5",
            ]
        )
        == 0
    )
    assert rows(warehouse.read("bronze"), "tipo_origem") == [("CHAT",)]
    assert rows(warehouse.read("silver"), "id_fato_chamado") == [("41-0",)]


def test_people_changes_propagate_to_silver(warehouse, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        bronze_tickets=[{"id_chamado": 3, "solicitante_id": 5, "responsavel_id": 20}],
        people_changes=[
            (1, NOON, 20, NOON, False, "Bruno", "TI"),
            (2, NOON, None, NOON, False, "Nobody", "TI"),
        ],
    )
    command = [
        "people",
        "--warehouse",
        warehouse.root,
        "--changes",
        table_path(data_dir, "people_changes"),
    ]
    command += ["--initial-bronze", table_path(data_dir, "bronze_tickets")]
    assert cli.main(command) == 1
    assert cli.main([*command, "--initial-people", table_path(data_dir, "people")]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "persons_changed": 1,
        "changes_set_aside": 1,
        "tickets_rebuilt": 1,
    }
    assert rows(warehouse.read("silver"), "responsavel_nome") == [("Bruno",)]
