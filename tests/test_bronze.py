from datetime import date, datetime

import pytest

from tests.support import NOON, make_delivery, create_df, numbered, rows
from ticketlake import schemas
from ticketlake.operators.constraints import ConstraintError
from ticketlake.plans import upserts
from ticketlake.sinks import table as table_module
from ticketlake.sinks.files import FileSystemClient
from ticketlake.sinks.table import Table
from ticketlake.warehouse import Warehouse


def inject_write_failure(monkeypatch, method_name: str, table_name: str) -> None:
    original_method = getattr(Table, method_name)

    def fail_on_target_table(table, *args, **kwargs):
        if table.path.endswith(table_name):
            raise InterruptedError
        return original_method(table, *args, **kwargs)

    monkeypatch.setattr(Table, method_name, fail_on_target_table)


def test_null_key_rows_are_quarantined_once_or_fail_in_strict_mode(spark, warehouse):
    batch_df = create_df(
        spark,
        schemas.TICKET_PATCHES,
        [make_delivery(1, None), make_delivery(2, 5, avaliacaonota=4.0)],
    )
    with pytest.raises(ConstraintError):
        upserts.upsert_deliveries(batch_df, warehouse, strict=True)
    assert warehouse.bronze().is_new()

    upserts.upsert_deliveries(batch_df, warehouse)
    assert upserts.upsert_deliveries(batch_df, warehouse) == upserts.UpsertReport(
        tickets_written=1, rows_set_aside=1
    )
    assert rows(warehouse.read("bronze"), "id_chamado", "avaliacaonota") == [(5, "4")]
    assert rows(warehouse.read("keyless_deliveries"), "arrival_id") == [(1,)]


def test_empty_batch_writes_nothing(spark, warehouse, tmp_path):
    assert (
        upserts.upsert_deliveries(
            create_df(spark, schemas.TICKET_UPDATES, []), warehouse
        )
        == upserts.UpsertReport()
    )
    assert not list(tmp_path.rglob("*.parquet"))


def test_cursor_sync_recovers_from_failure_without_duplicate_log_entries(
    spark, warehouse, monkeypatch
):
    def january(day: int) -> datetime:
        return datetime(2025, 1, day)

    warehouse.bronze().replace(
        create_df(
            spark, schemas.BRONZE, [{"id_chamado": 1, "ultimaalteracao": january(3)}]
        )
    )
    deliveries = [
        make_delivery(
            1,
            1,
            received_at=january(10),
            ultimaalteracao=january(2),
            titulo="within the overlap",
        ),
        make_delivery(
            2, 2, received_at=january(10), ultimaalteracao=january(9), titulo="new"
        ),
        make_delivery(
            3,
            1,
            received_at=january(11),
            ultimaalteracao=january(7),
            titulo="behind the cursor",
        ),
    ]
    first_day_df, both_days_df = (
        create_df(spark, schemas.TICKET_UPDATES, batch)
        for batch in (deliveries[:2], deliveries)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "append", "cursor_log")
        upserts.sync_by_cursor(first_day_df, warehouse)
    upserts.sync_by_cursor(first_day_df, warehouse)

    assert rows(upserts.sync_by_cursor(both_days_df, warehouse)) == [
        (date(2025, 1, 10), january(3), january(9), 2, 2, 0),
        (date(2025, 1, 11), january(9), january(9), 0, 0, 1),
    ]
    assert rows(warehouse.read("bronze"), "titulo") == [
        ("new",),
        ("within the overlap",),
    ]


@pytest.mark.parametrize("newest_wins, overwritten", [(False, 1_000), (True, 500)])
def test_large_upsert_respects_advisory_partition_size(
    spark, tmp_path, monkeypatch, newest_wins, overwritten
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    warehouse = Warehouse(session, str(tmp_path))
    title = "x" * 800
    existing_rows = [
        {"id_chamado": ticket_id, "titulo": title, "ultimaalteracao": NOON}
        for ticket_id in range(5_000)
    ]
    warehouse.bronze().replace(create_df(session, schemas.BRONZE, existing_rows))
    (data_path,) = warehouse.bronze().version().paths
    monkeypatch.setattr(
        table_module,
        "_RANGE_BYTES",
        FileSystemClient(session, data_path).size(data_path),
    )

    batch = [
        make_delivery(
            n, 5 * n, titulo=title, situacao=4, ultimaalteracao=[None, NOON][n % 2]
        )
        for n in range(1_000)
    ]
    upserts.upsert_deliveries(
        create_df(session, schemas.TICKET_UPDATES, batch), warehouse, newest_wins
    )
    merged_df = warehouse.bronze().read()
    assert rows(
        merged_df, "count(*)", "count(DISTINCT id_chamado)", "count(situacao)"
    ) == [(5_000, 5_000, overwritten)]
    assert (
        max(
            row_count
            for _, row_count in rows(merged_df.groupBy("_metadata.file_path").count())
        )
        < 350
    )


@pytest.mark.parametrize(
    "newest_wins, lacking, written, titled",
    [(True, [], 300, 59_700), (False, ["titulo"], 600, 60_000)],
)
def test_upsert_join_uses_more_partitions_for_large_target_table(
    cramped_spark, bronze_shares, tmp_path, newest_wins, lacking, written, titled
):
    cramped_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    target_exprs = dict(
        id_chamado="n", titulo="sha(STRING(n))", ultimaalteracao=f"'{NOON}'"
    )
    numbered(cramped_spark, tmp_path / "stored", schemas.BRONZE, 60_000, **target_exprs)
    warehouse = Warehouse(cramped_spark, str(tmp_path / "warehouse"))
    warehouse.bronze(initial=str(tmp_path / "stored"))
    batch_exprs = dict(
        arrival_id="n",
        id_chamado="100 * n",
        situacao="4",
        ultimaalteracao=f"IF(n < 300, '{NOON}', NULL)",
    )
    batch_df = numbered(
        cramped_spark, tmp_path / "batch", schemas.TICKET_UPDATES, 600, **batch_exprs
    )

    upserts.upsert_deliveries(batch_df.drop(*lacking), warehouse, newest_wins)
    # Tickets are hash-partitioned, so a task's fraction of the upserted rows is also its fraction of the target rows.
    assert sum(bronze_shares[0]) == written and max(bronze_shares[0]) < written / 4
    assert rows(
        warehouse.read("bronze"), "count(*)", "count(titulo)", "count(situacao)"
    ) == [(60_000, titled, written)]
