"""Run each streaming job on shuffled batches of edge-case rows, drop a checkpoint commit, and restart it."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import (
    NOON,
    create_arrow_table,
    make_delivery,
    diff_against_sql,
    create_df,
    numbered,
    rows,
)
from ticketlake import schemas
from ticketlake.functions.clock import HOUR
from ticketlake.plans.silver import refresh_silver
from ticketlake.scratch import materialize
from ticketlake.sources.tables import INPUT_SCHEMAS, load_tables, table_path
from ticketlake.statements import inline_statements, load_statement
from ticketlake.streaming import activity, layers
from ticketlake.streaming.runtime import (
    replay_parquet_as_stream,
    start,
    read_parquet_stream,
)
from ticketlake.warehouse import Warehouse

# Job name -> (job function, streaming source table, static tables, output table).
JOBS = {
    "stream_page_ingest": (layers.ingest_pages, "ticket_pages", [], "sync_progress"),
    "stream_silver_fact": (
        layers.maintain_silver,
        "ticket_updates",
        ["people"],
        "silver",
    ),
    "stream_activity_sessions": (
        activity.maintain_sessions,
        "ticket_updates",
        [],
        "work_sessions",
    ),
    "stream_bronze_upsert": (layers.upsert_bronze, "raw_tickets", [], "bronze"),
    "stream_distinct_versions": (
        activity.log_versions,
        "ticket_updates",
        [],
        "ticket_versions",
    ),
    "stream_hourly_activity": (
        activity.count_hourly,
        "ticket_updates",
        [],
        "hourly_activity",
    ),
    "stream_open_backlog": (
        activity.maintain_board,
        "ticket_updates",
        ["bronze_tickets"],
        "open_board",
    ),
    "stream_unanswered_alerts": (
        activity.raise_alerts,
        "ticket_updates",
        [],
        "unanswered_alerts",
    ),
}
SIDE_TABLES = {
    "stream_page_ingest": (
        "released_records",
        "sync_id, page_no, pos, titulo",
        "SELECT {} FROM {{{{paged_scan}}}}",
    ),
    "stream_bronze_upsert": (
        "rejected_records",
        "arrival_id",
        "SELECT DISTINCT {} FROM {{{{conform_schema}}}}",
    ),
}


def drop_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Simulate a crash after the last micro-batch is written but before it is committed."""
    (commits_dir,) = Path(warehouse.root).glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_a_stop(
    spark, name: str, records: list[dict], data_dir: str, work_dir: Path
) -> Warehouse:
    job, source_table, static_tables, _ = JOBS[name]
    warehouse = Warehouse(spark, str(work_dir / "warehouse"))
    source_dir = work_dir / "source"
    source_dir.mkdir()
    warehouse.bronze(table_path(data_dir, "bronze_tickets"))
    if job is layers.maintain_silver:
        refresh_silver(
            *load_tables(spark, data_dir, "bronze_tickets", "people"), warehouse
        )

    def write_and_process_batches(*batch_indices: int) -> None:
        for index in batch_indices:
            pq.write_table(
                create_arrow_table(INPUT_SCHEMAS[source_table], records[index::3]),
                source_dir / f"{index}.parquet",
            )
        stream_df = read_parquet_stream(
            spark, str(source_dir), INPUT_SCHEMAS[source_table], files_per_batch=1
        )
        job(
            stream_df, *load_tables(spark, data_dir, *static_tables), warehouse
        ).awaitTermination()

    write_and_process_batches(0, 1)
    drop_last_checkpoint_commit(warehouse)
    write_and_process_batches(2)
    return warehouse


@pytest.fixture(scope="module")
def odd_runs(request, spark, tmp_path_factory):
    tables = EdgeCaseTableGenerator(2).tables()
    for records in tables.values():
        random.Random(0).shuffle(records)
    data_dir = write_tables(tmp_path_factory.mktemp("odd"), **tables)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "odd_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return data_dir, {
            name: pool.submit(
                run_with_a_stop,
                spark,
                name,
                tables[JOBS[name][1]],
                data_dir,
                tmp_path_factory.mktemp(name),
            )
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(odd_runs, name):
    data_dir, futures = odd_runs
    warehouse = futures[name].result()
    assert (
        diff_against_sql(warehouse.read(JOBS[name][3]), load_statement(name), data_dir)
        == {}
    )
    if name in SIDE_TABLES:
        table, columns, sql = SIDE_TABLES[name]
        actual_df = warehouse.read(table).select(columns.split(", "))
        assert (
            diff_against_sql(
                actual_df, inline_statements(sql.format(columns)), data_dir
            )
            == {}
        )


def test_silver_stream_stores_only_arrival_ids_as_state(spark, warehouse, tmp_path):
    source_dir = str(tmp_path / "source")
    versions = [
        make_delivery(arrival_id, 5, titulo="t", solicitante_id=2, responsavel_id=3)
        for arrival_id in (1, 2)
    ]
    create_df(spark, schemas.TICKET_UPDATES, versions).write.parquet(source_dir)
    updates_df = read_parquet_stream(spark, source_dir, schemas.TICKET_UPDATES)
    people_df = create_df(spark, schemas.PEOPLE, [])
    layers.maintain_silver(updates_df, people_df, warehouse).awaitTermination()
    assert rows(warehouse.read("silver_arrivals")) == [(5, 2)]
    assert not list(Path(warehouse.root).glob("_checkpoints/*/state"))


def test_alert_fires_without_ticket_update_and_is_retracted_by_late_data(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "source"
    source_dir.mkdir()

    def ingest_and_get_alerts(record: dict) -> list[tuple]:
        pq.write_table(
            create_arrow_table(schemas.TICKET_UPDATES, [record]),
            source_dir / f"{record['arrival_id']}.parquet",
        )
        activity.raise_alerts(
            read_parquet_stream(spark, str(source_dir), schemas.TICKET_UPDATES),
            warehouse,
        ).awaitTermination()
        return rows(warehouse.read("unanswered_alerts"))

    assert ingest_and_get_alerts(make_delivery(1, 5, aberto=NOON)) == []
    assert ingest_and_get_alerts(
        make_delivery(2, None, received_at=NOON + 5 * HOUR)
    ) == [(5, NOON + 4 * HOUR, None)]
    assert (
        ingest_and_get_alerts(make_delivery(3, 5, primeirainteracao=NOON + 4 * HOUR))
        == []
    )


@pytest.mark.parametrize("files", [1, 5])
def test_replay_emits_each_row_once_across_micro_batches(
    spark, warehouse, tmp_path, files
):
    batches = []
    source_df = spark.range(10, numPartitions=files)
    path = str(tmp_path / "table")
    source_df.write.parquet(path)
    stream_df = replay_parquet_as_stream(spark, path, source_df.schema)
    start(
        stream_df, lambda batch_df, _: batches.append(rows(batch_df)), warehouse, "test"
    ).awaitTermination()
    assert len(batches) == 3 and sorted(sum(batches, [])) == [
        (row_id,) for row_id in range(10)
    ]


def test_large_batch_is_deduplicated_with_increased_parallelism(
    cramped_spark, tmp_path, monkeypatch
):
    rows_per_file = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        rows_per_file.extend(
            row_count
            for _, row_count in rows(
                materialized_df.groupBy("_metadata.file_path").count()
            )
        )
        return materialized_df

    monkeypatch.setattr(layers, "materialize", materialize_and_count)
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(cramped_spark, str(tmp_path / "warehouse"))
    raw_df = numbered(
        cramped_spark,
        landing_dir,
        schemas.RAW_TICKETS,
        10_000,
        arrival_id="n",
        id="n",
        titulo="sha(STRING(n))",
    )
    layers.upsert_bronze(
        read_parquet_stream(cramped_spark, str(landing_dir), schemas.RAW_TICKETS),
        warehouse,
    ).awaitTermination()
    assert sum(rows_per_file) == 10_000 and max(rows_per_file) < 700
    assert rows(warehouse.read("bronze"), "titulo") == rows(raw_df, "titulo")
