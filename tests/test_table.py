import pytest
from pyspark import SparkContext

from tests.support import create_df, get_executed_plan, rows
from ticketlake.operators.constraints import ConstraintError
from ticketlake.scratch import (
    delete_materialized,
    materialize,
    retain_materialized,
    new_scratch_path,
    temporary_steps,
)
from ticketlake.sinks import table as table_module
from ticketlake.sinks.files import FileSystemClient
from ticketlake.sinks.table import Table

SCHEMA = "id long, name string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    initial_df = create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (None, "n")])
    initial_df.coalesce(1).write.parquet(str(tmp_path / "initial"))
    return Table(spark, str(tmp_path / "table")).create_if_absent(
        initial_df.schema, ["id"], str(tmp_path / "initial")
    )


def test_existing_table_keeps_its_rows_and_schema(spark, table):
    mismatched_df = create_df(spark, "other int", [(1,)])
    reopened_table = Table(spark, table.path).create_if_absent(mismatched_df.schema)
    assert rows(reopened_table.read()) == [(None, "n"), (1, "a"), (2, "b")]
    with pytest.raises(ConstraintError, match="other"):
        reopened_table.replace(mismatched_df)


def test_failed_and_rejected_writes_leave_table_unchanged(spark, table):
    failing_df = spark.range(4).selectExpr(
        "id", "IF(id = 3, raise_error('lost'), 'x') AS name"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    with pytest.raises(ConstraintError):
        table.replace(create_df(spark, SCHEMA, [(5, "x"), (5, "y")]), check_keys=True)
    assert rows(Table(spark, table.path).read()) == [(None, "n"), (1, "a"), (2, "b")]


@pytest.mark.parametrize(
    "range_bytes", [1 << 20, 1000], ids=["one range", "several ranges"]
)
def test_merges_apply_in_order_with_snapshot_isolation_for_readers(
    spark, table, monkeypatch, range_bytes
):
    monkeypatch.setattr(table_module, "_RANGE_BYTES", range_bytes)
    snapshot_df = table.read()
    other_handle = Table(spark, table.path)
    other_handle.version()

    table.merge(
        create_df(spark, SCHEMA, [(3, "c"), (3, "d"), (None, "m")]),
        deleted=create_df(spark, "id long", [(1,), (2,)]),
    )
    table.merge(create_df(spark, SCHEMA, [(3, "e"), (1, "back")]))
    table.merge(
        create_df(spark, SCHEMA, [(4, None)]),
        deleted=create_df(spark, "id long", [(4,)]),
    )

    assert rows(other_handle.read()) == [(None, "m"), (1, "back"), (3, "e"), (4, None)]
    assert table.superseded() and not {*table.superseded()} & {*table.version().paths}
    assert rows(snapshot_df) == [(None, "n"), (1, "a"), (2, "b")]


def test_merge_rewrites_only_affected_key_ranges_and_reads_need_no_shuffle_or_join(
    large_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "_RANGE_BYTES", 60_000)
    initial_df = (
        large_spark.range(10_000)
        .repartition(3)
        .selectExpr("id", "md5(STRING(id)) AS name")
    )
    table = Table(large_spark, str(tmp_path / "a table")).create_if_absent(
        initial_df.schema, ["id"]
    )
    table.merge(initial_df)
    files_before = set(table.read().inputFiles())

    table.merge(
        create_df(large_spark, SCHEMA, [(5, "x"), (20_000, "y")]),
        deleted=create_df(large_spark, "id long", [(6,)]),
    )
    assert (
        len(files_before) > 5
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert rows(table.read().filter("id IN (5, 6, 20000)")) == [(5, "x"), (20_000, "y")]
    (superseded_path,) = table.superseded()
    assert table.read().count() == 10_000 and superseded_path.endswith(".parquet")
    assert "Exchange" not in get_executed_plan(
        table.read()
    ) and "Join" not in get_executed_plan(table.read())


def test_merge_just_over_one_range_is_parallelized_across_all_cores(
    large_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    initial_df = large_spark.range(12_000).selectExpr("id", "md5(STRING(id)) AS name")
    initial_path = str(tmp_path / "initial")
    initial_df.coalesce(1).write.parquet(initial_path)
    monkeypatch.setattr(
        table_module,
        "_RANGE_BYTES",
        FileSystemClient(large_spark, initial_path).size(initial_path) - 1,
    )
    table = Table(large_spark, str(tmp_path / "table")).create_if_absent(
        initial_df.schema, ["id"], initial_path
    )

    table.merge(create_df(large_spark, SCHEMA, [(5, "x")]))
    rows_per_file = [
        row_count
        for _, row_count in rows(table.read().groupBy("_metadata.file_path").count())
    ]
    assert (
        len(rows_per_file) == 6
        and sum(rows_per_file) == 12_000
        and max(rows_per_file) < 3_000
    )

    files_before = set(table.read().inputFiles())
    table.merge(create_df(large_spark, SCHEMA, [(6, "y")]))
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert rows(table.read().filter("length(name) = 1")) == [(5, "x"), (6, "y")]


def test_compressible_rows_are_range_partitioned_by_uncompressed_size(
    large_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    initial_df = large_spark.range(20_000).selectExpr("id", "repeat('x', 984) AS name")
    initial_path = str(tmp_path / "initial")
    initial_df.coalesce(1).write.parquet(initial_path)
    monkeypatch.setattr(
        table_module,
        "_RANGE_BYTES",
        FileSystemClient(large_spark, initial_path).size(initial_path) - 1,
    )
    monkeypatch.setattr(table_module, "_UNPACKED_RANGE_BYTES", 500_000, raising=False)
    table = Table(large_spark, str(tmp_path / "table")).create_if_absent(
        initial_df.schema, ["id"], initial_path
    )

    table.merge(create_df(large_spark, SCHEMA, [(5, None)]))
    rows_per_file = [
        row_count
        for _, row_count in rows(table.read().groupBy("_metadata.file_path").count())
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 750

    files_before = set(table.read().inputFiles())
    Table(large_spark, table.path).merge(create_df(large_spark, SCHEMA, [(6, None)]))
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert rows(table.read().filter("name IS NULL")) == [(5, None), (6, None)]


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_ranges_respect_advisory_partition_size_as_table_grows(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    initial_df = session.range(count).selectExpr("id", "repeat('x', 984) AS name")
    initial_path = str(tmp_path / "initial")
    initial_df.coalesce(1).write.parquet(initial_path)
    monkeypatch.setattr(
        table_module,
        "_RANGE_BYTES",
        FileSystemClient(session, initial_path).size(initial_path) - 1,
    )
    table = Table(session, str(tmp_path / "table")).create_if_absent(
        initial_df.schema, ["id"], initial_path
    )

    table.merge(
        create_df(session, SCHEMA, [(5, None)]),
        deleted=create_df(session, "id long", [(5,), (6,)]),
    )
    rows_per_file = [
        row_count
        for _, row_count in rows(table.read().groupBy("_metadata.file_path").count())
    ]
    assert sum(rows_per_file) == count - 1 and max(rows_per_file) < 750
    assert rows(table.read().filter("id IN (5, 6)")) == [(5, None)]


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["few keys", "many keys"]
)
@pytest.mark.parametrize(
    "range_bytes", [1 << 20, 1000], ids=["one range", "several ranges"]
)
def test_merge_of_any_size_uses_one_shuffle_and_no_join(
    spark, table, monkeypatch, range_bytes, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(table_module, "_RANGE_BYTES", range_bytes)
    plans, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda self, df: plans.append(get_executed_plan(df))
        or original_write(self, df),
    )

    Table(session, table.path).merge(
        create_df(session, SCHEMA, [(2, "x"), (2, "x"), (None, "m"), (3, None)])
    )
    assert plans[-1].count("Exchange") == 1 and "Join" not in plans[-1]
    assert rows(table.read()) == [(None, "m"), (1, "a"), (2, "x"), (2, "x"), (3, None)]


def test_merge_accepts_null_duplicate_missing_and_wider_type_delete_keys(
    large_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    initial_df = large_spark.range(6_000).selectExpr(
        "INT(nullif(id, 0)) AS id", "md5(STRING(id)) AS name"
    )
    initial_path = str(tmp_path / "initial")
    initial_df.coalesce(1).write.parquet(initial_path)
    monkeypatch.setattr(
        table_module,
        "_RANGE_BYTES",
        FileSystemClient(large_spark, initial_path).size(initial_path) - 1,
    )
    table = Table(large_spark, str(tmp_path / "table")).create_if_absent(
        initial_df.schema, ["id"], initial_path
    )

    delete_keys_df = create_df(large_spark, "id long", [(None,), (1,), (1,)]).union(
        large_spark.range(1 << 40, (1 << 40) + 60_000)
    )
    assert table.merge(initial_df.limit(0), delete_keys_df) == 0
    rows_per_file = [
        row_count
        for _, row_count in rows(table.read().groupBy("_metadata.file_path").count())
    ]
    assert (
        rows(table.read()) == rows(initial_df.filter("id > 1"))
        and max(rows_per_file) < 1_500
    )


def test_appends_share_one_manifest_entry_and_ignore_uncommitted_batches(spark, table):
    for row_id in (3, 4, 5):
        table.append(create_df(spark, SCHEMA, [(row_id, "x")]))
        table.append(create_df(spark, SCHEMA, []))
    ((log_dir, batch_count),) = table.version().batches.items()
    create_df(spark, SCHEMA, [(6, "never published")]).write.parquet(
        f"{log_dir}/batch={batch_count}"
    )
    table.append(create_df(spark, SCHEMA, [(7, "x")]))
    assert rows(table.read(), "id") == [(None,), (1,), (2,), (3,), (4,), (5,), (7,)]


def test_empty_merge_does_not_commit_new_version(spark, table):
    assert table.merge(create_df(spark, SCHEMA, [])) == 0
    assert table.version().number == 0


def test_scratch_uses_session_checkpoint_dir_and_deletes_only_owned_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert new_scratch_path(session, "x").startswith(str(tmp_path))

    retained_df = materialize(session.range(1))
    with temporary_steps(session):
        temporary_df = materialize(session.range(1))
    fs = FileSystemClient(session, str(tmp_path))
    assert fs.exists(retained_df.inputFiles()[0]) and not fs.exists(
        temporary_df.inputFiles()[0]
    )

    delete_materialized(session.read.parquet(*retained_df.inputFiles()))
    assert fs.exists(retained_df.inputFiles()[0])
    delete_materialized(retained_df)
    assert not fs.exists(retained_df.inputFiles()[0])


def test_derived_table_can_be_redefined_but_cannot_overwrite_job_managed_table(
    spark, warehouse
):
    warehouse.store("numbers", spark.range(2))
    warehouse.derive("mine", "SELECT id FROM numbers", ["numbers"])
    assert rows(
        warehouse.derive(
            "mine", "SELECT 'n' AS label, count(*) AS n FROM numbers", ["numbers"]
        )
    ) == [("n", 2)]
    with pytest.raises(ValueError, match="kept by a job"):
        warehouse.derive("numbers", "SELECT * FROM mine", ["mine"])


def test_retained_materialization_is_not_deleted_on_context_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with temporary_steps(session):
        retained_df = retain_materialized(
            materialize(materialize(session.range(3)).filter("id > 0"))
        )
    assert retained_df.count() == 2 and len(list(tmp_path.iterdir())) == 1
