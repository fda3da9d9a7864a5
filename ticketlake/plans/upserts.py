"""Upsert typed ticket deliveries, which include ``arrival_id`` and ``received_at``, into bronze."""

import dataclasses
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.concurrency import run_concurrently
from ticketlake.functions.clock import DAY, interval_literal, timestamp_literal
from ticketlake.operators.constraints import ConstraintError, conform_to_schema
from ticketlake.operators.joins import lookup_join
from ticketlake.operators.merge import (
    fill_missing_columns,
    resolve_by_arrival,
    get_latest_per_key,
    resolve_by_version,
    size_shuffle_for_upsert,
)
from ticketlake.operators.normalize import normalize_missing
from ticketlake.operators.skew import tasks_sized_for
from ticketlake.scratch import materialize
from ticketlake.sinks.jdbc import Database
from ticketlake.sinks.table import Table
from ticketlake.warehouse import Warehouse

_KEYS = [schemas.TICKET_KEY]

CURSOR_LOG_SCHEMA = schemas.struct(
    load_date=schemas.DATE,
    cursor_before=schemas.TIME,
    cursor_after=schemas.TIME,
    rows_taken=schemas.LONG,
    tickets_taken=schemas.LONG,
    rows_skipped=schemas.LONG,
)


@dataclasses.dataclass(frozen=True)
class UpsertReport:
    tickets_written: int = 0
    rows_set_aside: int = 0


def drop_null_keys(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries with a null ticket ID."""
    return deliveries.filter(f"{schemas.TICKET_KEY} IS NOT NULL")


def upsert_deliveries(
    deliveries: DataFrame,
    warehouse: Warehouse,
    newest_wins: bool = False,
    strict: bool = False,
) -> UpsertReport:
    """Atomically upsert a batch into bronze, updating only the columns present in the batch.

    Keeps the latest arrival per ticket by default. With ``newest_wins``, keeps the row with the latest
    ``ultimaalteracao`` instead, so late-arriving data cannot overwrite a newer version. Deliveries with
    a null ticket ID are quarantined in ``keyless_deliveries``, or fail the load if ``strict`` is set.
    """
    bronze = warehouse.bronze()
    batch = _conform_to_bronze(deliveries)
    if deliveries.isEmpty():
        return UpsertReport()
    if strict and not batch.filter(f"{schemas.TICKET_KEY} IS NULL").isEmpty():
        raise ConstraintError(
            f"some deliveries have no {schemas.TICKET_KEY}; bronze was left as it is"
        )

    target = bronze.read()
    updates = drop_null_keys(batch)
    lookup_columns = [name for name in target.columns if name not in updates.columns]
    if newest_wins:
        lookup_columns.append("ultimaalteracao")
        latest_rows = resolve_by_version(
            target, updates, _KEYS, ["ultimaalteracao"], tie_break=["arrival_id"]
        )
    else:
        latest_rows = get_latest_per_key(updates, _KEYS, ["arrival_id"])
    upsert_rows = fill_missing_columns(latest_rows, target, updates, _KEYS)
    with size_shuffle_for_upsert(target, updates, _KEYS, lookup_columns):
        counts = run_concurrently(
            warehouse.spark,
            lambda: bronze.merge(upsert_rows),
            lambda: _quarantine_null_keys(batch, warehouse),
        )
    return UpsertReport(*counts)


def upsert_to_database(
    deliveries: DataFrame, database: Database, table: str, warehouse: Warehouse
) -> int:
    """Upsert the latest arrival per ticket into a relational bronze table in a single transaction.

    Returns the number of deliveries quarantined in ``keyless_deliveries`` for having a null ticket ID.
    """
    batch = _conform_to_bronze(deliveries)
    quarantined_count = _quarantine_null_keys(batch, warehouse)
    latest_rows = get_latest_per_key(drop_null_keys(batch), _KEYS, ["arrival_id"]).drop(
        *schemas.DELIVERY.names
    )
    database.create_if_absent(table, schemas.BRONZE, schemas.TICKET_KEY)
    database.upsert(table, latest_rows, schemas.TICKET_KEY)
    return quarantined_count


def sync_by_cursor(
    deliveries: DataFrame, warehouse: Warehouse, lookback: timedelta = DAY
) -> DataFrame:
    """Incrementally load the days of deliveries not yet in ``cursor_log`` and return the updated log.

    The cursor is a high-water mark: the latest modification time loaded so far. Each daily run loads
    deliveries modified at or after the cursor minus ``lookback``. A day's latest change is either loaded
    or older than the cursor, so the cursor is a running maximum and any number of days can be
    backfilled in one pass. The cursor is stored in the log, which is written after the data.
    Only pass complete days.
    """
    bronze = warehouse.bronze()
    cursor_log = warehouse.table("cursor_log", CURSOR_LOG_SCHEMA, ["load_date"])
    pending = deliveries.withColumn("load_date", F.col("received_at").cast("date"))
    if cursor_log.is_new():
        cursor = _get_initial_cursor(warehouse, cursor_log)
    else:
        last_load_date, cursor = (
            cursor_log.read().agg(F.max("load_date"), F.max("cursor_after")).first()
        )
        pending = pending.filter(F.col("load_date") > last_load_date)

    changed_at = F.when(F.col(schemas.TICKET_KEY).isNotNull(), F.col("ultimaalteracao"))
    # A single-partition window is safe here because there is only one row per day.
    prior_days_window = (
        Window.partitionBy(F.lit(0))
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursors = materialize(
        pending.groupBy("load_date")
        .agg(F.max(changed_at).alias("newest"))
        .withColumn(
            "cursor_before",
            F.greatest(
                timestamp_literal(cursor), F.max("newest").over(prior_days_window)
            ),
        )
        .selectExpr(
            "load_date",
            "cursor_before",
            "greatest(cursor_before, newest) AS cursor_after",
        )
    )
    should_load = changed_at >= F.coalesce(
        F.col("cursor_before") - interval_literal(lookback), changed_at
    )
    flagged = lookup_join(pending, cursors, ["load_date"], ["arrival_id"]).withColumn(
        "taken", should_load.eqNullSafe(True)
    )

    updates = flagged.filter("taken").select(*deliveries.columns, "load_date")
    with tasks_sized_for(pending):
        bronze.merge(
            resolve_by_arrival(
                bronze.read(), updates, _KEYS, ["load_date", "arrival_id"]
            )
        )
        cursor_log.append(_aggregate_run_stats(flagged, cursors.columns))
    return cursor_log.read()


def _conform_to_bronze(deliveries: DataFrame) -> DataFrame:
    return conform_to_schema(
        normalize_missing(deliveries), schemas.BRONZE, carry=schemas.DELIVERY.names
    )


def _quarantine_null_keys(batch: DataFrame, warehouse: Warehouse) -> int:
    null_key_rows = batch.filter(f"{schemas.TICKET_KEY} IS NULL").to(
        schemas.TICKET_UPDATES
    )
    return warehouse.set_aside("keyless_deliveries", null_key_rows, ["arrival_id"])


def _aggregate_run_stats(flagged: DataFrame, run_columns: Sequence[str]) -> DataFrame:
    return flagged.groupBy(*run_columns).agg(
        F.expr("count_if(taken) AS rows_taken"),
        F.expr(
            f"count(DISTINCT IF(taken, {schemas.TICKET_KEY}, NULL)) AS tickets_taken"
        ),
        F.expr("count_if(NOT taken) AS rows_skipped"),
    )


def _get_initial_cursor(warehouse: Warehouse, cursor_log: Table) -> datetime | None:
    """Return the latest modification time in bronze before the first run.

    The bronze version is recorded first. Otherwise, a run that fails between writing the data and
    writing the log would restart from a cursor already advanced by its own writes.
    """
    bronze = warehouse.bronze()
    if "bronze_version" not in cursor_log.version().notes:
        cursor_log.publish([], bronze_version=bronze.version().number)
    initial_version = bronze.version(cursor_log.version().notes["bronze_version"])
    return bronze.read(initial_version).agg(F.max("ultimaalteracao")).first()[0]
