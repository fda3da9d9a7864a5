"""Streaming views of ticket updates that tolerate late events, duplicates and out-of-order batches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake import schemas
from ticketlake.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    interval_literal,
    timestamp_literal,
    period_index,
)
from ticketlake.helpdesk import is_done, is_open
from ticketlake.operators.joins import lookup_join, prefilter_by_keys
from ticketlake.operators.merge import (
    resolve_by_version,
    upsert_rows,
    size_shuffle_for_upsert,
)
from ticketlake.operators.ordered import SlicedWindow, last_before
from ticketlake.plans.upserts import drop_null_keys
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize, materialize_with_metrics
from ticketlake.streaming.runtime import (
    append_batch_idempotently,
    get_new_records,
    start,
)
from ticketlake.warehouse import Warehouse

VERSION_COLUMNS = [TICKET_KEY, "ultimaalteracao", "situacao", "responsavel_id"]
HOURLY_COLUMNS = ["received_at", "ultimaalteracao", "departamento_id", "situacao"]
BOARD_COLUMNS = [*VERSION_COLUMNS, "aberto", "arrival_id"]
SESSION_COLUMNS = ["responsavel_id", TICKET_KEY, "ultimaalteracao"]
ALERT_COLUMNS = [TICKET_KEY, "received_at", "aberto", "primeirainteracao"]

_BOARD_KEYS = ["responsavel_id", "situacao"]
_SESSIONS_SCHEMA = schemas.struct(
    responsavel_id=schemas.LONG,
    session_start=schemas.TIME,
    session_end=schemas.TIME,
    n_changes=schemas.LONG,
    n_tickets=schemas.LONG,
)
_ALERTS_SCHEMA = schemas.struct(
    id_chamado=schemas.LONG, due_at=schemas.TIME, answered_at=schemas.TIME
)


def log_versions(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append ticket versions to ``ticket_versions``, deduplicating redelivered versions."""
    versions = updates.dropna(subset=[TICKET_KEY, "ultimaalteracao"]).select(
        *VERSION_COLUMNS
    )
    version_log = warehouse.table("ticket_versions", versions.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(
            version_log,
            get_new_records(batch, version_log, "ultimaalteracao"),
            batch_id,
        )

    return start(versions, process_batch, warehouse, "versions", every)


def count_hourly(
    updates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    late_after: timedelta = DAY,
) -> StreamingQuery:
    """Maintain ``hourly_activity``: update counts per department and event hour, counting late updates separately."""
    changed_at = F.col("ultimaalteracao")
    is_late = F.col("received_at") - changed_at > interval_literal(late_after)
    counts = (
        updates.filter(changed_at.isNotNull())
        .groupBy(floor_time(changed_at, HOUR).alias("hour_start"), "departamento_id")
        .agg(
            F.count_if(~is_late).alias("n_on_time"),
            F.count_if(is_late).alias("n_late"),
            F.count_if(~is_late & is_done()).alias("n_done"),
        )
    )
    table = warehouse.table(
        "hourly_activity", counts.schema, ["hour_start", "departamento_id"]
    )
    return start(
        counts, lambda batch, _: table.merge(batch), warehouse, "hourly", every
    )


def maintain_board(
    updates: DataFrame,
    bronze: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``open_board``: open tickets per assignee and status, based on each ticket's latest version.

    A minimum cannot be retracted when its ticket leaves a group, so every group that a batch's tickets leave
    or enter is recomputed from ``ticket_states``, a narrow projection of bronze. The state table is written
    after the board so that a retried batch can still identify its tickets' previous groups.
    """
    valid_updates = drop_null_keys(updates).select(*BOARD_COLUMNS)
    states = warehouse.table("ticket_states", valid_updates.schema, [TICKET_KEY])
    board = warehouse.table(
        "open_board", _aggregate_board(states.read()).schema, _BOARD_KEYS
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        stored = states.read()
        group_key = F.struct(*_BOARD_KEYS).alias("group")
        upserts = resolve_by_version(
            stored, batch, [TICKET_KEY], ["ultimaalteracao", "arrival_id"]
        )
        with size_shuffle_for_upsert(
            stored, batch, [TICKET_KEY], ["ultimaalteracao", "arrival_id"]
        ):
            upserts = materialize(upserts, warehouse.spark)
        replaced = prefilter_by_keys(stored, upserts, [TICKET_KEY]).join(
            upserts, TICKET_KEY, "left_semi"
        )
        affected_groups = materialize(
            replaced.unionByName(upserts).filter(is_open()).select(group_key).distinct()
        )
        open_tickets = stored.filter(is_open()).select("*", group_key)
        affected_tickets = lookup_join(
            open_tickets, affected_groups, ["group"], [TICKET_KEY], "left_semi"
        )
        board.merge(
            _aggregate_board(
                upsert_rows(affected_tickets.drop("group"), upserts, [TICKET_KEY])
            ),
            affected_groups.select("group.*"),
        )
        states.merge(upserts)

    if states.is_new():
        board.replace(_aggregate_board(bronze))
        states.replace(
            bronze.withColumn("arrival_id", F.lit(None).cast("long")).select(
                *BOARD_COLUMNS
            )
        )
    return start(valid_updates, process_batch, warehouse, "board", every)


def _aggregate_board(tickets: DataFrame) -> DataFrame:
    groups = tickets.filter(is_open()).groupBy(*_BOARD_KEYS)
    return groups.agg(
        F.expr("count(*) AS n_tickets"), F.expr("min(aberto) AS oldest_opened")
    )


def _sessionize(
    change_log: DataFrame, time_ranges: DataFrame, gap: timedelta
) -> DataFrame:
    """Group the changes in each assignee's time range into sessions, split on inactivity longer than ``gap``."""
    joined = lookup_join(
        change_log, time_ranges, ["responsavel_id"], SESSION_COLUMNS, "inner"
    )
    changes = joined.filter("ultimaalteracao BETWEEN since AND until").select(
        *SESSION_COLUMNS
    )
    changed_at = F.col("ultimaalteracao")
    order_cols = ["ultimaalteracao", TICKET_KEY]
    assignee_window = SlicedWindow(
        change_log, ["responsavel_id"], period_index(changed_at)
    )
    session_start = F.when(
        F.isnull("previous") | (changed_at - F.col("previous") > interval_literal(gap)),
        changed_at,
    )
    with_previous = assignee_window.scan(
        changes, order_cols, previous=last_before(changed_at)
    )
    return (
        assignee_window.scan(
            with_previous, order_cols, last_opening=last_before(session_start)
        )
        .groupBy(
            "responsavel_id",
            F.coalesce(session_start, "last_opening").alias("session_start"),
        )
        .agg(
            F.expr("max(ultimaalteracao) AS session_end"),
            F.expr("count(*) AS n_changes"),
            F.expr(f"count(DISTINCT {TICKET_KEY}) AS n_tickets"),
        )
    )


def maintain_sessions(
    updates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = HOUR / 2,
) -> StreamingQuery:
    """Maintain ``work_sessions``. A late-arriving change may extend an existing session or merge two.

    Each batch reopens the stored sessions within ``gap`` of the time range of an assignee's new changes, and
    recomputes the combined range from the change log. The log is written last so that the changes of an
    interrupted batch are still treated as new on retry.
    """
    changes = updates.dropna(subset=SESSION_COLUMNS).select(*SESSION_COLUMNS)
    change_log = warehouse.table("assignee_changes", changes.schema)
    sessions = warehouse.table(
        "work_sessions", _SESSIONS_SCHEMA, ["responsavel_id", "session_start"]
    )

    def get_time_ranges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.groupBy("responsavel_id").agg(
            F.min(start_col).alias("since"), F.max(end_col).alias("until")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_changes = materialize(get_new_records(batch, change_log, "ultimaalteracao"))
        batch_ranges = get_time_ranges(
            new_changes, "ultimaalteracao", "ultimaalteracao"
        )
        reopened = lookup_join(
            sessions.read(),
            batch_ranges,
            ["responsavel_id"],
            ["session_start"],
            "inner",
        ).filter(
            (F.expr("since - session_end") <= interval_literal(gap))
            & (F.expr("session_start - until") <= interval_literal(gap))
        )
        ranges = batch_ranges.union(
            reopened.select("responsavel_id", "session_start", "session_end")
        )
        rebuild_ranges, metrics = materialize_with_metrics(
            get_time_ranges(ranges, "since", "until"), "min(since) AS since"
        )
        recent = (
            change_log.read()
            .filter(F.col("ultimaalteracao") >= timestamp_literal(metrics["since"]))
            .union(new_changes)
        )
        sessions.merge(_sessionize(recent, rebuild_ranges, gap), deleted=reopened)
        append_batch_idempotently(change_log, new_changes, batch_id)

    return start(changes, process_batch, warehouse, "sessions", every)


def raise_alerts(
    updates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    response_sla: timedelta = 4 * HOUR,
) -> StreamingQuery:
    """Maintain ``unanswered_alerts``: tickets with no first response within ``response_sla`` of opening.

    The watermark is the latest ``received_at`` seen so far. Tickets that are not yet due are held in
    ``pending_alerts`` and trigger an alert once the watermark passes their deadline, even without further
    updates. An update showing an on-time response retracts the alert.
    """
    tickets = updates.groupBy(TICKET_KEY).agg(
        (F.min("aberto") + interval_literal(response_sla)).alias("due_at"),
        F.min("primeirainteracao").alias("answered_at"),
        F.max("received_at").alias("received_at"),
    )
    alerts = warehouse.table("unanswered_alerts", _ALERTS_SCHEMA, [TICKET_KEY])
    pending = warehouse.table("pending_alerts", _ALERTS_SCHEMA)

    def process_batch(batch: DataFrame, _: int) -> None:
        materialized, metrics = materialize_with_metrics(
            batch, "max(received_at) AS received_at", spark=warehouse.spark
        )
        changes = drop_null_keys(materialized)
        previous_watermark = datetime.fromisoformat(
            pending.version().notes.get("clock", datetime.min.isoformat())
        )
        watermark = max(
            previous_watermark, metrics["received_at"] or previous_watermark
        )

        unanswered = upsert_rows(pending.read(), changes, [TICKET_KEY]).filter(
            "answered_at IS NULL OR answered_at > due_at"
        )
        is_overdue = F.col("due_at") < timestamp_literal(watermark)
        alerts.merge(unanswered.filter(is_overdue), deleted=changes)
        pending.replace(unanswered.filter(~is_overdue), clock=watermark.isoformat())

    return start(tickets, process_batch, warehouse, "alerts", every)
