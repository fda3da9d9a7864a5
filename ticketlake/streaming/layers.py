"""Streaming jobs for the landing, bronze and silver layers. Batches may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake import schemas
from ticketlake.concurrency import run_concurrently
from ticketlake.operators.joins import lookup_join
from ticketlake.operators.merge import (
    get_latest_per_key,
    resolve_by_version,
    size_shuffle_for_upsert,
)
from ticketlake.operators.ordered import max_before
from ticketlake.operators.skew import repartition_small_scan
from ticketlake.plans import staging
from ticketlake.plans.fact import BRONZE_COLUMNS_USED, SilverRules
from ticketlake.plans.silver import replace_tickets
from ticketlake.plans.staging import Conversion
from ticketlake.plans.upserts import drop_null_keys
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize, materialize_with_metrics
from ticketlake.sources import pages as paging
from ticketlake.sources.records import TICKETS
from ticketlake.streaming.runtime import append_batch_idempotently, start
from ticketlake.warehouse import Warehouse

_APPLIED_ARRIVALS_SCHEMA = schemas.struct(
    id_chamado=schemas.LONG, arrival_id=schemas.LONG
)


def ingest_pages(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append a page's records to ``released_records`` once it and all earlier pages of its sync are accepted.

    Pages are buffered in ``arrived_pages`` rather than operator state, where a long sync missing its
    first page would accumulate in one task. A page is released in the batch that completes the sequence
    up to that page. ``sync_progress`` tracks the status of each sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = paging.parse_pages(repartition_small_scan(batch_df), TICKETS)
        parsed = parsed.selectExpr(
            "*", f"{batch_id}L AS batch_id", "monotonically_increasing_id() AS copy_id"
        )
        pages_table = warehouse.table("arrived_pages", parsed.schema)
        append_batch_idempotently(pages_table, parsed, batch_id)
        min_sync_id = (
            pages_table.read()
            .filter(f"batch_id = {batch_id}")
            .agg(F.min("sync_id"))
            .first()[0]
        )
        # Sync ids increase over time, so this filter skips most of the table's files.
        arrived_pages = pages_table.read().filter(F.col("sync_id") >= min_sync_id)

        page_statuses, metrics = materialize_with_metrics(
            _mark_releasable_pages(arrived_pages, batch_id),
            f"coalesce(min(IF(is_due, batch_id, NULL)), {batch_id}) AS oldest",
        )
        candidate_pages = arrived_pages.filter(f"batch_id >= {metrics['oldest']}")
        released_pages = candidate_pages.join(
            page_statuses.filter("is_due"), ["batch_id", "copy_id"], "left_semi"
        )
        records = TICKETS.unpack(
            released_pages.selectExpr(
                *paging.PAGE_KEY, "posexplode(records) AS (pos, record)"
            )
        )
        append_batch_idempotently(
            warehouse.table("released_records", records.schema), records, batch_id
        )

        progress = _summarize_sync_progress(page_statuses)
        warehouse.table("sync_progress", progress.schema, ["sync_id"]).merge(progress)

    return start(pages, process_batch, warehouse, "pages", every)


def upsert_bronze(
    raw_tickets: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    conversion: Conversion = Conversion(),
) -> StreamingQuery:
    """Upsert the latest valid record for each ticket into bronze, ordered by ``arrival_id``.

    ``applied_arrivals`` tracks that id so a late batch cannot overwrite a ticket with stale data.
    Records that do not conform to the bronze schema are quarantined in ``rejected_records`` instead.
    """
    bronze = warehouse.bronze()
    arrivals_table = warehouse.table(
        "applied_arrivals", _APPLIED_ARRIVALS_SCHEMA, [TICKET_KEY]
    )

    def upsert_valid_rows(batch_df: DataFrame) -> None:
        applied_arrivals = arrivals_table.read()
        with size_shuffle_for_upsert(
            applied_arrivals, batch_df, [TICKET_KEY], ["arrival_id"]
        ):
            latest = materialize(
                resolve_by_version(
                    applied_arrivals,
                    staging.get_valid_rows(batch_df),
                    [TICKET_KEY],
                    ["arrival_id"],
                )
            )
        bronze.merge(latest.drop(*schemas.DELIVERY.names))
        arrivals_table.merge(latest.select(TICKET_KEY, "arrival_id"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_valid_rows(batch_df),
            lambda: staging.quarantine_violations(batch_df, warehouse),
        )

    return start(
        staging.stage_tickets(raw_tickets, conversion),
        process_batch,
        warehouse,
        "bronze",
        every,
    )


def maintain_silver(
    updates: DataFrame,
    people: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: SilverRules = SilverRules(),
) -> StreamingQuery:
    """Replace each updated ticket's silver rows with those derived from its latest arrival.

    The only per-ticket state is the latest ``arrival_id``, stored in ``silver_arrivals``.
    """
    arrivals_table = warehouse.table(
        "silver_arrivals", _APPLIED_ARRIVALS_SCHEMA, [TICKET_KEY]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        applied_arrivals = arrivals_table.read()
        with size_shuffle_for_upsert(
            applied_arrivals, batch_df, [TICKET_KEY], ["arrival_id"]
        ):
            latest = materialize(
                resolve_by_version(
                    applied_arrivals, batch_df, [TICKET_KEY], ["arrival_id"]
                ),
                warehouse.spark,
            )
        replace_tickets(latest, people, warehouse, rules)
        arrivals_table.merge(latest.select(TICKET_KEY, "arrival_id"))

    return start(
        drop_null_keys(updates).select(*BRONZE_COLUMNS_USED, "arrival_id"),
        process_batch,
        warehouse,
        "silver",
        every,
    )


def _mark_releasable_pages(arrived_pages: DataFrame, batch_id: int) -> DataFrame:
    """Return the earliest copy of each page in the batch's syncs, with ``is_due`` flagging those to release now."""
    batch_sync_ids = (
        arrived_pages.filter(f"batch_id = {batch_id}").select("sync_id").distinct()
    )
    page_copies = lookup_join(
        arrived_pages.drop("records"),
        batch_sync_ids,
        ["sync_id"],
        ["copy_id"],
        "left_semi",
    )
    with_priority = page_copies.selectExpr("*", "-batch_id AS seniority")
    deduplicated = get_latest_per_key(
        with_priority, paging.PAGE_KEY, ["seniority", "copy_id"]
    )
    page_statuses = paging.judge_pages(
        deduplicated,
        page_copies,
        unblocked_in=max_before(F.expr("IF(page_no >= 0, batch_id, NULL)")),
    )
    return page_statuses.selectExpr(
        "*", f"accepted AND greatest(batch_id, unblocked_in) = {batch_id} AS is_due"
    )


def _summarize_sync_progress(page_statuses: DataFrame) -> DataFrame:
    return paging.summarize_syncs(page_statuses).selectExpr(
        "sync_id",
        "pages_accepted AS pages_released",
        "records_accepted AS records_released",
        "pages_stranded AS pages_held",
        "CASE end_state WHEN 'empty' THEN 'finished' WHEN 'missing' THEN 'waiting' ELSE 'failed' END AS sync_state",
    )
