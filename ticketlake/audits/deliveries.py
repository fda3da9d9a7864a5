"""Read-only audits of how a batch of typed ticket updates affects bronze."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.functions.clock import elapsed
from ticketlake.functions.columns import quote, sql_string
from ticketlake.operators.merge import diff_columns, resolve_by_arrival
from ticketlake.operators.ordered import (
    SlicedWindow,
    WindowFunction,
    last_before,
    max_before,
    next_value,
)
from ticketlake.plans.history import union_bronze_and_deliveries
from ticketlake.plans.upserts import drop_null_keys
from ticketlake.schemas import TICKET_KEY

FEED_KEYS = (TICKET_KEY, "solicitante_id", "responsavel_id", "unidade_id")

_SKETCH_GROUPS = 512


def upsert_stats(bronze_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count upsert outcomes per load date, as if updates were applied one at a time in arrival order.

    ``affected_rows`` follows MariaDB semantics: 1 per insert, 2 per update, 0 per unchanged row. Rows are
    compared by a 128-bit hash, so 16 bytes are shuffled instead of the full ticket.
    """
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in schemas.BRONZE.names)
    row_hash = F.expr(f"struct(xxhash64(1, {hash_inputs}), xxhash64(2, {hash_inputs}))")
    dated_df = updates_df.withColumn("load_date", F.col("received_at").cast("date"))
    history_df = _with_running_values(
        bronze_df.withColumn("digest", row_hash),
        dated_df.withColumn("digest", row_hash),
        ["digest", "load_date"],
        current=last_before(F.col("digest")),
    )
    outcome_sql = "CASE WHEN current IS NULL THEN 'inserted' WHEN current = digest THEN 'unchanged' ELSE 'updated' END"
    rejected_df = dated_df.filter(f"{TICKET_KEY} IS NULL").selectExpr(
        "load_date", "'rejected' AS outcome"
    )
    outcomes = ("inserted", "updated", "unchanged", "rejected")
    return (
        history_df.selectExpr("load_date", f"{outcome_sql} AS outcome")
        .unionByName(rejected_df)
        .groupBy("load_date")
        .agg(
            *[F.expr(f"count_if(outcome = '{name}') AS n_{name}") for name in outcomes]
        )
        .withColumn("affected_rows", F.expr("n_inserted + 2 * n_updated"))
    )


def stale_arrivals(bronze_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return updates older than a previously seen version. Those flagged ``is_last`` persist in bronze."""
    modified_at = F.col("ultimaalteracao")
    max_modified_at = F.col("newest_known")
    history_df = _with_running_values(
        bronze_df,
        updates_df,
        ["ultimaalteracao"],
        newest_known=max_before(modified_at),
        successor=next_value(F.col(TICKET_KEY)),
    )
    return history_df.filter(modified_at < max_modified_at).select(
        "arrival_id",
        TICKET_KEY,
        modified_at,
        max_modified_at,
        elapsed(modified_at, max_modified_at).alias("seconds_behind"),
        F.isnull("successor").alias("is_last"),
    )


def change_feed(bronze_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return an upsert's change feed: inserted tickets, and each changed column's old and new values as strings."""
    return diff_columns(
        bronze_df,
        resolve_by_arrival(
            bronze_df, drop_null_keys(updates_df), [TICKET_KEY], ["arrival_id"]
        ),
        TICKET_KEY,
    )


def find_hot_keys(
    updates_df: DataFrame,
    columns: Sequence[str] = FEED_KEYS,
    min_fraction: float = 0.01,
) -> DataFrame:
    """Return every key found in at least ``min_fraction`` of the rows, and none found in under half that.

    A single pass builds one frequent-items sketch per column for each of a fixed number of partition
    groups, then sums their top-k counts. The error from sketching and top-k truncation stays below a
    quarter of ``min_fraction``, and the threshold is set midway between the two bounds.
    """
    top_k = math.ceil(8 / min_fraction)
    max_items_tracked = math.ceil(32 / min_fraction)
    sketches_sql = ", ".join(
        f"{sql_string(name)}, approx_top_k({quote(name)}, {top_k}, {max_items_tracked})"
        for name in columns
    )
    total_rows = updates_df.agg(F.count("*")).scalar()
    return (
        updates_df.groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(F.expr(f"map({sketches_sql}) AS sketches"))
        .selectExpr("explode_outer(sketches) AS (column_name, frequent)")
        .selectExpr("column_name", "inline(frequent) AS (key_value, rows)")
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("estimated_rows"))
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= total_rows * 0.75 * min_fraction)
        )
    )


def _with_running_values(
    bronze_df: DataFrame,
    updates_df: DataFrame,
    columns: Sequence[str],
    **window_functions: WindowFunction,
) -> DataFrame:
    """Return updates with non-null keys, adding window columns computed over each ticket's bronze row and updates."""
    history_df = union_bronze_and_deliveries(
        bronze_df, drop_null_keys(updates_df), columns
    )
    ticket_window = SlicedWindow(
        history_df, [TICKET_KEY], F.coalesce("arrival_id", F.lit(-(2**63)))
    )
    return ticket_window.scan(history_df, ["arrival_id"], **window_functions).filter(
        "arrival_id IS NOT NULL"
    )
