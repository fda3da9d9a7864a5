"""Queries that replay a data directory's tables through the streaming jobs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake.plans.fact import BRONZE_COLUMNS_USED
from ticketlake.plans.folder import create_bronze_warehouse, create_silver_warehouse
from ticketlake.sources.tables import INPUT_SCHEMAS, load_table, table_path
from ticketlake.streaming import activity, layers
from ticketlake.streaming.runtime import replay_parquet_as_stream
from ticketlake.warehouse import Warehouse


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress of each sync after ingesting all of its pages."""
    warehouse = Warehouse.scratch(spark)
    layers.ingest_pages(
        _replay_table(spark, data_dir, "ticket_pages"), warehouse
    ).awaitTermination()
    return warehouse.read("sync_progress")


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after upserting the stream of raw records."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    layers.upsert_bronze(
        _replay_table(spark, data_dir, "raw_tickets"), warehouse
    ).awaitTermination()
    return warehouse.bronze().read()


def stream_silver_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after applying the stream of ticket updates."""
    warehouse = create_silver_warehouse(spark, data_dir)
    updates = _replay_ticket_updates(
        spark, data_dir, [*BRONZE_COLUMNS_USED, "arrival_id"]
    )
    layers.maintain_silver(
        updates, load_table(spark, data_dir, "people"), warehouse
    ).awaitTermination()
    return warehouse.silver().read()


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated log of ticket versions."""
    warehouse = Warehouse.scratch(spark)
    activity.log_versions(
        _replay_ticket_updates(spark, data_dir, activity.VERSION_COLUMNS), warehouse
    ).awaitTermination()
    return warehouse.read("ticket_versions")


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket change counts per hour and department, with late arrivals counted separately."""
    warehouse = Warehouse.scratch(spark)
    activity.count_hourly(
        _replay_ticket_updates(spark, data_dir, activity.HOURLY_COLUMNS), warehouse
    ).awaitTermination()
    return warehouse.read("hourly_activity")


def stream_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open ticket backlog per assignee and status."""
    warehouse = Warehouse.scratch(spark)
    updates = _replay_ticket_updates(spark, data_dir, activity.BOARD_COLUMNS)
    activity.maintain_board(
        updates, load_table(spark, data_dir, "bronze_tickets"), warehouse
    ).awaitTermination()
    return warehouse.read("open_board")


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions for each assignee."""
    warehouse = Warehouse.scratch(spark)
    activity.maintain_sessions(
        _replay_ticket_updates(spark, data_dir, activity.SESSION_COLUMNS), warehouse
    ).awaitTermination()
    return warehouse.read("work_sessions")


def stream_unanswered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with no first response within four hours."""
    warehouse = Warehouse.scratch(spark)
    activity.raise_alerts(
        _replay_ticket_updates(spark, data_dir, activity.ALERT_COLUMNS), warehouse
    ).awaitTermination()
    return warehouse.read("unanswered_alerts")


def _replay_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    full_schema = INPUT_SCHEMAS[name]
    schema = StructType(
        [full_schema[column] for column in columns or full_schema.names]
    )
    return replay_parquet_as_stream(spark, table_path(data_dir, name), schema)


def _replay_ticket_updates(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return _replay_table(spark, data_dir, "ticket_updates", columns)
