"""Helpers for running jobs against the tables in a data directory, which is never modified."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.plans import fact, silver
from ticketlake.sources.tables import load_tables, table_path
from ticketlake.warehouse import Warehouse


def create_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose bronze table is seeded from ``bronze_tickets`` in ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze(initial=table_path(data_dir, "bronze_tickets"))
    return warehouse


def create_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose silver table is built from the tickets and people in ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    silver.refresh_silver(
        *load_tables(spark, data_dir, "bronze_tickets", "people"), warehouse
    )
    return warehouse


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows without materializing them, so reports benefit from column pruning."""
    return fact.silver_rows(*load_tables(spark, data_dir, "bronze_tickets", "people"))
