"""Entry points that run each audit against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.audits import deliveries, ingestion, people, tickets
from ticketlake.sources.tables import load_table, load_tables


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each column that lenient casts convert to null."""
    return ingestion.coercion_failures(load_table(spark, data_dir, "raw_tickets"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field sent by the source service and whether bronze has a matching column."""
    return ingestion.schema_drift(load_table(spark, data_dir, "ticket_pages"))


def tickets_gone_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze tickets missing from every full extract."""
    return ingestion.tickets_gone_upstream(
        *load_tables(spark, data_dir, "ticket_pages", "bronze_tickets")
    )


def upsert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged and rejected ticket updates per day."""
    return deliveries.upsert_stats(
        *load_tables(spark, data_dir, "bronze_tickets", "ticket_updates")
    )


def stale_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order ticket updates that overwrite a newer version under last-write-wins."""
    return deliveries.stale_arrivals(
        *load_tables(spark, data_dir, "bronze_tickets", "ticket_updates")
    )


def bronze_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and column-level changes that the updates make to bronze."""
    return deliveries.change_feed(
        *load_tables(spark, data_dir, "bronze_tickets", "ticket_updates")
    )


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket, person and unit IDs that appear in roughly 1% or more of ticket updates."""
    return deliveries.find_hot_keys(load_table(spark, data_dir, "ticket_updates"))


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze tickets with invalid timestamps or statuses."""
    return tickets.lifecycle_violations(load_table(spark, data_dir, "bronze_tickets"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver keys that would violate the primary key constraint, with the cause."""
    return tickets.find_duplicate_fact_keys(
        *load_tables(spark, data_dir, "bronze_tickets", "people")
    )


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze tickets excluded from silver, with the reason."""
    return tickets.exclusion_audit(
        *load_tables(spark, data_dir, "bronze_tickets", "people")
    )


def people_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people missing from the people dimension, with a suggested name."""
    return people.lookup_gaps(*load_tables(spark, data_dir, "bronze_tickets", "people"))


def people_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ID pairs in the people dimension whose names are within edit distance 1."""
    return people.find_duplicate_people(load_table(spark, data_dir, "people"))
