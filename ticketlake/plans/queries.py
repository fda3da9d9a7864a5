"""Entry points that run the load jobs against the tables in a data directory.

Each job uses a new warehouse in the cluster's shared directory and never modifies its inputs.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.functions.coerce import whole_number
from ticketlake.operators.merge import get_latest_per_key, upsert
from ticketlake.operators.skew import tasks_sized_for
from ticketlake.plans import dimensions, fact, lists, silver, staging, upserts
from ticketlake.plans.folder import create_bronze_warehouse, create_silver_warehouse
from ticketlake.plans.history import TicketHistory
from ticketlake.plans.people import (
    join_departments_as_of,
    build_department_history,
    sync_people,
)
from ticketlake.sources.tables import load_table, load_tables, table_path
from ticketlake.warehouse import Warehouse

IN_PROGRESS_FILTERS = MappingProxyType({"situacao": 4, "limit": 5})
# The supporter field name as spelled in the legacy SQL statement that silver is migrated from.
MISSPELLED_PERSON_KEY = "pessapoiooa"


def normalize_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw records into typed staging rows."""
    return staging.normalize_tickets(
        load_table(spark, data_dir, "raw_tickets").drop("received_at")
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw records and return all violations of bronze's key, range and length constraints."""
    return staging.write_staging(
        load_table(spark, data_dir, "raw_tickets"), Warehouse.scratch(spark)
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after upserting the ticket updates, keeping each ticket's latest arrival."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    upserts.upsert_deliveries(load_table(spark, data_dir, "ticket_updates"), warehouse)
    return warehouse.bronze().read()


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after upserting the ticket updates, keeping each ticket's latest version by change time."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    upserts.upsert_deliveries(
        load_table(spark, data_dir, "ticket_updates"), warehouse, newest_wins=True
    )
    return warehouse.bronze().read()


def upsert_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after upserting the ticket patches, updating only the columns they contain."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    upserts.upsert_deliveries(load_table(spark, data_dir, "ticket_patches"), warehouse)
    return warehouse.bronze().read()


def incremental_cursor_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket updates in daily increments using a last-modified cursor, and return the load log."""
    return upserts.sync_by_cursor(
        load_table(spark, data_dir, "ticket_updates"),
        create_bronze_warehouse(spark, data_dir),
    )


def silver_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published silver table, with each ticket's people, their departments and its reference date."""
    return create_silver_warehouse(spark, data_dir).silver().read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate rows quarantined by the silver job, with their reasons."""
    quarantined = create_silver_warehouse(spark, data_dir).read("silver_quarantine")
    return quarantined.withColumn("reasons", F.array_join("reasons", ","))


def silver_fact_literal_path(
    spark: SparkSession, data_dir: str, person_key: str = MISSPELLED_PERSON_KEY
) -> DataFrame:
    """Build silver with supporters parsed from the ``person_key`` field, for comparison with a table being migrated."""
    rules = fact.SilverRules(supporters=lists.SupporterFormat(person_key))
    return fact.silver_rows(
        *load_tables(spark, data_dir, "bronze_tickets", "people"), rules
    )


def silver_strict_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing refresh of a published silver table and return a summary of the outcome."""
    warehouse = create_silver_warehouse(spark, data_dir)
    try:
        report = silver.refresh_silver(
            *load_tables(spark, data_dir, "bronze_tickets", "people"),
            warehouse,
            strict=True
        )
        replaced = True
    except silver.RefreshRefusedError as error:
        report, replaced = error.report, False
    duplicates = warehouse.read("silver_quarantine").filter(
        "array_contains(reasons, 'repeated_key')"
    )
    return duplicates.agg(
        F.lit(report.candidate_rows).cast("long").alias("candidate_rows"),
        F.count_distinct(schemas.FACT_KEY).alias("repeated_keys"),
        F.lit(report.overlong_rows).cast("long").alias("overlong_rows"),
        F.lit(replaced).alias("replaced"),
        F.lit(warehouse.silver().read().count()).cast("long").alias("table_rows"),
    )


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ticket updates to a published silver table and return the inserts, updates and deletes."""
    updates, people = load_tables(spark, data_dir, "ticket_updates", "people")
    deliveries = upserts.drop_null_keys(updates).select(
        *fact.BRONZE_COLUMNS_USED, "arrival_id"
    )
    tickets = get_latest_per_key(deliveries, [schemas.TICKET_KEY], ["arrival_id"])
    with tasks_sized_for(deliveries):
        return silver.update_silver(
            tickets, people, create_silver_warehouse(spark, data_dir)
        )


def silver_people_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the people change feed to a published silver table and return the inserts, updates and deletes."""
    warehouse = create_silver_warehouse(spark, data_dir)
    warehouse.people(initial=table_path(data_dir, "people"))
    _, changes = sync_people(
        *load_tables(spark, data_dir, "people_changes", "bronze_tickets"), warehouse
    )
    return changes


def departments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ticket updates, then look up each person's point-in-time and current department in a stored history."""
    people, changes = load_tables(spark, data_dir, "people", "people_changes")
    with tasks_sized_for(changes):
        history = Warehouse.scratch(spark).store(
            "department_history", build_department_history(people, changes)
        )
    bronze, updates = load_tables(spark, data_dir, "bronze_tickets", "ticket_updates")
    columns = [
        schemas.TICKET_KEY,
        "solicitante_id",
        "responsavel_id",
        "apoio",
        "aberto",
        "resolvido",
    ]
    deliveries = upserts.drop_null_keys(updates).select(*columns, "arrival_id")
    tickets = upsert(bronze.select(*columns), deliveries, columns[:1], ["arrival_id"])
    with tasks_sized_for(deliveries, bronze.select(*columns)):
        return join_departments_as_of(tickets, history)


def ticket_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct supporter entries for each ticket."""
    return lists.build_ticket_supporters(load_table(spark, data_dir, "bronze_tickets"))


def supporters_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's supporter entries, deduplicated ignoring case, accents and trailing spaces in names."""
    return lists.build_ticket_supporters(
        load_table(spark, data_dir, "bronze_tickets"),
        lists.SupporterFormat(collated=True),
    )


def repair_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the supporter lists to valid JSON."""
    return lists.migrate_supporter_text(
        load_table(spark, data_dir, "bronze_tickets"), Warehouse.scratch(spark)
    )


def ticket_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ticket-to-tag bridge table."""
    return Warehouse.scratch(spark).store(
        "ticket_tags",
        lists.build_ticket_tags(load_table(spark, data_dir, "bronze_tickets")),
    )


def ticket_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of units, departments and subjects with their current names."""
    members = dimensions.build_ticket_dimensions(
        load_table(spark, data_dir, "bronze_tickets")
    )
    return Warehouse.scratch(spark).store("ticket_dimensions", members)


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of validity periods for each ticket's status and assignee."""
    history = TicketHistory(
        *load_tables(spark, data_dir, "bronze_tickets", "ticket_updates")
    )
    return Warehouse.scratch(spark).store(
        "ticket_history", history.periods("situacao", "responsavel_id")
    )
