"""Staging: flatten and type-cast raw ticket records, then validate them against the bronze schema."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketlake import schemas
from ticketlake.concurrency import run_concurrently
from ticketlake.helpdesk import SOURCE_TAG
from ticketlake.operators import normalize
from ticketlake.operators.constraints import conform_to_schema, find_violations
from ticketlake.warehouse import Warehouse

KEY_RENAME = {"id": schemas.TICKET_KEY}
TIME_COLUMNS = [
    field.name for field in schemas.BRONZE if field.dataType == schemas.TIME
]
# Two ID columns are stored as strings in bronze but must still be valid integers.
INTEGER_COLUMNS = [
    field.name
    for field in schemas.BRONZE
    if field.dataType in (schemas.INT, schemas.LONG) or field.name.endswith("_id")
]
# Maximum size of a TEXT column in the relational copy of bronze.
MAX_TEXT_BYTES = 65_535


@dataclasses.dataclass(frozen=True)
class Conversion:
    """Source tag for staged rows and a fallback Spark datetime pattern for non-ISO 8601 timestamps."""

    source_tag: str = SOURCE_TAG
    time_format: str | None = None


def normalize_tickets(raw: DataFrame, options: Conversion = Conversion()) -> DataFrame:
    """Flatten structs, rename the key, cast integers and timestamps, serialize arrays to JSON and tag the source."""
    return (
        raw.transform(normalize.flatten_structs)
        .transform(normalize.rename_if_present, KEY_RENAME)
        .transform(normalize.coerce_integers, INTEGER_COLUMNS)
        .transform(normalize.coerce_timestamps, TIME_COLUMNS, options.time_format)
        .transform(normalize.nested_to_text)
        .transform(normalize.tag_source, "tipo_origem", options.source_tag)
    )


def stage_tickets(raw: DataFrame, options: Conversion = Conversion()) -> DataFrame:
    """Normalize records and add a ``violations`` column of failed bronze constraints (null for valid rows)."""
    staged = normalize_tickets(raw, options)
    violations = find_violations(
        staged.schema, schemas.BRONZE, [schemas.TICKET_KEY], MAX_TEXT_BYTES
    )
    return staged.withColumn("violations", violations)


def get_valid_rows(
    staged: DataFrame,
    passthrough_columns: Sequence[str] = tuple(schemas.DELIVERY.names),
) -> DataFrame:
    """Return rows without violations, conformed to the bronze schema, with ``passthrough_columns`` first."""
    return conform_to_schema(
        staged.filter("violations IS NULL").drop("violations"),
        schemas.BRONZE,
        passthrough_columns,
    )


def quarantine_violations(staged: DataFrame, warehouse: Warehouse) -> int:
    """Write rows that violate bronze constraints to ``rejected_records``, preserving all columns."""
    return warehouse.set_aside(
        "rejected_records", staged.filter("violations IS NOT NULL"), ["arrival_id"]
    )


def write_staging(
    raw: DataFrame, warehouse: Warehouse, options: Conversion = Conversion()
) -> DataFrame:
    """Split deliveries into ``staging`` and ``rejected_records``, and return one row per violation."""
    staged = stage_tickets(raw, options)
    valid_rows = get_valid_rows(staged)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("staging", valid_rows),
        lambda: quarantine_violations(staged, warehouse),
    )
    return warehouse.read("rejected_records").selectExpr(
        "arrival_id", "inline(violations)"
    )
