"""Load input tables from a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake import schemas
from ticketlake.sinks.table import Table

INPUT_SCHEMAS = {
    "bronze_tickets": schemas.BRONZE,
    "people": schemas.PEOPLE,
    "ticket_pages": schemas.PAGES,
    "raw_tickets": schemas.RAW_TICKETS,
    "ticket_updates": schemas.TICKET_UPDATES,
    "ticket_patches": schemas.TICKET_PATCHES,
    "people_changes": schemas.PEOPLE_CHANGES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table. The explicit schema avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several input tables in the given order."""
    return [load_table(spark, data_dir, name) for name in names]


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a warehouse table or plain Parquet and conform it to ``schema``. A missing column raises an error."""
    table = Table(spark, path)
    return (
        (table.read() if table.exists() else spark.read.parquet(path))
        .select(*schema.names)
        .to(schema)
    )
