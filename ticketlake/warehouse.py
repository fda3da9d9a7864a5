"""Access to the warehouse directory where jobs store their tables."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake import schemas
from ticketlake.scratch import new_scratch_path
from ticketlake.sinks.table import Table


class Warehouse:
    """Named tables under a ``root`` path accessible to all executors. Tables are created on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        initial: str | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name)).create_if_absent(
            schema, keys, initial
        )

    def bronze(self, initial: str | None = None) -> Table:
        """Return the table of each ticket's latest state, optionally seeded from existing Parquet data."""
        return self.table("bronze", schemas.BRONZE, [schemas.TICKET_KEY], initial)

    def silver(self) -> Table:
        """Return the ticket-by-supporter fact table. Merges replace all rows for a ticket together."""
        return self.table("silver", schemas.SILVER, [schemas.TICKET_KEY])

    def people(self, initial: str | None = None) -> Table:
        """Return the people dimension, optionally seeded from Parquet data. Merges replace a person's rows together."""
        return self.table("people", schemas.PEOPLE, ["id_pessoa"], initial)

    def read(self, name: str) -> DataFrame:
        return Table(self.spark, self.path(name)).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def derive(
        self, name: str, query: str, sources: Sequence[str] = ("bronze", "silver")
    ) -> DataFrame:
        """Materialize a Spark SQL query as a table, registering ``sources`` as temp views of the same names.

        The query's schema overwrites the table's. Raises ``ValueError`` if the table is managed by a job.
        """
        for source in sources:
            self.read(source).createOrReplaceTempView(source)
        table = Table(self.spark, self.path(name))
        result = self.spark.sql(query)
        if (
            table.exists()
            and "derived" not in table.version().notes
            and not table.is_new()
        ):
            raise ValueError(f"{name} is kept by a job and cannot be derived")
        table.create_if_absent(result.schema).redefine(result, derived=True)
        return table.read()

    def set_aside(self, name: str, df: DataFrame, keys: Sequence[str]) -> int:
        """Upsert rows into a quarantine table and return their count. Merging by key makes reruns idempotent."""
        return self.table(name, df.schema, keys).merge(df)
