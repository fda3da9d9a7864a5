"""Helpers for building test tables and comparing query results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ticketlake.sources.tables import INPUT_SCHEMAS, table_path

NOON = datetime(2025, 1, 6, 12)


def create_arrow_table(
    schema: StructType, records: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with nulls."""
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def numbered(
    spark: SparkSession,
    output_dir: Path,
    schema: StructType,
    count: int,
    **column_exprs: str,
) -> DataFrame:
    """Write ``count`` generated rows to Parquet and read them back.

    ``column_exprs`` are SQL expressions over the row index ``n``. All other columns are null.
    """
    columns = [
        F.expr(column_exprs.get(field.name, "NULL"))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    spark.range(count, numPartitions=1).toDF("n").select(*columns).write.parquet(
        str(output_dir)
    )
    return spark.read.parquet(str(output_dir))


def rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected_rows = (df.selectExpr(*expressions) if expressions else df).collect()
    return sort_records(map(tuple, collected_rows))


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_page(
    sync_id: int,
    page_no: int,
    body: list | str | None,
    http_status: int | None = 200,
    filters: str | None = None,
) -> dict:
    """Build a raw API response row. A list ``body`` is serialized as the records of a well-formed page."""
    text = json.dumps({"data": body}) if isinstance(body, list) else body
    return dict(
        sync_id=sync_id,
        page_no=page_no,
        fetched_at=NOON,
        filters=filters,
        http_status=http_status,
        body=text,
    )


def make_delivery(arrival_id: int, ticket_id: int | None, **columns) -> dict:
    return {
        "arrival_id": arrival_id,
        "received_at": NOON,
        "id_chamado": ticket_id,
        **columns,
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def diff_against_sql(df: DataFrame, sql: str, data_dir: str) -> dict[str, list]:
    """Compare ``df`` with a DuckDB query and return up to three unmatched rows from each side.

    Return both column lists if the column names differ, or an empty dict if the results match.
    """
    expected = connect_duckdb(data_dir).sql(sql)
    if sorted(expected.columns) != sorted(df.columns):
        return {"spark": df.columns, "duckdb": expected.columns}
    spark_rows = Counter(
        tuple(_normalize_for_comparison(row[name]) for name in expected.columns)
        for row in df.collect()
    )
    duckdb_rows = Counter(
        tuple(map(_normalize_for_comparison, row)) for row in expected.fetchall()
    )
    return (
        {}
        if spark_rows == duckdb_rows
        else {
            "spark": list(spark_rows - duckdb_rows)[:3],
            "duckdb": list(duckdb_rows - spark_rows)[:3],
        }
    )


def _normalize_for_comparison(value):
    """Convert collections to tuples and reduce float precision, since summation order affects the last digits."""
    if isinstance(value, (dict, list, tuple)):
        return tuple(
            map(
                _normalize_for_comparison,
                value.values() if isinstance(value, dict) else value,
            )
        )
    return f"{value * math.pi:.8g}" if isinstance(value, float) else value
