"""Audits for data lost or missed during ingestion from the source service into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.functions.coerce import wall_clock, whole_number
from ticketlake.functions.json_text import leaf_paths, mark_strings
from ticketlake.operators.normalize import flatten_structs, rename_if_present
from ticketlake.plans.staging import INTEGER_COLUMNS, KEY_RENAME, TIME_COLUMNS
from ticketlake.sources.pages import PageScan, RecordReader
from ticketlake.sources.records import TICKET_IDS


def coercion_failures(raw_df: DataFrame) -> DataFrame:
    """Count the raw values in each cast column that are missing, fail to cast, or cast successfully.

    ``top_lost`` is the most frequent value that failed to cast, with ties broken by the smallest value.
    """
    converters = {name: whole_number for name in INTEGER_COLUMNS} | {
        name: wall_clock for name in TIME_COLUMNS
    }
    flattened_df = rename_if_present(flatten_structs(raw_df), KEY_RENAME)
    converted_df = flattened_df.selectExpr(
        "*", *[f"{convert(name)} AS _{name}" for name, convert in converters.items()]
    )
    outcomes_sql = ", ".join(
        f"struct('{name}' column_name, {name} IS NULL missing, IF(_{name} IS NULL, {name}, NULL) lost)"
        for name in converters
    )
    counts_df = (
        converted_df.selectExpr(f"inline(array({outcomes_sql}))")
        .groupBy("column_name", "missing", "lost")
        .count()
    )
    column_names_df = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(list(converters))).alias("column_name")
    )
    return (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(missing, count, 0)) AS n_missing"),
            F.expr("sum(IF(lost IS NOT NULL, count, 0)) AS n_lost"),
            F.expr("sum(IF(NOT missing AND lost IS NULL, count, 0)) AS n_converted"),
            F.expr(
                "min(IF(lost IS NOT NULL, struct(-count, lost), NULL)).lost AS top_lost"
            ),
        )
    )


def schema_drift(pages_df: DataFrame) -> DataFrame:
    """Profile each flattened field in the accepted records: its frequency, the syncs it appears in, and
    whether bronze has a matching column. Fields are discovered from the data, with no predefined schema.
    """

    def extract_leaf_paths(records_df: DataFrame) -> DataFrame:
        return records_df.withColumn("leaves", F.expr(leaf_paths("record"))).drop(
            "record"
        )

    records_df = PageScan(
        pages_df, RecordReader(schemas.TEXT, extract_leaf_paths, mark_strings)
    ).records()
    return (
        records_df.select("sync_id", F.inline("leaves"))
        .groupBy(F.col("path").alias("field_path"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if("is_null").alias("n_null"),
            F.count_distinct("sync_id").alias("n_syncs"),
            F.min("sync_id").alias("first_sync_id"),
            F.max("sync_id").alias("last_sync_id"),
        )
        .withColumn(
            "is_known", F.lower("field_path").isin(*KEY_RENAME, *schemas.BRONZE.names)
        )
    )


def tickets_gone_upstream(pages_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return bronze tickets missing from every full extract. Upserts alone would never delete them.

    Only a completed, unfiltered sync counts as a full extract. If there is none, the result is empty.
    """
    # A single filtered page disqualifies its sync, so skip parsing filtered bodies.
    scan = PageScan(
        pages_df.withColumn("body", F.expr("IF(filters IS NULL, body, NULL)")),
        TICKET_IDS,
    )
    full_syncs_df = (
        scan.syncs()
        .filter("unfiltered AND pages_accepted > 0 AND end_state = 'empty'")
        .select("sync_id")
    )
    upstream_ids_df = (
        scan.records_of(full_syncs_df).select(schemas.TICKET_KEY).distinct()
    )
    existing_df = bronze_df.select(
        schemas.TICKET_KEY, "situacao", "ultimaalteracao"
    ).filter(full_syncs_df.exists())
    return existing_df.join(upstream_ids_df, schemas.TICKET_KEY, "left_anti")
