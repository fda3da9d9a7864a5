"""Run a job from the command line. Its report is printed as JSON, and a failed run exits non-zero."""

import argparse
import dataclasses
import inspect
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.audits import queries as audit_queries
from ticketlake.helpdesk import SOURCE_TAG, SYSTEM_ACCOUNTS
from ticketlake.models import queries as model_queries
from ticketlake.plans import bronze, extract, people, silver, steps, sync, upserts
from ticketlake.plans import queries as plan_queries
from ticketlake.plans.fact import SilverRules
from ticketlake.plans.lists import SupporterFormat
from ticketlake.plans.staging import Conversion
from ticketlake.reports import queries as report_queries
from ticketlake.scratch import temporary_steps
from ticketlake.session import build_session
from ticketlake.sinks.jdbc import Database, DatabaseTable
from ticketlake.sinks.table import Table
from ticketlake.sources.service import (
    TicketService,
    encode_filters,
    token_from_environment,
)
from ticketlake.sources.tables import read_path
from ticketlake.streaming import activity, layers
from ticketlake.streaming import queries as stream_queries
from ticketlake.streaming.runtime import read_parquet_stream
from ticketlake.warehouse import Warehouse

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return the public queries that run on a data directory, keyed by name."""
    modules = (
        plan_queries,
        steps,
        audit_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with temporary_steps(spark):
            report = args.job(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    print(
        json.dumps(
            dataclasses.asdict(report) if dataclasses.is_dataclass(report) else report
        )
    )
    return 0


def _extract(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Fetch all pages from the ticket service into the warehouse's pages table."""
    sync_id, syncs_df = _build_sync_request(spark, args)
    return {
        "sync_id": sync_id,
        "pages": extract.land_pages(
            _create_ticket_service(args), syncs_df, _open_warehouse(spark, args)
        ).path,
    }


def _pull(spark: SparkSession, args: argparse.Namespace) -> bronze.BronzeReport:
    """Fetch all pages from the ticket service and apply them to bronze, in the warehouse or in a database."""
    target = None
    if args.database_url:
        target = DatabaseTable(
            _open_database(spark, args), args.table, schemas.BRONZE, schemas.TICKET_KEY
        )
    _, syncs_df = _build_sync_request(spark, args)
    warehouse = _open_warehouse(spark, args)
    return sync.pull(
        _create_ticket_service(args),
        syncs_df,
        warehouse,
        args.on_error,
        _build_conversion(args),
        target,
    )


def _bronze(spark: SparkSession, args: argparse.Namespace) -> bronze.BronzeReport:
    """Apply the landed syncs to bronze."""
    pages_df = read_path(spark, args.pages, schemas.PAGES)
    return bronze.sync_bronze(
        pages_df, _open_warehouse(spark, args), args.on_error, _build_conversion(args)
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> silver.SilverReport:
    """Rebuild silver from bronze and the people dimension."""
    inputs = _tickets(spark, args), _read_people(spark, args)
    return silver.refresh_silver(
        *inputs, _open_warehouse(spark, args), _build_silver_rules(args), args.strict
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> sync.SyncReport:
    """Apply the landed syncs to bronze, then rebuild silver."""
    inputs = read_path(spark, args.pages, schemas.PAGES), _read_people(spark, args)
    warehouse = _open_warehouse(spark, args)
    return sync.sync_all(
        *inputs,
        warehouse,
        _build_silver_rules(args),
        args.on_error,
        args.strict,
        _build_conversion(args),
    )


def _people_sync(spark: SparkSession, args: argparse.Namespace) -> people.PeopleReport:
    """Apply a change feed to the warehouse's people table and propagate the changes to silver."""
    warehouse = _open_warehouse(spark, args)
    if not args.initial_people and not Table(spark, warehouse.path("people")).exists():
        raise ValueError("the warehouse has no people table yet; pass --initial-people")
    warehouse.people(args.initial_people)
    changes_df = read_path(spark, args.changes, schemas.PEOPLE_CHANGES)
    report, _ = people.sync_people(
        changes_df, _tickets(spark, args), warehouse, _build_silver_rules(args)
    )
    return report


def _backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load nested ticket records into bronze."""
    raw_df = read_path(spark, args.records, schemas.RAW_TICKETS)
    return bronze.load_records(
        raw_df, _open_warehouse(spark, args), _build_conversion(args)
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> upserts.UpsertReport:
    """Upsert typed deliveries into bronze. They may contain a subset of the bronze columns."""
    deliveries_df = spark.read.parquet(args.deliveries)
    return upserts.upsert_deliveries(
        deliveries_df, _open_warehouse(spark, args), args.newest_wins, args.strict
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Incrementally load typed deliveries for the days since the stored cursor."""
    deliveries_df = read_path(spark, args.deliveries, schemas.TICKET_UPDATES)
    return {
        "runs_logged": upserts.sync_by_cursor(
            deliveries_df, _open_warehouse(spark, args)
        ).count()
    }


def _deliver(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Upsert typed deliveries into a bronze table in a relational database."""
    deliveries_df = spark.read.parquet(args.deliveries)
    database = _open_database(spark, args)
    return {
        "rows_set_aside": upserts.upsert_to_database(
            deliveries_df, database, args.table, _open_warehouse(spark, args)
        )
    }


def _publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Overwrite a table in a relational database with the warehouse's silver table."""
    database = _open_database(spark, args)
    database.create_if_absent(args.table, schemas.SILVER, schemas.FACT_KEY)
    database.replace(
        args.table, _open_warehouse(spark, args).read("silver"), schemas.FACT_KEY
    )
    return {"table": args.table}


def _import(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Copy bronze or the people dimension from a relational database into the warehouse."""
    schema = {"bronze": schemas.BRONZE, "people": schemas.PEOPLE}[args.name]
    id_column = args.id_column or schema.names[0]
    source_df = _open_database(spark, args).read(
        args.table, schemas.struct(schema[1:], **{id_column: schemas.LONG}), id_column
    )
    table = _open_warehouse(spark, args).table(args.name, schema, schema.names[:1])
    return {
        "rows": table.replace(source_df.withColumnRenamed(id_column, schema.names[0]))
    }


def _derive(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Rebuild a warehouse table from a file containing one Spark SQL query over other tables."""
    query = Path(args.sql).read_text("utf-8")
    return {
        "rows": _open_warehouse(spark, args)
        .derive(args.name, query, args.sources)
        .count()
    }


def _stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Update a table by streaming Parquet files from a directory."""
    job, schema = _STREAMS[args.name]
    warehouse = _open_warehouse(spark, args)
    inputs = [read_parquet_stream(spark, args.source, schema, args.files_per_batch)]
    job_kwargs = {}
    if job is layers.maintain_silver:
        inputs.append(_read_people(spark, args))
        job_kwargs["rules"] = _build_silver_rules(args)
    elif job is layers.upsert_bronze:
        job_kwargs["conversion"] = _build_conversion(args)
    elif job is activity.maintain_board:
        inputs.append(warehouse.bronze().read())
    query = job(*inputs, warehouse, args.every, **job_kwargs)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def _export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export the current rows of a warehouse table to a new directory as plain Parquet."""
    _open_warehouse(spark, args).read(args.name).write.parquet(args.output)
    return {"output": args.output}


def _compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Compact a warehouse table into one directory and list the superseded directories."""
    table = Table(spark, _open_warehouse(spark, args).path(args.name))
    table.compact()
    return {"folders": table.version().rows, "superseded": table.superseded()}


def _query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a report, audit, model or job on a data directory and write its result to a new directory."""
    get_query_registry()[args.name](spark, args.data).write.parquet(args.output)
    return {"output": args.output}


_STREAMS = {
    "pages": (layers.ingest_pages, schemas.PAGES),
    "bronze": (layers.upsert_bronze, schemas.RAW_TICKETS),
    "silver": (layers.maintain_silver, schemas.TICKET_UPDATES),
    "versions": (activity.log_versions, schemas.TICKET_UPDATES),
    "hourly": (activity.count_hourly, schemas.TICKET_UPDATES),
    "board": (activity.maintain_board, schemas.TICKET_UPDATES),
    "sessions": (activity.maintain_sessions, schemas.TICKET_UPDATES),
    "alerts": (activity.raise_alerts, schemas.TICKET_UPDATES),
}


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if args.initial_bronze:
        warehouse.bronze(args.initial_bronze)
    return warehouse


def _create_ticket_service(args: argparse.Namespace) -> TicketService:
    return TicketService(
        args.url,
        token_from_environment(args.token_variable),
        lanes=args.lanes,
        max_connections=args.lanes,
        timeout_seconds=args.timeout,
        headers=dict(args.header),
    )


def _build_sync_request(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[int, DataFrame]:
    sync_id = time.time_ns() // 1000 if args.sync_id is None else args.sync_id
    filters = F.lit(encode_filters(dict(args.filter))).cast("string")
    return sync_id, spark.range(1).select(
        F.lit(sync_id).cast("long").alias("sync_id"), filters.alias("filters")
    )


def _open_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    properties = {name: os.environ[env_var] for name, env_var in args.property_from}
    return Database(spark, args.database_url, properties)


def _build_conversion(args: argparse.Namespace) -> Conversion:
    return Conversion(args.source_tag, args.time_format)


def _tickets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_path(
        spark,
        args.bronze or _open_warehouse(spark, args).path("bronze"),
        schemas.BRONZE,
    )


def _read_people(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.people is None:
        raise ValueError("this job needs --people")
    return read_path(spark, args.people, schemas.PEOPLE)


def _build_silver_rules(args: argparse.Namespace) -> SilverRules:
    return SilverRules(
        tuple(args.exclude),
        SupporterFormat(args.person_key, args.literal_repair, args.collated),
    )


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(10)]
    (
        target,
        service,
        conversion,
        error_policy,
        pages,
        rules,
        fact,
        deliveries,
        connection,
        jdbc,
    ) = parent_parsers
    name_value_kwargs = {"type": _name_and_value, "action": "append", "default": []}
    target.add_argument(
        "--warehouse", required=True, help="folder of the tables to write"
    )
    target.add_argument(
        "--initial-bronze",
        help="Parquet data that bronze starts with, if it does not exist yet",
    )
    service.add_argument("--url", required=True, help="of the ticket service")
    service.add_argument(
        "--token-variable",
        required=True,
        help="the executors' environment variable with the token",
    )
    service.add_argument("--filter", **name_value_kwargs, metavar="NAME=VALUE")
    service.add_argument(
        "--header",
        **name_value_kwargs,
        metavar="NAME=VALUE",
        help="to send with every request",
    )
    service.add_argument(
        "--sync-id",
        type=int,
        help="defaults to the time; a sync already landed is not fetched again",
    )
    service.add_argument(
        "--lanes",
        type=int,
        default=TicketService.lanes,
        help="requests under way at once",
    )
    service.add_argument(
        "--timeout",
        type=float,
        default=TicketService.timeout_seconds,
        help="seconds per request",
    )
    conversion.add_argument("--source-tag", default=SOURCE_TAG)
    conversion.add_argument(
        "--time-format",
        help="pattern for times that are not ISO 8601, such as dd/MM/yyyy",
    )
    error_policy.add_argument(
        "--on-error",
        choices=["truncate", "fail"],
        default="truncate",
        help="for a sync cut short",
    )
    pages.add_argument(
        "--pages", required=True, help="landed responses of the ticket service"
    )
    rules.add_argument(
        "--exclude",
        type=int,
        nargs="*",
        default=SYSTEM_ACCOUNTS,
        metavar="ID",
        help="persons to omit",
    )
    rules.add_argument(
        "--person-key",
        default=SupporterFormat.person_key,
        help="field of a supporter entry",
    )
    rules.add_argument(
        "--literal-repair",
        action="store_true",
        help="read legacy lists through blind replacements",
    )
    rules.add_argument(
        "--collated",
        action="store_true",
        help="ignore case and accents in supporter names",
    )
    fact.add_argument("--people", required=True, help="the people dimension")
    fact.add_argument(
        "--strict", action="store_true", help="fail if any row would be withheld"
    )
    deliveries.add_argument(
        "--deliveries", required=True, help="typed rows with arrival_id and received_at"
    )
    connection.add_argument(
        "--property-from",
        **name_value_kwargs,
        metavar="PROPERTY=VARIABLE",
        help="take a connection property, such as the password, from an environment variable",
    )
    jdbc.add_argument(
        "--url",
        dest="database_url",
        required=True,
        help="JDBC URL, without credentials",
    )
    jdbc.add_argument("--table", required=True)

    parser = argparse.ArgumentParser(prog="ticketlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_argument = add_command(
        "pull", _pull, target, service, error_policy, conversion, connection
    )
    add_argument(
        "--database-url",
        help="JDBC URL, without credentials; without it bronze is the warehouse's",
    )
    add_argument("--table", default="bronze", help="in the database")

    add_argument = add_command("people", _people_sync, target, rules)
    add_argument("--changes", required=True, help="the feed of changes")
    add_argument(
        "--initial-people",
        help="Parquet data that the people table starts with, if it does not exist yet",
    )
    add_argument("--bronze", help="defaults to the warehouse's bronze table")

    add_command("extract", _extract, target, service)
    add_command("bronze", _bronze, target, pages, error_policy, conversion)
    add_command("silver", _silver, target, fact, rules)(
        "--bronze", help="defaults to the warehouse's bronze table"
    )
    add_command("sync", _sync, target, pages, error_policy, conversion, fact, rules)
    add_command("backfill", _backfill, target, conversion)(
        "--records", required=True, help="nested ticket records"
    )
    add_command("catch-up", _catch_up, target, deliveries)

    add_argument = add_command("upsert", _upsert, target, deliveries)
    add_argument(
        "--newest-wins",
        action="store_true",
        help="go by change time and not by arrival",
    )
    add_argument(
        "--strict", action="store_true", help="fail if a delivery has no ticket id"
    )

    add_command("deliver", _deliver, target, deliveries, jdbc, connection)
    add_command("publish", _publish, target, jdbc, connection)

    add_argument = add_command("import", _import, target, jdbc, connection)
    add_argument("name", choices=["bronze", "people"])
    add_argument(
        "--id-column",
        help="the database's name for the ticket or person id, if it differs",
    )

    add_argument = add_command("derive", _derive, target)
    add_argument("name")
    add_argument("--sql", required=True, metavar="FILE")
    add_argument("--sources", nargs="+", default=["bronze", "silver"], metavar="TABLE")

    add_argument = add_command("stream", _stream, target, rules, conversion)
    add_argument("name", choices=_STREAMS)
    add_argument("--source", required=True, help="folder to watch")
    add_argument("--people", help="the people dimension, for the silver stream")
    add_argument(
        "--every",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    add_argument("--files-per-batch", type=int)

    add_command("compact", _compact, target)("name")

    add_argument = add_command("export", _export, target)
    add_argument("name")
    add_argument("--output", required=True)

    add_argument = add_command("query", _query)
    add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add_argument("--data", required=True, help="folder with the input tables")
    add_argument("--output", required=True)
    return parser
