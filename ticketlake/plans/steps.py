"""Individual bronze and silver pipeline steps, run against the tables in a data directory.

Use these to inspect each step's row-level output when debugging unexpected values in silver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake import helpdesk, schemas
from ticketlake.functions import coerce, labels
from ticketlake.operators import filters, normalize
from ticketlake.operators.joins import lookup_by_roles
from ticketlake.plans import fact, lists, staging
from ticketlake.plans.folder import silver_rows, create_bronze_warehouse
from ticketlake.schemas import FACT_KEY, TICKET_KEY
from ticketlake.sources.pages import PageScan
from ticketlake.sources.records import TICKETS
from ticketlake.sources.tables import load_table, read_path, table_path
from ticketlake.warehouse import Warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze as the jobs do, validating it against its declared schema."""
    return read_path(spark, table_path(data_dir, "bronze_tickets"), schemas.BRONZE)


def create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run create-if-absent on an existing bronze table and return its unchanged contents."""
    return create_bronze_warehouse(spark, data_dir).bronze().read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a scratch table with the silver rows, validating the primary key before the swap."""
    table = Warehouse.scratch(spark).table("silver", schemas.SILVER, [FACT_KEY])
    table.replace(silver_rows(spark, data_dir), check_keys=True)
    return table.read()


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw records of all valid pages, including pages past the end of their scan."""
    scan = PageScan(load_table(spark, data_dir, "ticket_pages"), TICKETS)
    return scan.records(
        scan.pages.filter("state = 'good'").select("copy_id", "accepted")
    ).drop("supplied")


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested structs in the raw records, leaving arrays intact."""
    return normalize.flatten_structs(
        load_table(spark, data_dir, "raw_tickets").drop("received_at")
    )


def rename_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the key column of the flattened records to match bronze."""
    return normalize.rename_if_present(
        flatten_structs(spark, data_dir), staging.KEY_RENAME
    )


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ten integer columns of the raw records."""
    raw = rename_if_present(spark, data_dir).select(
        "arrival_id", *staging.INTEGER_COLUMNS
    )
    return normalize.coerce_integers(raw, staging.INTEGER_COLUMNS)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the seven timestamp columns of the raw records."""
    raw = load_table(spark, data_dir, "raw_tickets").select(
        "arrival_id", *staging.TIME_COLUMNS
    )
    return normalize.coerce_timestamps(raw, staging.TIME_COLUMNS)


def wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw opening timestamp alongside its stored wall-clock value."""
    raw = load_table(spark, data_dir, "raw_tickets")
    return raw.selectExpr(
        "arrival_id", "aberto AS as_sent", f"{coerce.wall_clock('aberto')} AS aberto"
    )


def nested_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the raw array columns to the JSON strings stored in bronze."""
    return normalize.nested_to_text(
        load_table(spark, data_dir, "raw_tickets").select(
            "arrival_id", "apoio", "etiqueta"
        )
    )


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source tag to each raw record, leaving its type column (``tipo``) unchanged."""
    raw = load_table(spark, data_dir, "raw_tickets").select("arrival_id", "tipo")
    return normalize.tag_source(raw, "tipo_origem", helpdesk.SOURCE_TAG)


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the ticket patches."""
    return normalize.normalize_missing(load_table(spark, data_dir, "ticket_patches"))


def extract_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the position, ID and name of each element in the supporter lists."""
    entries = F.posexplode(F.expr(lists.parse_supporter_entries()))
    return (
        load_table(spark, data_dir, "bronze_tickets")
        .select(TICKET_KEY, entries)
        .select(TICKET_KEY, "pos", "col.*")
    )


def explode_json_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tickets to one row per supporter entry, keeping duplicates and tickets without supporters."""
    entries = F.inline_outer(F.expr(lists.parse_supporter_entries()))
    return load_table(spark, data_dir, "bronze_tickets").select(TICKET_KEY, entries)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bronze to one row per distinct supporter entry, keeping all columns."""
    return fact.explode_supporters(load_table(spark, data_dir, "bronze_tickets")).drop(
        "shares_key", "unreadable_list"
    )


def exclude_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out tickets whose requester or assignee is null or a system account."""
    id_columns = ["solicitante_id", "responsavel_id"]
    tickets = load_table(spark, data_dir, "bronze_tickets").select(
        TICKET_KEY, *id_columns
    )
    return filters.exclude_ids(tickets, id_columns, helpdesk.SYSTEM_ACCOUNTS)


def exclude_ids_keep_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out supporter entries for system accounts, keeping tickets without supporters."""
    entries = lists.build_ticket_supporters(
        load_table(spark, data_dir, "bronze_tickets")
    )
    return filters.exclude_ids_keep_null(
        entries, "id_pessoa_apoio", helpdesk.SYSTEM_ACCOUNTS
    )


def lookup_requester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to all ``people`` rows matching its requester."""
    return _join_person(
        load_table(spark, data_dir, "bronze_tickets"),
        load_table(spark, data_dir, "people"),
        "requester",
    )


def lookup_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to all ``people`` rows matching its assignee."""
    return _join_person(
        load_table(spark, data_dir, "bronze_tickets"),
        load_table(spark, data_dir, "people"),
        "assignee",
    )


def lookup_supporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each supporter entry to all matching ``people`` rows."""
    entries = lists.build_ticket_supporters(
        load_table(spark, data_dir, "bronze_tickets")
    )
    return _join_person(entries, load_table(spark, data_dir, "people"), "supporter")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fact table's surrogate key to each supporter entry."""
    entries = lists.build_ticket_supporters(
        load_table(spark, data_dir, "bronze_tickets")
    )
    return entries.selectExpr(
        "*", f"{labels.surrogate_key(TICKET_KEY, 'id_pessoa_apoio')} AS {FACT_KEY}"
    )


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting date used in silver for each ticket."""
    date_expr = labels.reference_date(["resolvido", "aberto"], fact.UNKNOWN_DATE)
    return load_table(spark, data_dir, "bronze_tickets").selectExpr(
        TICKET_KEY, f"{date_expr} AS data_referencia"
    )


def decode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticket's status code to its label."""
    label = labels.decode_status(
        "situacao", helpdesk.STATUS_LABELS, helpdesk.UNKNOWN_STATUS_LABEL
    )
    return load_table(spark, data_dir, "bronze_tickets").selectExpr(
        TICKET_KEY, "situacao", f"{label} AS situacao_nome"
    )


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 silver columns without writing the table."""
    return silver_rows(spark, data_dir)


def canonical_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's canonical requester and assignee names, falling back to the names on the ticket."""
    return silver_rows(spark, data_dir).select(
        FACT_KEY, "solicitante_nome", "responsavel_nome"
    )


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's requester and assignee departments, with a default label where unknown."""
    department_columns = [
        "departamento_solicitante_nome",
        "departamento_responsavel_nome",
    ]
    return silver_rows(spark, data_dir).select(FACT_KEY, *department_columns)


def guarded_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's supporter columns. Default labels apply only to rows that have a supporter."""
    return silver_rows(spark, data_dir).select(
        FACT_KEY, "id_pessoa_apoio", "nome_apoio", "departamento_apoio_nome"
    )


def _join_person(rows: DataFrame, people: DataFrame, role: str) -> DataFrame:
    join_key = fact.ROLES[role].key
    return lookup_by_roles(
        rows.select(TICKET_KEY, join_key),
        {role: join_key},
        people,
        "id_pessoa",
        [TICKET_KEY],
    )
