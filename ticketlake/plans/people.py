"""Apply the people change feed to the dimension and to silver, and build the department history."""

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.functions.clock import period_index
from ticketlake.operators.joins import lookup_join, prefilter_by_keys
from ticketlake.operators.merge import (
    get_latest_per_key,
    resolve_by_version,
    size_shuffle_for_upsert,
)
from ticketlake.operators.ordered import SlicedWindow, last_before, next_value
from ticketlake.plans.fact import (
    BRONZE_COLUMNS_USED,
    SilverRules,
    get_person_references,
)
from ticketlake.plans.lists import parse_supporter_entries
from ticketlake.plans.silver import update_silver
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize, materialize_with_metrics
from ticketlake.warehouse import Warehouse

_PERSON_KEYS = ["id_pessoa"]
_ORDER_COLUMNS = ["valid_from", "arrival_id"]
_IS_VALID_CHANGE = "id_pessoa IS NOT NULL AND valid_from IS NOT NULL"


@dataclasses.dataclass(frozen=True)
class PeopleReport:
    persons_changed: int
    changes_set_aside: int
    tickets_rebuilt: int


def sync_people(
    changes: DataFrame,
    bronze: DataFrame,
    warehouse: Warehouse,
    rules: SilverRules = SilverRules(),
) -> tuple[PeopleReport, DataFrame]:
    """Apply a change feed to the ``people`` table and rebuild silver for tickets that reference a changed person.

    Each person's latest change, by ``valid_from`` and then arrival order, replaces or deletes all their rows.
    Changes with a null person id or timestamp are quarantined in ``unusable_people_changes``. Applied changes are
    recorded in ``applied_people_changes`` so that stale changes in a later feed cannot overwrite them. That table
    is written last, so an interrupted run is fully reprocessed. Returns a report and the changed silver rows.
    """
    quarantined_count = warehouse.set_aside(
        "unusable_people_changes",
        changes.filter(f"NOT ({_IS_VALID_CHANGE})"),
        ["arrival_id"],
    )
    applied_table = warehouse.table(
        "applied_people_changes",
        changes.select(*_PERSON_KEYS, *_ORDER_COLUMNS).schema,
        _PERSON_KEYS,
    )
    applied_changes = applied_table.read()
    valid_changes = changes.filter(_IS_VALID_CHANGE)
    latest_changes = resolve_by_version(
        applied_changes, valid_changes, _PERSON_KEYS, _ORDER_COLUMNS
    )
    with size_shuffle_for_upsert(
        applied_changes, valid_changes, _PERSON_KEYS, _ORDER_COLUMNS
    ):
        latest_changes, change_metrics = materialize_with_metrics(
            latest_changes, "count(*) AS persons"
        )
    people_table = warehouse.people()
    people_table.merge(
        latest_changes.filter("removed IS NOT TRUE").select(*schemas.PEOPLE.names),
        deleted=latest_changes,
    )

    affected_keys = lookup_join(
        get_person_references(bronze, rules),
        latest_changes.select(*_PERSON_KEYS),
        _PERSON_KEYS,
        [TICKET_KEY],
        "left_semi",
    )
    affected_keys, ticket_metrics = materialize_with_metrics(
        affected_keys.select(TICKET_KEY).distinct(), "count(*) AS tickets"
    )
    tickets = prefilter_by_keys(
        bronze.select(*BRONZE_COLUMNS_USED), affected_keys, [TICKET_KEY]
    )
    silver_changes = update_silver(
        tickets.join(affected_keys, TICKET_KEY, "left_semi"),
        people_table.read(),
        warehouse,
        rules,
    )
    applied_table.merge(latest_changes.select(*_PERSON_KEYS, *_ORDER_COLUMNS))
    return (
        PeopleReport(
            change_metrics["persons"], quarantined_count, ticket_metrics["tickets"]
        ),
        silver_changes,
    )


def build_department_history(people: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each person's department history (SCD type 2) as ``[valid_from, valid_to)`` periods.

    A null bound is open-ended. The first period uses the person's minimum department name in ``people``. Changes
    with the same effective time are deduplicated to the latest arrival. A removed person has a null department.
    """
    department_expr = "IF(removed, NULL, departamento_nome) AS departamento_nome"
    deduped_changes = get_latest_per_key(
        changes.filter(_IS_VALID_CHANGE), [*_PERSON_KEYS, "valid_from"], ["arrival_id"]
    )
    initial_departments = (
        people.dropna(subset=_PERSON_KEYS)
        .groupBy(*_PERSON_KEYS)
        .agg(F.min("departamento_nome").alias("departamento_nome"))
    )
    period_starts = deduped_changes.selectExpr(
        *_PERSON_KEYS, "valid_from", department_expr
    ).unionByName(initial_departments, allowMissingColumns=True)
    person_window = SlicedWindow(changes, _PERSON_KEYS, _position("valid_from"))
    periods = person_window.scan(
        period_starts, ["valid_from"], following=next_value(F.struct("valid_from"))
    )
    return periods.selectExpr(
        *_PERSON_KEYS,
        "departamento_nome",
        "valid_from",
        "following.valid_from AS valid_to",
    )


def join_departments_as_of(tickets: DataFrame, history: DataFrame) -> DataFrame:
    """Return the point-in-time and current department for each ticket, role and person.

    The as-of time is the ticket's resolution time, falling back to its opening time. Tickets and periods are
    unioned into one timeline per person, so each ticket matches at most one period. A ticket with neither
    timestamp gets the initial department.
    """
    roles_expr = f"""concat(
        array(struct('requester' AS role, solicitante_id AS id), struct('assignee' AS role, responsavel_id AS id)),
        transform(array_distinct(coalesce({parse_supporter_entries()}.id_pessoa_apoio, array())),
                  id -> struct('supporter' AS role, id AS id)))"""
    as_of_expr = "coalesce(resolvido, aberto) AS as_of"
    ticket_events = tickets.selectExpr(
        TICKET_KEY, f"inline({roles_expr}) AS (role, id_pessoa)", as_of_expr
    )
    periods = history.selectExpr(
        *_PERSON_KEYS, "valid_from AS as_of", "struct(departamento_nome) AS period"
    )
    timeline = materialize(
        ticket_events.dropna(subset=_PERSON_KEYS).unionByName(
            periods, allowMissingColumns=True
        )
    )
    # Nulls sort first, so a period precedes any tickets whose timestamp equals its start.
    person_window = SlicedWindow(timeline, _PERSON_KEYS, _position("as_of"))
    with_period = person_window.scan(
        timeline, ["as_of", TICKET_KEY, "role"], then=last_before(F.col("period"))
    )
    current_departments = history.filter("valid_to IS NULL").selectExpr(
        *_PERSON_KEYS, "departamento_nome AS department_now"
    )
    enriched = lookup_join(
        with_period.filter("role IS NOT NULL"),
        current_departments,
        _PERSON_KEYS,
        [TICKET_KEY],
        key_source=timeline,
    )
    return enriched.selectExpr(
        TICKET_KEY,
        "role",
        *_PERSON_KEYS,
        "as_of",
        "then.departamento_nome AS department_then",
        "department_now",
    )


def _position(timestamp_column: str) -> Column:
    return F.coalesce(period_index(F.col(timestamp_column)), F.lit(-1))
