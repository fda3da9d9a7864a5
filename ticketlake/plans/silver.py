"""The silver job: build the fact table and validate it before publishing (write-audit-publish)."""

import dataclasses
import logging

from pyspark.sql import DataFrame

from ticketlake import schemas
from ticketlake.concurrency import run_concurrently
from ticketlake.operators.constraints import ConstraintError
from ticketlake.operators.joins import prefilter_by_keys
from ticketlake.operators.merge import diff_rows
from ticketlake.plans.fact import (
    SilverRules,
    find_ambiguous_people,
    build_validated_facts,
    prefilter_people,
    build_quarantine_candidates,
)
from ticketlake.scratch import materialize, observe_metrics
from ticketlake.sinks.table import Table
from ticketlake.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class SilverReport:
    """Row counts from a refresh. ``unreadable_lists`` only counts tickets that are not excluded."""

    valid_rows: int
    withheld_rows: int
    overlong_rows: int
    unreadable_lists: int

    @property
    def candidate_rows(self) -> int:
        return self.valid_rows + self.withheld_rows


class RefreshRefusedError(ConstraintError):
    """Raised when a strict refresh finds rows that violate silver's constraints. The published table is unchanged."""

    def __init__(self, report: SilverReport):
        super().__init__(
            f"silver was not replaced: {report.withheld_rows} rows are in silver_quarantine"
        )
        self.report = report


def refresh_silver(
    bronze: DataFrame,
    people: DataFrame,
    warehouse: Warehouse,
    rules: SilverRules = SilverRules(),
    strict: bool = False,
) -> SilverReport:
    """Fully refresh silver. Candidates with a duplicate key or overlong text go to ``silver_quarantine``.

    With ``strict``, any such candidate aborts the refresh, like a primary key violation.
    """
    silver_table = warehouse.silver()
    validated, fact_metrics = observe_metrics(
        build_validated_facts(bronze, people, rules),
        "count_if(withheld_for IS NULL) AS valid_rows",
        "count_if(unreadable_list) AS unreadable_lists",
    )
    (staged_dirs, rejected), ambiguous = run_concurrently(
        warehouse.spark,
        lambda: silver_table.stage(
            validated.drop("unreadable_list", "n_candidates"), "withheld_for"
        ),
        lambda: find_ambiguous_people(people),
    )
    candidates, quarantine_metrics = observe_metrics(
        build_quarantine_candidates(rejected, ambiguous),
        "count(*) AS withheld_rows",
        "count_if(array_contains(reasons, 'too_long')) AS overlong_rows",
    )
    _get_quarantine_table(warehouse, candidates).replace(candidates)

    report = SilverReport(**fact_metrics.get, **quarantine_metrics.get)
    log.info("%s", report)
    if strict and report.withheld_rows:
        raise RefreshRefusedError(report)
    silver_table.publish(staged_dirs, rules=_serialize_rules(rules))
    return report


def replace_tickets(
    tickets: DataFrame,
    people: DataFrame,
    warehouse: Warehouse,
    rules: SilverRules = SilverRules(),
) -> DataFrame:
    """Replace all silver rows for the given tickets (one bronze row each) and return the new rows.

    Tickets that no longer produce any rows are deleted from silver. ``tickets`` is read more than once.
    Raises ``ConstraintError`` if ``rules`` differ from those the table was built with.
    """
    stored_rules = (
        warehouse.silver().version().notes.get("rules", _serialize_rules(rules))
    )
    if stored_rules != _serialize_rules(rules):
        raise ConstraintError(f"silver was built with other rules: {stored_rules}")
    people = prefilter_people(tickets, people, rules)
    validated, ambiguous = run_concurrently(
        warehouse.spark,
        lambda: materialize(build_validated_facts(tickets, people, rules)),
        lambda: find_ambiguous_people(people),
    )
    candidates = build_quarantine_candidates(
        validated.filter("withheld_for IS NOT NULL"), ambiguous
    )
    valid_rows = validated.filter("withheld_for IS NULL").selectExpr(
        *schemas.SILVER.names
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver().merge(valid_rows, deleted=tickets),
        lambda: _get_quarantine_table(warehouse, candidates).merge(
            candidates, deleted=tickets
        ),
    )
    return valid_rows


def update_silver(
    tickets: DataFrame,
    people: DataFrame,
    warehouse: Warehouse,
    rules: SilverRules = SilverRules(),
) -> DataFrame:
    """Incrementally update silver for the upserted tickets and return the changed rows."""
    tickets = materialize(tickets)
    join_keys = [schemas.TICKET_KEY]
    previous_rows = prefilter_by_keys(
        warehouse.silver().read(), tickets, join_keys
    ).join(tickets, join_keys, "left_semi")
    return diff_rows(
        previous_rows,
        replace_tickets(tickets, people, warehouse, rules),
        [schemas.FACT_KEY],
    )


def _get_quarantine_table(warehouse: Warehouse, candidates: DataFrame) -> Table:
    return warehouse.table("silver_quarantine", candidates.schema, [schemas.TICKET_KEY])


def _serialize_rules(rules: SilverRules) -> dict:
    return {
        "excluded_ids": sorted(set(rules.excluded_ids)),
        **dataclasses.asdict(rules.supporters),
    }
