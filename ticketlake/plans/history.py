"""Reconstruct the ticket history that bronze overwrites, using its stored rows and subsequent deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.clock import period_index
from ticketlake.operators.ordered import (
    SlicedWindow,
    WindowFunction,
    last_before,
    next_value,
    sum_before,
)
from ticketlake.schemas import TICKET_KEY


def union_bronze_and_deliveries(
    bronze: DataFrame, deliveries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union bronze rows with deliveries. Bronze rows get a null ``arrival_id``, which sorts first."""
    existing = bronze.select(
        TICKET_KEY, *[name for name in columns if name in bronze.columns]
    )
    return existing.unionByName(
        deliveries.select(TICKET_KEY, *columns, "arrival_id"), allowMissingColumns=True
    )


class TicketHistory:
    """The :attr:`versions` of each ticket's status and assignee, ordered by change time rather than arrival.

    Rows with the same change time are deduplicated to the latest arrival. Rows with a null ticket id or
    change time are dropped.
    """

    def __init__(self, bronze: DataFrame, deliveries: DataFrame):
        tracked_columns = ["situacao", "responsavel_id"]
        records = union_bronze_and_deliveries(
            bronze, deliveries, ["ultimaalteracao", *tracked_columns]
        )
        records = records.filter(
            f"{TICKET_KEY} IS NOT NULL AND ultimaalteracao IS NOT NULL"
        )
        self._tickets = SlicedWindow(
            records, [TICKET_KEY], period_index(F.col("ultimaalteracao"))
        )
        # Scalar aggregates keep this a hash aggregation. A group with no deliveries contains only the bronze row.
        latest_value_template = (
            "IF(count(arrival_id) > 0, max_by({0}, arrival_id), max({0})) AS {0}"
        )
        self.versions = records.groupBy(TICKET_KEY, "ultimaalteracao").agg(
            *[F.expr(latest_value_template.format(name)) for name in tracked_columns]
        )

    def scan(
        self, versions: DataFrame, **window_functions: WindowFunction
    ) -> DataFrame:
        """Apply window functions per ticket, in change-time order, to all versions or a subset of them."""
        return self._tickets.scan(versions, ["ultimaalteracao"], **window_functions)

    def changes(self, *columns: str) -> DataFrame:
        """Return each ticket's first version and every version whose ``columns`` differ from the previous one."""
        state = F.struct(*columns)
        with_previous = self.scan(self.versions, previous=last_before(state))
        return with_previous.filter(~state.eqNullSafe(F.col("previous"))).drop(
            "previous"
        )

    def periods(self, *columns: str) -> DataFrame:
        """Return the ``[valid_from, valid_to)`` intervals during which a ticket's ``columns`` were unchanged."""
        period_starts = self.changes(*columns)
        numbered = self.scan(
            period_starts,
            earlier=sum_before(F.lit(1)),
            valid_to=next_value(F.col("ultimaalteracao")),
        )
        return numbered.selectExpr(
            TICKET_KEY,
            "INT(earlier + 1) AS period_no",
            *columns,
            "ultimaalteracao AS valid_from",
            "valid_to",
        )
