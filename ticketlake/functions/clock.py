"""Arithmetic on wall-clock timestamps (TIMESTAMP_NTZ).

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_timestamp`` all convert through the session
time zone and shift timestamps near a daylight-saving transition. Interval arithmetic does not.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch for period indexes: midnight on a Monday that precedes every ticket.
_ORIGIN = datetime(1, 1, 1)


def timestamp_literal(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def elapsed(start: Column, end: Column, unit: timedelta = SECOND) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval_literal(unit))


def period_index(timestamp: Column, period: timedelta = MICROSECOND) -> Column:
    """Return the index of the fixed-length period that contains ``timestamp``."""
    return elapsed(timestamp_literal(_ORIGIN), timestamp, period)


def floor_time(timestamp: Column, period: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its fixed-length period."""
    return timestamp_literal(_ORIGIN) + interval_literal(period) * period_index(
        timestamp, period
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def working_seconds(
    start: Column, end: Column, open_time: timedelta, close_time: timedelta
) -> Column:
    """Return the whole seconds from ``start`` to ``end`` that fall within business hours, Monday to Friday.

    Each endpoint is converted to cumulative business time since a fixed Monday, so the cost does not
    depend on the length of the interval.
    """
    business_day_micros = (close_time - open_time) // MICROSECOND

    def to_business_micros(timestamp: Column) -> Column:
        weekday = period_index(timestamp, DAY) % 7
        full_days = period_index(timestamp, 7 * DAY) * 5 + F.least(weekday, F.lit(5))
        micros_since_open = (
            period_index(timestamp) % (DAY // MICROSECOND) - open_time // MICROSECOND
        )
        partial_day_micros = F.least(
            F.greatest(micros_since_open, F.lit(0)), F.lit(business_day_micros)
        )
        return full_days * business_day_micros + F.when(
            weekday < 5, partial_day_micros
        ).otherwise(0)

    return F.call_function(
        "div",
        to_business_micros(end) - to_business_micros(start),
        F.lit(SECOND // MICROSECOND),
    )
