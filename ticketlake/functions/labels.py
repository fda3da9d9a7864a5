"""Key, date and label expressions for fact rows. Defaults apply only to nulls, not to empty strings."""

from collections.abc import Mapping, Sequence
from datetime import date

from ticketlake.functions.columns import Sql, sql_string


def surrogate_key(parent_id: Sql, child_id: Sql) -> Sql:
    """Build a ``<parent_id>-<child_id>`` key, using 0 for a null child id. A null parent id yields a null key."""
    return f"STRING({parent_id}) || '-' || STRING(coalesce({child_id}, 0))"


def reference_date(timestamps: Sequence[Sql], default: date) -> Sql:
    """Return the date of the first non-null timestamp, or ``default`` if all are null."""
    return f"coalesce({', '.join(f'DATE({timestamp})' for timestamp in timestamps)}, DATE'{default}')"


def decode_status(code: Sql, labels: Mapping[int, str], default: str) -> Sql:
    """Map a status code to its label, using ``default`` for null or unknown codes."""
    entries = ", ".join(
        f"{known_code}, {sql_string(label)}" for known_code, label in labels.items()
    )
    return f"decode({code}, {entries}, {sql_string(default)})"


def canonical_name(official_name: Sql, source_name: Sql) -> Sql:
    """Return the official name, falling back to the name on the source record; null if both are null."""
    return f"coalesce({official_name}, {source_name})"


def default_label(value: Sql, default: str) -> Sql:
    """Return ``value``, or ``default`` if it is null."""
    return f"coalesce({value}, {sql_string(default)})"


def guarded_fallback(guard: Sql, value: Sql, default: str) -> Sql:
    """Return null if ``guard`` is null; otherwise return ``value``, falling back to ``default``."""
    return f"IF({guard} IS NOT NULL, {default_label(value, default)}, NULL)"
