"""Helpers for composing SQL expressions.

Expressions that are long, or repeated over many columns, are built as SQL strings. Lambdas are more readable
in SQL, and a string takes one JVM call whereas ``Column`` objects take several per operator.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import DataType

# A Spark SQL expression string, which may be a plain column name.
Sql = str


def quote(name: str) -> Sql:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> Sql:
    """Escape and quote a Python string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_literal(data_type: DataType) -> Sql:
    """Serialize a data type as a schema literal for ``from_json``."""
    return sql_string(data_type.json())


def build_select_list(columns: Iterable[str], derived: Mapping[str, Sql]) -> list[Sql]:
    """Build a select list for ``columns``, computing those in ``derived`` and passing the rest through."""
    return [
        f"{derived[name]} AS {quote(name)}" if name in derived else quote(name)
        for name in columns
    ]


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
