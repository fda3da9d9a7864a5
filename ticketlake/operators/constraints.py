"""Key, range and length constraints that a relational database enforces on insert but Parquet does not."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from ticketlake.functions.coerce import format_plain_decimal
from ticketlake.functions.columns import Sql, build_select_list, quote, sql_string

VIOLATIONS_TYPE = ArrayType(
    StructType()
    .add("column_name", "string")
    .add("violation", "string")
    .add("found", "long")
)


class ConstraintError(Exception):
    """Raised when a batch cannot be loaded as is. No part of the batch was published."""


def find_violations(
    source: StructType, target: StructType, keys: Sequence[str], max_bytes: int
) -> Column:
    """Return a ``source`` row's constraint violations against ``target`` as :data:`VIOLATIONS_TYPE`; null if none.

    A violation is a ``null_key``, an ``overflow`` of a 32-bit column (``found`` is the value), or text
    that is ``too_long`` (``found`` is its size in UTF-8 bytes).
    """
    checks = [(key, "null_key", f"{quote(key)} IS NULL", "NULL") for key in keys]
    for field in target:
        if field.name not in source.names:
            continue
        column = quote(field.name)
        data_types = (source[field.name].dataType, field.dataType)
        if data_types == (LongType(), IntegerType()):
            checks.append(
                (
                    field.name,
                    "overflow",
                    f"{column} NOT BETWEEN {-2**31} AND {2**31 - 1}",
                    column,
                )
            )
        elif data_types == (StringType(), StringType()):
            size = f"octet_length({column})"
            checks.append((field.name, "too_long", f"{size} > {max_bytes}", size))
    has_violation = " OR ".join(condition for _, _, condition, _ in checks)
    details = ", ".join(
        f"IF({condition}, struct({sql_string(name)}, '{violation}', BIGINT({actual}) AS found), NULL)"
        for name, violation, condition, actual in checks
    )
    return F.expr(f"IF({has_violation}, array_compact(array({details})), NULL)").cast(
        VIOLATIONS_TYPE
    )


def exceeds_lengths(max_lengths: Mapping[str, int]) -> Sql:
    """Build a predicate that is true if any listed column exceeds its character limit. It is never null."""
    too_long = " OR ".join(
        f"length({quote(name)}) > {limit}" for name, limit in max_lengths.items()
    )
    return f"({too_long}) IS TRUE"


def conform_to_schema(
    df: DataFrame, target: StructType, carry: Collection[str] = ()
) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match ``target``, with the pass-through ``carry`` columns first.

    Raises :class:`ConstraintError` for any other column that is not in the target. Columns missing from the
    batch are not added, because an upsert must be able to distinguish them from nulls.
    """
    unknown_columns = [
        name for name in df.columns if name not in target.names and name not in carry
    ]
    if unknown_columns:
        raise ConstraintError(
            f"the target table has no column {', '.join(unknown_columns)}"
        )

    def build_cast(name: str) -> Sql:
        source_type = df.schema[name].dataType
        target_type = target[name].dataType
        if (source_type, target_type) == (DoubleType(), StringType()):
            return format_plain_decimal(quote(name))
        return f"CAST({quote(name)} AS {target_type.simpleString()})"

    common_columns = [name for name in target.names if name in df.columns]
    casts = {
        name: build_cast(name)
        for name in common_columns
        if df.schema[name].dataType != target[name].dataType
    }
    return df.selectExpr(*build_select_list([*carry, *common_columns], casts))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate or null primary key values, with their row counts in ``n_rows``."""
    has_null = " OR ".join(f"{quote(key)} IS NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter(f"n_rows > 1 OR {has_null}")
    )
