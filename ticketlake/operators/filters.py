"""Filters that exclude rows by id. The two differ only in their null handling."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_ids(
    df: DataFrame, columns: Sequence[str], ids: Collection[int]
) -> DataFrame:
    """Drop rows where any of ``columns`` is null or in ``ids``."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull() & ~F.col(name).isin(list(ids)))
    return df


def exclude_ids_keep_null(
    df: DataFrame, column: str, ids: Collection[int]
) -> DataFrame:
    """Drop rows where ``column`` is in ``ids``, keeping nulls."""
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(list(ids)))
