"""Skew-aware window functions over the ordered rows of each key.

A regular window sorts all rows of a key in a single task. Here, hot keys are range-partitioned into
slices by sort order. The window is evaluated within each slice, and a second window over one summary
row per slice adds the contribution of the other slices. Every other key has a single slice, so the
table is still shuffled only once.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketlake.operators.skew import (
    find_hot_keys,
    sample_for_planning,
    get_salt_bucket_count,
)


class WindowFunction(NamedTuple):
    """A window function in three steps: evaluate within a slice, summarize each slice, and combine the results."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize_slice: Callable[[Column, Column], Column]
    add_other_slices: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: Column) -> WindowFunction:
    """Build a window function for the last non-null value in the preceding rows."""
    return WindowFunction(
        value,
        lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda column, sort_key: F.max_by(column, F.when(column.isNotNull(), sort_key)),
        F.coalesce,
    )


def next_value(value: Column) -> WindowFunction:
    """Build a window function for the next row's value (null on the last row). ``value`` must be non-null."""
    return WindowFunction(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def max_before(value: Column) -> WindowFunction:
    """Build a window function for the maximum non-null value in the preceding rows."""
    return WindowFunction(
        value,
        lambda column, window: F.max(column).over(_preceding_rows(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def sum_before(value: Column) -> WindowFunction:
    """Build a window function for the sum of the preceding rows (0 on the first row)."""
    return WindowFunction(
        value,
        lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_rows(window)), F.lit(0)
        ),
        lambda column, _: F.sum(column),
        lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


class SlicedWindow:
    """A window that splits a table's hot keys into slices, reusable for tables filtered or aggregated from it.

    ``position`` must be numeric, non-null and non-decreasing in each key's sort order. Its quantiles are
    used as slice boundaries to keep slice sizes balanced.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], position: Column):
        self._keys = list(keys)
        self._position = position.cast("double")
        self._is_hot = find_hot_keys(df, keys)
        self._fences = (
            []
            if self._is_hot is None
            else self._find_fences(sample_for_planning(df).filter(self._is_hot))
        )

    def scan(
        self, df: DataFrame, order_by: Sequence[str], **window_fns: WindowFunction
    ) -> DataFrame:
        """Add a column for each named window function. ``order_by`` must be unique within each key.

        The result may also include a ``_slice`` column, which lets a subsequent scan avoid a shuffle.
        """
        if not self._fences:
            key_window = Window.partitionBy(*self._keys).orderBy(*order_by)
            return df.withColumns(
                {name: fn.over(fn.value, key_window) for name, fn in window_fns.items()}
            )

        sliced = df if "_slice" in df.columns else self._with_slice(df)
        # Safe to broadcast: one row per hot key and slice, with at most get_salt_bucket_count() of each.
        other_slices = F.broadcast(
            self._other_slices(sliced.filter(self._is_hot), order_by, window_fns)
        )
        slice_window = Window.partitionBy(*self._keys, "_slice").orderBy(*order_by)
        return (
            sliced.withColumns(
                {
                    name: fn.over(fn.value, slice_window)
                    for name, fn in window_fns.items()
                }
            )
            .withColumn("_key", F.struct(*self._keys))
            .join(other_slices, ["_key", "_slice"], "left")
            .withColumns(
                {
                    name: fn.add_other_slices(F.col(name), F.col(f"_others.{name}"))
                    for name, fn in window_fns.items()
                }
            )
            .drop("_key", "_others")
        )

    def _find_fences(self, hot_rows: DataFrame) -> list[float]:
        num_slices = get_salt_bucket_count(hot_rows.sparkSession)
        probabilities = ", ".join(
            str(index / num_slices) for index in range(1, num_slices)
        )
        quantiles = F.percentile_approx(
            self._position, F.expr(f"array({probabilities})"), 4 * num_slices
        )
        return sorted(set(hot_rows.agg(quantiles).first()[0] or []))

    def _with_slice(self, df: DataFrame) -> DataFrame:
        with_position = df.withColumn(
            "_position", F.when(self._is_hot, self._position).otherwise(-math.inf)
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self._fences, math.inf],
            inputCol="_position",
            outputCol="_slice",
        )
        return bucketizer.transform(with_position).selectExpr(
            "* EXCEPT (_position, _slice)", "INT(_slice) AS _slice"
        )

    def _other_slices(
        self,
        hot_rows: DataFrame,
        order_by: Sequence[str],
        window_fns: dict[str, WindowFunction],
    ) -> DataFrame:
        summaries = [
            fn.summarize_slice(fn.value, F.struct(*order_by)).alias(name)
            for name, fn in window_fns.items()
        ]
        cross_slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        contributions = [
            fn.over(F.col(name), cross_slice_window).alias(name)
            for name, fn in window_fns.items()
        ]
        return (
            hot_rows.groupBy(*self._keys, "_slice")
            .agg(*summaries)
            .select(
                F.struct(*self._keys).alias("_key"),
                "_slice",
                F.struct(*contributions).alias("_others"),
            )
        )
