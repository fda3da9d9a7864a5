"""Pair generation for co-occurring array elements and for strings at edit distance 1."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.columns import quote

_MEMBERS_PER_STRIP = 16


def aggregate_co_occurrences(
    df: DataFrame, array_column: str, **measures: Callable[[str], Column]
) -> DataFrame:
    """Aggregate ``measures`` for each pair ``(first, second)`` of co-occurring elements, with ``first < second``.

    ``array_column`` must contain arrays of distinct values. Each measure maps a column of ``df`` to a
    function that can re-aggregate its own partial results, such as sum, min or max.

    Each sorted array is expanded into suffixes, and the first few elements of each suffix are paired with
    all later ones. Identical suffixes are pre-aggregated, so a frequent array generates its pairs only once.
    The same shuffle distributes the suffixes of a very large array across tasks.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    start_positions = f"explode(IF(size(_members) > 1, sequence(1, size(_members) - 1, {_MEMBERS_PER_STRIP}), NULL))"
    suffixes = (
        df.select(*measures, F.sort_array(array_column).alias("_members"))
        .selectExpr("*", f"{start_positions} AS _start")
        .groupBy(F.expr("slice(_members, _start, size(_members)) AS _strip"))
        .agg(*agg_exprs)
    )
    return (
        suffixes.selectExpr(
            "*", f"posexplode(slice(_strip, 1, {_MEMBERS_PER_STRIP})) AS (_at, first)"
        )
        .selectExpr(
            *measures,
            "first",
            "explode(slice(_strip, _at + 2, size(_strip))) AS second",
        )
        .groupBy("first", "second")
        .agg(*agg_exprs)
    )


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all distinct pairs ``(text_a, text_b)`` at Levenshtein distance 1, with ``text_a < text_b``.

    Uses symmetric delete blocking: the blocking keys of a string are the string itself and each of its
    single-character deletions. Strings one edit apart always share a block, and a block only holds strings
    within one edit of its key. Blocks therefore do not grow with the table, and a common prefix or suffix
    alone produces no candidates.
    """
    deletion_variant = "IF(_at = 0, text, overlay(text PLACING '' FROM _at FOR 1))"
    blocks = (
        df.selectExpr(
            f"{quote(column)} AS text",
            f"explode(sequence(0, length({quote(column)}))) AS _at",
        )
        .selectExpr("text", f"xxhash64({deletion_variant}) AS _file")
        .hint("merge")
    )
    return (
        blocks.withColumnRenamed("text", "text_a")
        .join(blocks.withColumnRenamed("text", "text_b"), "_file")
        .filter("text_a < text_b AND levenshtein(text_a, text_b, 1) = 1")
        .select("text_a", "text_b")
        .distinct()
    )
