"""Jaccard similarity between sets of ``words``, represented as sorted arrays of 64-bit hashes.

Ticket titles are short and use a small vocabulary, so many are similar and enumerating all similar pairs
takes quadratic time. Top-k search avoids this by searching at high similarity levels first. Near-duplicate
clustering is exact, but keeps only the edges that can affect the connected components.
"""

import functools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.columns import Sql
from ticketlake.operators.joins import bloom_semi_join, lookup_join, salted_join
from ticketlake.operators.skew import find_hot_keys, repartition_small_scan
from ticketlake.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

_MAX_SMALL_SET_SIZE = 16
# A pair at a search level's similarity collides in each band with probability 1/8, giving 96% recall overall.
_BANDS, _BAND_CHANCE = 24, 1 / 8
_SIMILARITY_LEVELS = (Fraction(4, 5), Fraction(2, 3))


def find_top_k_similar(
    queries: DataFrame, corpus: DataFrame, k: int, threshold: Fraction
) -> DataFrame:
    """Return the ``k`` most similar corpus rows for each query ``(id, words)`` as ``(id, match, similarity)``.

    Matches must have a similarity of at least ``threshold``. Candidates come from MinHash LSH and are scored
    exactly; a few percent of the weakest matches are missed. The search starts with long bands, which produce
    small buckets, and only queries with fewer than ``k`` matches at one level continue to the shorter bands of
    the next. Bucket sizes are not capped. Identical query sets are deduplicated, and at most ``k`` corpus rows
    are kept per distinct set.
    """
    queries = materialize(
        queries.selectExpr("id", "words", "xxhash64(words) AS set_id")
    ).filter("size(words) > 0")
    pending = queries.select("set_id", "words").distinct()
    corpus_sets = _top_k_per_key(
        corpus.selectExpr("id AS match", "words AS match_words"),
        ["match_words"],
        ["match"],
        k,
    )
    corpus_sets = materialize(corpus_sets).filter("size(match_words) > 0")
    prior_matches = []
    for level in [
        *[level for level in _SIMILARITY_LEVELS if level > threshold],
        threshold,
    ]:
        query_buckets = _assign_lsh_buckets(pending, "words", level)
        corpus_buckets = _assign_lsh_buckets(corpus_sets, "match_words", level)
        matches = functools.reduce(
            DataFrame.union,
            prior_matches,
            _score_candidate_pairs(query_buckets, corpus_buckets, threshold),
        )
        top_matches = materialize(
            _top_k_per_key(
                matches.distinct(), ["set_id"], [F.desc("similarity"), "match"], k
            )
        )
        delete_materialized(query_buckets, corpus_buckets, *prior_matches)
        completed = (
            top_matches.filter(f"similarity >= {float(level)}D")
            .groupBy("set_id")
            .count()
            .filter(f"count = {k}")
        )
        pending = (
            queries.select("set_id", "words")
            .distinct()
            .join(completed, "set_id", "left_anti")
        )
        prior_matches = [top_matches]
    return lookup_join(queries, top_matches, ["set_id"], ["id"], "inner").select(
        "id", "match", "similarity"
    )


def find_near_duplicate_edges(
    items: DataFrame,
    blocking_keys: Sequence[str],
    max_gap: int,
    threshold: Fraction,
    min_crowd: int = 256,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full set of near-duplicate pairs.

    Items ``(id, time, words)`` are near duplicates if they match on ``blocking_keys``, differ by at most
    ``max_gap`` in ``time`` (which must be non-negative), and have a similarity of at least ``threshold``.
    Time is bucketed into periods of length ``max_gap``, so edges only connect the same or adjacent periods.
    Identical sets within a period are linked and treated as one item.

    Sets are compared using prefix filtering. In dense periods where that would be more expensive, small sets
    are instead indexed by every subset a near duplicate could share, and linked to a few anchors per subset.
    """
    period_keys = [*blocking_keys, "period"]
    items = materialize(items.selectExpr("*", f"time DIV {max_gap} AS period")).filter(
        "size(words) > 0"
    )
    agg_exprs = [
        "min(id) AS id",
        "count(*) AS n",
        "min(time) AS earliest",
        "max(time) AS latest",
    ]
    sets = materialize(
        items.groupBy(*period_keys, "words").agg(*map(F.expr, agg_exprs))
    )
    duplicate_sets = sets.filter("n > 1").selectExpr(*period_keys, "words", "id AS a")
    edges = lookup_join(
        items, duplicate_sets, [*period_keys, "words"], ["id"], "inner"
    ).selectExpr("a", "id AS b")

    dense_periods = (
        sets.groupBy(*period_keys)
        .agg(F.expr("count(*) AS crowd"))
        .filter(f"crowd > {min_crowd}")
    )
    dense_periods, metrics = materialize_with_metrics(
        dense_periods, "count(*) AS crowds"
    )
    subset_counts = ", ".join(
        str(_count_subsets(size, threshold)) for size in range(_MAX_SMALL_SET_SIZE + 1)
    )
    sets = lookup_join(sets, dense_periods, period_keys, ["id"]).selectExpr(
        "*", f"crowd > get(array({subset_counts}), size(words)) filed"
    )

    unindexed = sets.filter("filed IS NOT TRUE").withColumn(
        "period", F.expr("explode(sequence(period - 1, period + 1))")
    )
    similar_pairs = _prefix_filter_join(unindexed, sets, threshold, period_keys)
    within_max_gap = (
        f"a.earliest - b.latest <= {max_gap} AND b.earliest - a.latest <= {max_gap}"
    )
    edges = edges.union(
        similar_pairs.filter(f"(a.id < b.id OR b.filed) AND {within_max_gap}").select(
            "a.id", "b.id"
        )
    )
    if metrics["crowds"]:
        edges = edges.union(
            _link_to_anchors(
                _explode_subsets(sets.filter("filed"), threshold),
                blocking_keys,
                max_gap,
                threshold,
            )
        )
    return edges.filter("a != b")


def _assign_lsh_buckets(
    sets: DataFrame, words_column: str, level: Fraction
) -> DataFrame:
    """Assign each set one ``bucket`` per MinHash band, with the band length tuned for similarity ``level``."""
    rows_per_band = max(
        round(math.log(_BAND_CHANCE) / math.log(min(level, _SIMILARITY_LEVELS[0]))), 1
    )
    minhashes = [
        f"array_min(transform({words_column}, word -> xxhash64(word, band, {row})))"
        for row in range(rows_per_band)
    ]
    banded = repartition_small_scan(sets).selectExpr(
        "*", f"explode(sequence(1, {_BANDS})) AS band"
    )
    return materialize(
        banded.selectExpr(
            "* EXCEPT (band)", f"xxhash64({', '.join(minhashes)}) AS bucket"
        )
    )


def _score_candidate_pairs(
    query_buckets: DataFrame, corpus_buckets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute exact Jaccard similarity for pairs that share a bucket, keeping those that meet ``threshold``."""
    intersection_size = "size(array_intersect(words, match_words))"
    union_size = f"size(words) + size(match_words) - {intersection_size}"
    pairs = _shuffle_join(
        bloom_semi_join(corpus_buckets, query_buckets, "bucket"),
        query_buckets,
        ["bucket"],
        ["match"],
    )
    similar_pairs = pairs.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    )
    return similar_pairs.selectExpr(
        "set_id", "match", f"{intersection_size} / ({union_size}) AS similarity"
    )


def _link_to_anchors(
    subsets: DataFrame, blocking_keys: Sequence[str], max_gap: int, threshold: Fraction
) -> DataFrame:
    """Link each indexed set to the near-duplicate anchors in its subset buckets.

    Among sets with the same size, bucket and period, the latest is the anchor for the next period, and the
    earliest is the anchor for the current and previous periods. If two sets are near duplicates, each is also
    a near duplicate of the other's anchor, and the anchors are linked in turn.
    """
    bucket_keys = [*blocking_keys, "subset"]
    members = subsets.selectExpr(
        *bucket_keys,
        "period",
        "shared",
        "id",
        "size(words) AS size",
        "earliest",
        "latest",
    )
    agg_exprs = [
        "min(earliest) first_at",
        "min_by(id, earliest) first",
        "max(latest) last_at",
        "max_by(id, latest) last",
    ]
    stack_expr = "stack(3, period - 1, first, first_at, period, first, first_at, period + 1, last, last_at)"
    anchors = (
        members.groupBy(*bucket_keys, "period", "size")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *bucket_keys,
            "size AS anchor_size",
            f"{stack_expr} AS (offered_to, anchor, anchor_at)",
        )
        .withColumnRenamed("offered_to", "period")
    )
    return (
        _shuffle_join(members, anchors, [*bucket_keys, "period"], ["id"])
        .filter(_meets_threshold("shared", "size + anchor_size - shared", threshold))
        .filter(f"anchor_at BETWEEN earliest - {max_gap} AND latest + {max_gap}")
        .select("id", "anchor")
        .distinct()
    )


def _meets_threshold(numerator: Sql, denominator: Sql, threshold: Fraction) -> Sql:
    """Build the predicate ``numerator / denominator >= threshold`` using integer arithmetic."""
    return f"({numerator}) * {threshold.denominator} >= ({denominator}) * {threshold.numerator}"


def _count_subsets(size: int, threshold: Fraction) -> int:
    return sum(
        math.comb(size, subset_size)
        for subset_size in range(math.ceil(threshold * size), size + 1)
    )


def _explode_subsets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one row per subset that a similar set could share, with its hash in ``subset`` and size in ``shared``."""
    subsets = sets.selectExpr(
        "*",
        "aggregate(words, 0L, (hash, word) -> hash ^ word) AS subset",
        "size(words) AS shared",
        "0 AS _dropped",
    )
    # Each iteration drops one more word, at a later position than the last. A null position marks a final subset.
    can_drop = f"_dropped < size(words) AND {_meets_threshold('shared - 1', 'size(words)', threshold)}"
    drop_positions = f"array_append(IF({can_drop}, sequence(_dropped + 1, size(words)), array()), INT(NULL))"
    for _ in range(math.floor(_MAX_SMALL_SET_SIZE * (1 - threshold))):
        subsets = subsets.selectExpr(
            "* EXCEPT (_dropped)", f"explode({drop_positions}) AS _dropped"
        ).withColumns(
            {
                "subset": F.expr("subset ^ coalesce(element_at(words, _dropped), 0)"),
                "shared": F.expr("shared - INT(_dropped IS NOT NULL)"),
            }
        )
    return subsets.drop("_dropped")


def _prefix_filter_join(
    small_df: DataFrame, large_df: DataFrame, threshold: Fraction, on: Sequence[str]
) -> DataFrame:
    """Return pairs of similar rows, ``a`` from ``small_df`` and ``b`` from ``large_df``, with equal ``on`` columns.

    All sets must use the same word ordering. Similar sets then share a word in their prefixes, and
    each pair is evaluated only for its first common word.
    """

    def explode_prefix(sets: DataFrame, side: str) -> DataFrame:
        max_unmatched = f"size(words) * {threshold.denominator - threshold.numerator} DIV {threshold.denominator}"
        prefix_words = f"posexplode(slice(words, 1, INT({max_unmatched}) + 1)) AS (at_{side}, word)"
        return sets.selectExpr(
            *on, f"id AS id_{side}", f"struct(*) AS {side}", prefix_words
        )

    def is_similar(overlap: Sql) -> Sql:
        return _meets_threshold(
            overlap, f"size(a.words) + size(b.words) - {overlap}", threshold
        )

    positional_filter = is_similar("least(size(a.words) - at_a, size(b.words) - at_b)")
    is_first_common_word = (
        "NOT arrays_overlap(slice(a.words, 1, at_a), slice(b.words, 1, at_b))"
    )
    intersection_size = "size(array_intersect(a.words, b.words))"
    return (
        _shuffle_join(
            explode_prefix(large_df, "b"),
            explode_prefix(small_df, "a"),
            [*on, "word"],
            ["id_b"],
        )
        .filter(
            f"IF({positional_filter} AND {is_first_common_word}, {is_similar(intersection_size)}, false)"
        )
        .selectExpr(
            "a",
            "b",
            f"{intersection_size} / (size(a.words) + size(b.words) - {intersection_size}) AS similarity",
        )
    )


def _sort_words_by_rarity(sets: DataFrame) -> DataFrame:
    """Sort each set by ascending word frequency so that prefix filtering joins on its rarest words."""
    other_columns = [name for name in sets.columns if name != "words"]
    exploded = sets.selectExpr(*other_columns, "explode(words) AS word")
    with_counts = _shuffle_join(
        exploded, exploded.groupBy("word").count(), ["word"], ["id"]
    )
    return with_counts.groupBy(*other_columns).agg(
        F.expr("sort_array(collect_list(struct(count, word))).word AS words")
    )


def _top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, k: int
) -> DataFrame:
    """Return the first ``k`` rows per key. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {k}").drop("_place")


def _shuffle_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner-join without broadcasting, because size estimates do not account for exploded rows."""
    return salted_join(
        large_df,
        small_df.hint("merge"),
        keys,
        spread_by,
        find_hot_keys(large_df, keys),
        "inner",
    )
