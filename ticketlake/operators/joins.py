"""Skew-aware joins between a large fact table and a dimension that may be too large to broadcast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.columns import Sql, quote
from ticketlake.operators.skew import (
    broadcast_limit,
    find_hot_keys,
    find_hot_keys_per_key_set,
    fits_broadcast,
    get_salt_bucket_count,
)

_MAX_BLOOM_WORDS = 1 << 22
_BYTES_PER_BLOOM_ROW = 16


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to a ``dimension`` that has few rows per key. Null keys never match.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise both sides are
    shuffled, and hot keys are salted using the ``spread_by`` columns. Pass ``key_source`` to detect
    hot keys from a DataFrame that is cheaper to compute than ``facts``.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    is_hot = find_hot_keys(facts if key_source is None else key_source, keys)
    return salted_join(facts, dimension, keys, spread_by, is_hot, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    is_hot: Column | None,
    how: str = "left",
) -> DataFrame:
    """Run a salted join (inner, left, semi or anti), replicating dimension rows for hot keys only.

    The salt is a hash of the ``spread_by`` columns, so a retried task sends each row to the same partition.
    """
    if is_hot is None:
        return facts.join(dimension, list(keys), how)
    num_buckets = F.when(is_hot, get_salt_bucket_count(facts.sparkSession)).otherwise(1)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_buckets).cast("int")
    )
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def lookup_by_roles(
    facts: DataFrame,
    roles: Mapping[str, str],
    dimension: DataFrame,
    dimension_key: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a role-playing dimension once per role, using the same strategy as :func:`lookup_join`.

    ``roles`` maps each role to its foreign key in ``facts``. Dimension columns are added as
    ``<role>_<column>``. Unmatched facts are kept, and multiple matches produce multiple rows.
    """
    role_dimensions = {
        key: dimension.toDF(
            *[
                key if name == dimension_key else f"{role}_{name}"
                for name in dimension.columns
            ]
        )
        for role, key in roles.items()
    }
    if fits_broadcast(dimension):
        for key, role_dimension in role_dimensions.items():
            facts = facts.join(F.broadcast(role_dimension), key, "left")
        return facts
    hot_key_predicates = find_hot_keys_per_key_set(
        facts, [[key] for key in role_dimensions]
    )
    for (key, role_dimension), is_hot in zip(
        role_dimensions.items(), hot_key_predicates
    ):
        facts = salted_join(facts, role_dimension, [key], spread_by, is_hot)
    return facts


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``batch`` before joining the two.

    Filtering during the scan keeps unrelated rows out of the join's shuffle. The filter is exact if the
    batch's keys can be broadcast. Otherwise a Bloom filter is used, which may keep false positives.
    """
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys):
        return table.join(F.broadcast(batch_keys), list(keys), "left_semi")
    return bloom_semi_join(
        table, batch_keys, f"xxhash64({', '.join(map(quote, keys))})"
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, hash_expr: Sql) -> DataFrame:
    """Return a superset of the rows of ``df`` whose 64-bit hash occurs in ``keys_df``, without shuffling ``df``.

    The Bloom filter is a table of 64-bit words, sized from the broadcast threshold. Adding keys raises
    the false positive rate, but the filter never exceeds that size.
    """
    num_words = min(
        broadcast_limit(df.sparkSession) // _BYTES_PER_BLOOM_ROW, _MAX_BLOOM_WORDS
    )
    if num_words <= 0:
        return df
    word_index = f"shiftrightunsigned({hash_expr}, 12) % {num_words} AS _word"
    bitmask = f"(shiftleft(1L, INT({hash_expr} & 63)) | shiftleft(1L, INT(shiftright({hash_expr}, 6) & 63)))"
    bloom_filter = keys_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = df.selectExpr("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(f"_bits & {bitmask} = {bitmask}").drop("_word", "_bits")
