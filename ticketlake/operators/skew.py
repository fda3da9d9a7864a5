"""Size estimation and hot-key detection, shared by the join and window operators.

These estimates only affect partitioning. Results are the same regardless of which keys are treated as hot.
"""

import contextlib
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.columns import quote

# Session setting: keys with fewer rows than this are never treated as hot.
MIN_ROWS_SETTING = "spark.ticketlake.skew.minRows"
_DEFAULT_MIN_ROWS = 10_000
_BYTES_PER_NARROW_ROW = 16
# Sizes are estimated from compressed files; rows are several times larger in memory.
_SIZE_EXPANSION_FACTOR = 4
_MIN_PARTS, _MAX_PARTS = 32, 512
_SKETCH_COUNTERS_PER_PART = 16
_MIN_BYTES_PER_TASK = 64 << 10
_SMALL_BYTES_PER_CORE = 2 << 20
_SAMPLE_BYTES = 8 << 20
# Size estimates can be far too high. This lower bound keeps significantly skewed keys in the sample.
_MIN_SAMPLE_FRACTION = 1e-5
_UNKNOWN_BYTES = 1 << 56
_MAX_SHUFFLE_TASKS = 1 << 17
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MIN_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes scaled to the selected columns, or a huge value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )


@contextlib.contextmanager
def tasks_sized_for(*dfs: DataFrame) -> Iterator[None]:
    """Temporarily raise the shuffle partition count so the uncompressed ``dfs`` fit the advisory partition size.

    Spark coalesces small partitions of an aggregation but never splits large ones, so with a fixed partition
    count, task size grows with the input. ``repartition`` would shuffle the rows before partial aggregation.
    Settings are never lowered and are restored on exit.
    """
    spark = dfs[0].sparkSession
    size_bytes = _SIZE_EXPANSION_FACTOR * sum(map(_estimate_capped_bytes, dfs))
    num_partitions = min(
        math.ceil(size_bytes / get_advisory_partition_bytes(spark)), _MAX_SHUFFLE_TASKS
    )
    original_conf = {
        name: spark.conf.get(name, None)
        for name, count in _get_shuffle_partition_settings(spark).items()
        if count < num_partitions
    }
    for name in original_conf:
        spark.conf.set(name, num_partitions)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_shuffle_partition_settings(spark: SparkSession) -> dict[str, int]:
    """Return the settings that control the session's shuffle partition count, with their effective values."""
    num_partitions = int(spark.conf.get(_PARTITIONS_SETTING))
    if any(spark.conf.get(name).lower() == "false" for name in _COALESCING_SETTINGS):
        return {_PARTITIONS_SETTING: num_partitions}
    defaults = {
        _INITIAL_PARTITIONS_SETTING: num_partitions,
        _MIN_PARTITIONS_SETTING: spark.sparkContext.defaultParallelism,
    }
    return {
        name: int(spark.conf.get(name, None) or default)
        for name, default in defaults.items()
    }


def _estimate_capped_bytes(df: DataFrame) -> int:
    """Cap :func:`estimate_size_bytes` at the sum of known source sizes, since join estimates multiply input sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    return min(
        estimate_size_bytes(df),
        sum(size for size in leaf_sizes if size < _UNKNOWN_BYTES),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold. Not valid after an explode, which the estimate ignores."""
    return _SIZE_EXPANSION_FACTOR * estimate_size_bytes(df) <= broadcast_limit(
        df.sparkSession
    )


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a hot key: a few per core, within fixed bounds."""
    return min(max(4 * spark.sparkContext.defaultParallelism, _MIN_PARTS), _MAX_PARTS)


def sample_for_planning(df: DataFrame) -> DataFrame:
    """Sample ``df`` to estimate its key distribution. The sample is never used in results.

    Sampling keeps the sketches, which are merged in a single task, from growing with the table.
    """
    fraction = _sample_fraction(estimate_size_bytes(df))
    return df.sample(fraction, seed=0) if fraction < 1 else df


def _sample_fraction(size_bytes: int) -> float:
    return max(_SAMPLE_BYTES / max(size_bytes, _SAMPLE_BYTES), _MIN_SAMPLE_FRACTION)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys (including null) that exceed one salt bucket's share of rows, or None if none do."""
    return find_hot_keys_per_key_set(df, [keys])[0]


def find_hot_keys_per_key_set(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Return the :func:`find_hot_keys` predicate for each key set, computed in a single pass.

    Each key set gets a frequent-items sketch, from which at most :func:`get_salt_bucket_count` hashes are collected.
    """
    df = df.selectExpr(*sorted({quote(key) for keys in key_sets for key in keys}))
    min_rows = int(df.sparkSession.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    size_bytes = estimate_size_bytes(df)
    if size_bytes < min_rows * _BYTES_PER_NARROW_ROW:
        return [None] * len(key_sets)
    num_buckets = get_salt_bucket_count(df.sparkSession)
    hash_exprs = [f"xxhash64({', '.join(map(quote, keys))})" for keys in key_sets]
    sketch_exprs = [
        f"approx_top_k({hash_expr}, {num_buckets}, {num_buckets * _SKETCH_COUNTERS_PER_PART})"
        for hash_expr in hash_exprs
    ]
    sample_count, *frequent_items = (
        sample_for_planning(df).selectExpr("count(*)", *sketch_exprs).first()
    )
    threshold = max(sample_count / num_buckets, min_rows * _sample_fraction(size_bytes))
    hot_hashes = [
        ", ".join(f"{item}L" for item, count in items if count > threshold)
        for items in frequent_items
    ]
    return [
        F.expr(f"{hash_expr} IN ({items})") if items else None
        for hash_expr, items in zip(hash_exprs, hot_hashes)
    ]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across the available cores before expensive per-row work.

    Spark reads a few megabytes in a single task, regardless of how much JSON they decompress to. Larger inputs
    already have enough splits and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )
