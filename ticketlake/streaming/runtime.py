"""Shared streaming utilities: sources, checkpoints and idempotent writes.

On restart, Spark reruns the last uncommitted batch with the same id and rows. Merges are already
idempotent; appends are made idempotent by committing the batch id along with the rows.

No job sets a watermark, because data can arrive days late and none of it may be dropped. Most jobs store
their state in narrow tables. The two aggregation jobs keep a few numbers per key in Spark's state store;
on a cluster, use the RocksDB state store for them.
"""

import contextlib
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.clock import timestamp_literal
from ticketlake.operators.joins import bloom_semi_join
from ticketlake.operators.merge import null_safe_anti_join
from ticketlake.scratch import (
    materialize_with_metrics,
    new_scratch_path,
    temporary_steps,
)
from ticketlake.sinks.table import Table
from ticketlake.warehouse import Warehouse

_MIN_ROWS_PER_FILE = 10_000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay_parquet_as_stream(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay existing Parquet data in roughly ``num_batches`` micro-batches to backfill a streaming job.

    Batches consist of whole files, so input with too few files is first split into a scratch copy.
    """
    df = spark.read.schema(schema).parquet(path)
    if _count_files(df) < num_batches:
        rows_per_batch = df.count() / num_batches
        num_tasks = min(
            max(rows_per_batch // _MIN_ROWS_PER_FILE, 1),
            spark.sparkContext.defaultParallelism,
        )
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    num_files = _count_files(df)
    return read_parquet_stream(
        spark,
        path,
        schema,
        1 if num_files <= num_batches + 1 else math.ceil(num_files / num_batches),
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a checkpointed query that passes each batch's new or updated rows to ``process_batch``.

    ``every`` is the trigger interval, e.g. ``'1 minute'``. If omitted, process all available data and stop.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(warehouse.spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _limit_state_partitions(stream.sparkSession):
        return writer_with_trigger.option(
            "checkpointLocation", warehouse.path(f"_checkpoints/{name}")
        ).start()


def append_batch_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch's rows unless a previous attempt already committed them."""
    if table.version().notes.get("batch_id", -1) < batch_id:
        table.append(df, batch_id=batch_id)


def get_new_records(
    batch_df: DataFrame, log_table: Table, time_column: str
) -> DataFrame:
    """Return the batch's distinct rows that are not in ``log_table``, scanning only the batch's time range."""
    deduplicated, time_range = materialize_with_metrics(
        batch_df.distinct(),
        f"min({time_column}) AS since",
        f"max({time_column}) AS until",
        spark=log_table.spark,
    )
    existing = log_table.read().filter(
        F.col(time_column).between(
            timestamp_literal(time_range["since"]),
            timestamp_literal(time_range["until"]),
        )
    )
    return null_safe_anti_join(
        deduplicated,
        bloom_semi_join(
            existing, deduplicated, f"xxhash64({', '.join(deduplicated.columns)})"
        ),
        deduplicated.columns,
    )


def _count_files(df: DataFrame) -> int:
    """Count input files in the JVM, since ``DataFrame.inputFiles`` makes one Py4J call per file name."""
    return len(df._jdf.inputFiles())


@contextlib.contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, limit queries started in this context to one state partition per core.

    Unlike shuffle partitions, state partitions are not coalesced, and each writes its own files every batch.
    """
    original_partitions = spark.conf.get(_PARTITIONS_SETTING)
    sc = spark.sparkContext
    if (
        not sc.master.startswith("local")
        or int(original_partitions) <= sc.defaultParallelism
    ):
        yield
        return
    spark.conf.set(_PARTITIONS_SETTING, sc.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS_SETTING, original_partitions)
