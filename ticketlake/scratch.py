"""Materialize intermediate results to shared storage so that they survive executor loss."""

import contextlib
import contextvars
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketlake.sinks.files import FileSystemClient

_temporary_folders: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "temporary_folders"
)
_materialized_folders: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(df: DataFrame, *metric_exprs: str) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates to ``df`` as observed metrics, computed during its first action."""
    observation = Observation()
    return df.observe(observation, *map(F.expr, metric_exprs)), observation


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back using ``spark``, which defaults to the DataFrame's own session.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    _temporary_folders.get([]).append(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, *metric_exprs: str, spark: SparkSession | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute named SQL aggregates in the same pass."""
    observed_df, observation = observe_metrics(df, *metric_exprs)
    return materialize(observed_df, spark), observation.get


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_folders.pop(df, None):
            FileSystemClient(df.sparkSession, path).remove(path)


def retain_materialized(df: DataFrame) -> DataFrame:
    """Exclude a :func:`materialize` result from cleanup by the enclosing :func:`temporary_steps` block."""
    temp_paths = _temporary_folders.get([])
    temp_paths[:] = [path for path in temp_paths if path != _materialized_folders[df]]
    return df


@contextlib.contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that :func:`materialize` created inside this block."""
    temp_paths: list[str] = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            FileSystemClient(spark, path).remove(path)
