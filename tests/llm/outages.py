"""Simulate executor loss during a running query in a local session."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


class ShuffleLossSimulator:
    """Runs a plan's shuffles, then unregisters every other map output and counts them in ``lost``.

    The next action must recompute the lost outputs from their lineage and combine them with the remaining ones.
    """

    def __init__(self):
        self.lost = 0

    def __call__(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        rdd = df._jdf.queryExecution().toRdd()
        spark_env = spark.sparkContext._jsc.sc().env()
        tracker = spark_env.mapOutputTracker()
        address = spark_env.blockManager().shuffleServerId()
        for shuffle_id, n_tasks in set(_find_upstream_shuffles(rdd, set())):
            for map_index in range(shuffle_id % min(n_tasks, 2), n_tasks, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, address)
                self.lost += 1
        return DataFrame(
            spark._jsparkSession.internalCreateDataFrame(rdd, df._jdf.schema(), False),
            spark,
        )


def _find_upstream_shuffles(
    rdd: JavaObject, seen: set[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(shuffle id, map task count)`` for each shuffle in the RDD's lineage with at least one map task."""
    dependencies = rdd.dependencies()
    for dependency in map(dependencies.apply, range(dependencies.size())):
        parent = dependency.rdd()
        if (
            dependency.getClass().getSimpleName() == "ShuffleDependency"
            and parent.getNumPartitions()
        ):
            yield dependency.shuffleId(), parent.getNumPartitions()
        if parent.id() not in seen:
            seen.add(parent.id())
            yield from _find_upstream_shuffles(parent, seen)
