"""Run independent Spark actions concurrently."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in order. Errors are raised only after all finish.

    A quarantine write is a series of small stages that underutilizes the cluster, so running it alongside
    the main write adds little overhead. The actions inherit the caller's job group and scheduler pool.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target)
            for target in thread_targets
        ]
    return [future.result() for future in futures]
