"""Run independent Spark actions concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions concurrently and return results in order. Errors are raised after all finish.

    The actions inherit the caller's job group and scratch scope.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
