"""Run independent steps concurrently to improve cluster utilisation."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 3


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run ``steps`` in a thread pool and return their results in order.

    Each step inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
