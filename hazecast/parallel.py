"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a bounded thread pool, inheriting the caller's job group.

    A model fit is a long sequence of short jobs, so running one fit at a time leaves the cluster idle between jobs.
    """
    pool = ThreadPoolExecutor(PARALLEL_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent tasks concurrently and return their results in order."""
    return parallel_map(spark, lambda task: task(), tasks)
