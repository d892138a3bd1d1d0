"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

import functools
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Calls inherit the caller's job group and scheduler pool. The first exception is re-raised, and calls that
    have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda task: task(), tasks)


def once(task: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``task`` on the first call and caches the result for all callers."""
    cached_task = functools.cache(task)
    lock = threading.Lock()

    def wrapper() -> Result:
        with lock:
            return cached_task()

    return wrapper
