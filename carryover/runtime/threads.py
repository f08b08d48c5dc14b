"""Submit independent Spark jobs concurrently to make use of otherwise idle executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def submit(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    func: Callable[..., Result],
    *args: object,
) -> Future[Result]:
    """Submit `func` to a thread pool, inheriting the caller's job group and scratch scope."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(func), *args
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> dict[Item, Result]:
    """Apply `func` to each item, using one thread per item, and return results in input order."""
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = {item: submit(pool, spark, func, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
