"""Concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_MAX_THREADS = 9


def parallel_map(
    spark: SparkSession, func: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Map ``func`` over ``items`` in a thread pool, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
