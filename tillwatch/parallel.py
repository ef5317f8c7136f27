"""Helpers for submitting independent Spark jobs concurrently."""

from collections import deque
from collections.abc import Callable, Generator, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool to improve core utilization.

    The steps inherit the caller's job group and scratch scope. Waits for all steps to finish,
    then returns their results in submission order or raises the first error.
    """
    return list(in_order(spark, steps, len(steps)))


def in_order(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], max_workers: int
) -> Generator[Any, None, None]:
    """Run up to ``max_workers`` steps at a time, yielding results in submission order.

    This is the lazy, bounded-concurrency variant of ``run_concurrently``.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures: deque[Future] = deque()
        for step in steps:
            futures.append(
                pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            )
            if len(futures) == max_workers:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()
