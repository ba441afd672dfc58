"""Concurrent submission of independent Spark jobs, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Collection, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def map_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Collection[Item],
    after: Callable[[Item], Iterable[Item]] = lambda _: (),
) -> dict[Item, Result]:
    """Run `job` concurrently for a small number of items, wait for all, and raise the first failure.

    `after` returns an item's dependencies, which must precede it in `items`.
    """
    futures: dict[Item, Future] = {}

    def run(item: Item) -> Result:
        for dependency in after(item):
            futures[dependency].result()
        return job(item)

    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        for item in items:
            futures[item] = pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run), item
            )
        return {item: future.result() for item, future in futures.items()}


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run a few independent steps concurrently and return their results."""
    return list(map_in_parallel(spark, lambda step: step(), steps).values())
