"""Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, names: Iterable[Name], action: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run ``action(name)`` concurrently for each name. All finish before any error is raised."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


class ResultCache:
    """A thread-safe cache. The first caller for a key computes the result while others block."""

    def __init__(self):
        self._results, self._locks = {}, {}

    def get(self, key: str, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
