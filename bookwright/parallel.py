"""Run independent Spark actions concurrently, so that a small final stage does not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")
_MAX_THREADS = 10


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run steps in a thread pool and return their results by name.

    Threads inherit the caller's job group, scheduler pool and scratch scope.
    If a step fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=_MAX_THREADS) as executor:
        futures = {
            name: executor.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


class locked_cached_property(cached_property):
    """A thread-safe cached property. Concurrent callers wait for the value instead of recomputing it."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
