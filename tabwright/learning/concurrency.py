"""Utilities for running independent Spark actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 16


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to every item using a thread pool and return the results in input order.

    A tree learner submits one short, blocking job per tree level, so a single fit leaves most
    cores idle. The threads inherit the caller's job group, so cancelling it cancels all their jobs.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        # Wrap the action once per item so that threads do not share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class WeightedSemaphore:
    """A semaphore with weighted permits. Always admits up to ``fewest`` concurrent holders, regardless of weight."""

    def __init__(self, fewest: int) -> None:
        self._fewest = fewest
        self._held: list[int] = []
        self._changed = threading.Condition()

    @contextmanager
    def hold(self, permits: int, capacity: int) -> Iterator[None]:
        """Acquire ``permits`` and release them on exit.

        Blocks until the total held would fit within ``capacity``, or there are fewer than ``fewest`` holders.
        """
        with self._changed:
            self._changed.wait_for(
                lambda: len(self._held) < self._fewest
                or sum(self._held) + permits <= capacity
            )
            self._held.append(permits)
        try:
            yield
        finally:
            with self._changed:
                self._held.remove(permits)
                self._changed.notify_all()
