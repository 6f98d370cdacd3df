"""Run independent Spark jobs of one step concurrently.

Spark schedules jobs submitted from several driver threads side by side, so
independent tables of one step (the files of a delivery, the CORE tables,
the marts) need not wait for each other.  Each task's failure is returned,
not raised, so one failing table never stops the others.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

DEFAULT_WORKERS = 4


def run_all(tasks: dict[str, Callable[[], R]], workers: int = DEFAULT_WORKERS) -> dict[str, R | BaseException]:
    """Run every task; maps each name to its result or to the exception it raised."""
    def guarded(fn: Callable[[], R]) -> R | BaseException:
        try:
            return fn()
        except Exception as error:
            return error

    if workers <= 1 or len(tasks) <= 1:
        return {name: guarded(fn) for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(guarded, fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
