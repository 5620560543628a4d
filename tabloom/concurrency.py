"""Submit independent Spark jobs from a few driver threads.

Profiling many tables is a series of short jobs per table; submitting the tables side
by side keeps the cluster busy while each table's small results travel to the driver.
Spark accepts jobs from several threads of one session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 4


def map_concurrently(fn: Callable[[T], R], items: Iterable[T], workers: int = MAX_CONCURRENT_JOBS) -> list[R]:
    """``[fn(x) for x in items]``, with up to ``workers`` calls running at once, in order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
