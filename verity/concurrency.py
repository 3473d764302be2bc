"""Running independent Spark jobs side by side.

Fitting, saving and loading several small models each runs many short jobs;
submitted from separate threads they share the executors instead of queueing
one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

K = TypeVar("K")
V = TypeVar("V")

MAX_THREADS = 8


def map_concurrently(fn: Callable[[K], V], keys: Iterable[K]) -> dict[K, V]:
    """``{key: fn(key)}``, with the calls running in threads; the first error is raised."""
    keys = list(keys)
    if len(keys) <= 1:
        return {k: fn(k) for k in keys}
    with ThreadPoolExecutor(max_workers=min(len(keys), MAX_THREADS)) as pool:
        futures = {k: pool.submit(fn, k) for k in keys}
        return {k: f.result() for k, f in futures.items()}
