"""What a Python worker keeps between tasks.

Spark reuses workers for later stages, so whatever one operator leaves behind takes memory
from the next.  A worker therefore keeps one model at a time and returns what a task has freed.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa

_held: dict[str, Any] = {}


def held(key: str, build: Callable[[], Any]) -> Any:
    """The object of that key, built if the worker doesn't hold it; any other one is dropped first."""
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def _return_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library keeps freed memory otherwise
    if trim is not None:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], *, asks_model: bool = False):
    """A function for ``mapInArrow`` that leaves no freed memory with the worker.

    Unless it ``asks_model``s by ``held``, it first drops the one that an earlier operator left.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not asks_model:
            _held.clear()
        try:
            yield from run(batches)
        finally:
            _return_freed_memory()

    return whole
