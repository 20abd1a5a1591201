"""Memory of the Python workers that run the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returns_memory(task: Task) -> Task:
    """``task`` for mapInArrow, which at its end gives back to the system what Arrow
    has freed but still holds. A Python worker waits for later tasks, and would
    keep that memory from the executor until then."""
    @wraps(task)
    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run_task
