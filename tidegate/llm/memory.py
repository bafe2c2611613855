"""Helpers to release memory after a task, since Spark reuses Python workers across stages."""

from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused pages from Arrow's allocator and from the C allocator that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(task: ArrowTask) -> ArrowTask:
    """Wrap ``task`` to call :func:`release_memory` after it finishes and its locals are freed."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper
