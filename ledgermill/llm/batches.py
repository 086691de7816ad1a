"""Convert between rows and Arrow record batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

BATCH_BYTES = 2**21


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple, converting only a small slice to Python objects at a time."""
    for batch in batches:
        step = max(1, BATCH_BYTES * len(batch) // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int = BATCH_BYTES
) -> Iterator[list[T]]:
    """Group items into chunks in order, yielding each once its total size reaches `limit`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += max(size_fn(item), 1)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, size_fn: Callable[[tuple], int]
) -> Iterator[pa.RecordBatch]:
    """Convert rows to record batches. `size_fn` estimates the size of a row in bytes."""
    for chunk in chunk_by_size(rows, size_fn):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Allocators retain freed memory, so usage accumulates across the steps of a task, and a reused
    worker carries that footprint into the tasks of later jobs.
    """
    pa.default_memory_pool().release_unused()
    # This trims the C heap, which Python, NumPy and the tokenizer allocate from.
    pa.system_memory_pool().release_unused()
