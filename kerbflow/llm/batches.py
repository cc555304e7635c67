"""Vectorized NumPy and Arrow helpers for text batches, avoiding Python loops over words or bytes.

Variable-length lists are stored as flat values plus *offsets* (also called bounds): list ``i``
spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose total size is at most ``limit`` plus one row."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // limit
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(sizes)])]


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes of ``column`` to bound memory usage."""
    for batch in iter_with_memory_release(batches):
        for row_slice in slice_by_size(byte_sizes(batch[column]), limit):
            yield batch[row_slice]


def iter_with_memory_release(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield batches unchanged, releasing the worker's unused memory to the OS after each one.

    During iteration, Arrow uses the system allocator shared by NumPy and the tokenizer, so they
    can reuse each other's freed memory instead of each retaining its own peak allocation.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    original_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        for batch in batches:
            yield batch
            system_pool.release_unused()
    finally:
        pa.set_memory_pool(original_pool)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
