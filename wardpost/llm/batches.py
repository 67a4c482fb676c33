"""Helpers for bounding the size of a task's Arrow batches and for indexing ragged arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

_CONVERSION_BATCH_ROWS = 128


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the number of keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `data` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def each_value(column: pa.Array) -> Iterator:
    """Yield a column's values as Python objects, converting in small batches to limit memory use."""
    for start in range(0, len(column), _CONVERSION_BATCH_ROWS):
        yield from column.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def batch_by_size(
    items: Iterable[Item], target_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def split_batches_by_key(
    batches: Batches, key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the integer `key_column` changes, yielding (key, slice) pairs."""
    for batch in batches:
        keys = batch[key_column].to_numpy()
        for start, stop in pairwise(find_run_boundaries(keys).tolist()):
            yield int(keys[start]), batch.slice(start, stop - start)


def rebatch_on_key_boundaries(
    batches: Batches, key_column: str, target_rows: int
) -> Batches:
    """Rebatch input sorted by the integer `key_column`, splitting at the first key change after `target_rows` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys, start = buffer[key_column].to_numpy(), 0
        while start + target_rows < len(keys):
            stop = int(
                np.searchsorted(keys, keys[start + target_rows - 1], side="right")
            )
            if stop == len(keys):
                break
            yield buffer.slice(start, stop - start)
            start = stop
        buffer = buffer.slice(start)
    if buffer:
        yield buffer
