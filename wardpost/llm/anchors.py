"""Split texts into segments so that duplicate windows can be co-located without shuffling each window.

A window's anchor is its leftmost k-gram with the minimum hash (Schleimer et al., "Winnowing",
2003). It depends only on the window's bytes, so identical windows have the same anchor at the
same offset. Consecutive windows that share an anchor form a segment and are all distinct.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardpost.llm.batches import batch_by_size, each_value, lengths_to_offsets

_PAGE_BYTES = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class SegmentBatch:
    """A batch of segments stored as parallel arrays.

    Each segment covers `windows` windows beginning at offset `start` in the text of `row`. Its bytes
    begin at offset `at` in `data`. `anchor` is its anchor's hash and `lead` the anchor's offset from `at`.
    """

    data: bytes
    at: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


class _Page(NamedTuple):
    row: int
    start: int
    data: bytes


def iter_segment_batches(texts: pa.Array, window_size: int) -> Iterator[SegmentBatch]:
    """Yield the segments of a binary column in bounded batches. Each window belongs to exactly one segment."""
    pages = (
        _Page(row, start, text[start : start + _PAGE_BYTES + window_size - 1])
        for row, text in enumerate(each_value(texts))
        for start in range(0, len(text) - window_size + 1, _PAGE_BYTES)
    )
    for page_batch in batch_by_size(pages, _PAGE_BYTES, lambda page: len(page.data)):
        yield _build_segment_batch(page_batch, window_size)


def _build_segment_batch(pages: list[_Page], window_size: int) -> SegmentBatch:
    rows, page_starts, contents = zip(*pages)
    data = b"".join(contents)
    page_offsets = lengths_to_offsets([len(content) for content in contents])
    anchor_bytes = 1 << (window_size // 2).bit_length() - 1
    half_hashes, hashes = _rolling_hashes(np.frombuffer(data, np.uint8), anchor_bytes)
    anchor_offsets = _sliding_argmin(hashes, window_size - anchor_bytes + 1)

    last_window_offsets = page_offsets[1:] - window_size
    is_boundary = np.concatenate(
        [[True], anchor_offsets[1:] != anchor_offsets[:-1], [True]]
    )
    is_boundary[page_offsets[:-1]] = is_boundary[last_window_offsets + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    page_indices = np.searchsorted(page_offsets, boundaries[:-1], side="right") - 1
    within_page = boundaries[:-1] <= last_window_offsets[page_indices]
    segment_offsets = boundaries[:-1][within_page]
    window_counts = np.diff(boundaries)[within_page]
    page_indices = page_indices[within_page]

    anchor_offsets = anchor_offsets[segment_offsets]
    anchor_hashes = (
        half_hashes[anchor_offsets].astype(np.int64) << 32 | hashes[anchor_offsets]
    )
    text_offsets = (
        np.array(page_starts)[page_indices]
        + segment_offsets
        - page_offsets[page_indices]
    )
    return SegmentBatch(
        data,
        segment_offsets,
        np.array(rows)[page_indices],
        text_offsets,
        window_counts,
        anchor_hashes,
        anchor_offsets - segment_offsets,
    )


def _rolling_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of all substrings of `length // 2` and of `length` bytes. `length` must be a power of two."""
    half_hashes = hashes = data.astype(np.uint32)
    span = 1
    while span < length:
        half_hashes = hashes
        hashes = (
            half_hashes[:-span] * _HASH_MULTIPLIER + half_hashes[span:]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        span *= 2
    return half_hashes, hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` 32-bit values."""
    packed_minima = values.astype(np.uint64) << 32 | np.arange(
        len(values), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        span += step
    return packed_minima.astype(np.uint32)
