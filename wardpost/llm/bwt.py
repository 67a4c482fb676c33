"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Longest
common prefix (LCP) lengths are derived as in Egidi and Manzini, "Lightweight BWT and LCP merging via the
Gap algorithm" (2017). Shards are treated as cyclic, so they need no terminator and may contain any byte.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wardpost.llm.batches import lengths_to_offsets

# A 64-bit sort key packs up to five symbols into the high bits and a row index into the low bits.
_ROW_BITS = 24
_ROW_MASK = (1 << _ROW_BITS) - 1
_MAX_STRIDE = 5


class ShardBWT(NamedTuple):
    """A shard's BWT and suffix array: the preceding byte and start position of each suffix in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray


class MergedBWT(NamedTuple):
    """The merged row order and LCP array. `rows` indexes the concatenated rows of all shards.

    `common[i]` is the LCP length of the suffixes at `rows[i]` and `rows[i - 1]`.
    """

    rows: np.ndarray
    common: np.ndarray


def transform(shard: np.ndarray) -> ShardBWT:
    """Compute a shard's BWT by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, depth = len(shard), 8
    prefixes = np.ndarray(
        size, ">u8", np.resize(shard, size + depth), strides=1
    ).astype(np.uint64)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_rows, keys = np.arange(size), prefixes
    while len(tied_rows):
        order = np.argsort(keys)
        keys = keys[order]
        suffixes = suffix_array[tied_rows][order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        if depth >= size:
            break
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied_rows = tied_rows[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank.take(suffixes + depth, mode="wrap")
        depth *= 2
    return ShardBWT(shard[suffix_array - 1], suffix_array)


def merge(
    transforms: Sequence[np.ndarray], depth: int, stride: int | None = None
) -> MergedBWT:
    """Interleave the `symbols` of several BWTs until all suffixes are sorted by their first `depth` bytes.

    Starting from the concatenated shards, each pass stably sorts the interleave by the bytes that
    precede each suffix, extending the sorted prefixes by `stride` bytes. This needs neither the
    source text nor suffix comparisons. The pass that first separates two adjacent suffixes gives
    their LCP length, rounded down to a multiple of `stride` and capped at `depth`. The default
    stride is the largest supported divisor of `depth`, so `common == depth` is exact.
    """
    stride = stride or max(
        step for step in range(1, _MAX_STRIDE + 1) if depth % step == 0
    )
    size = sum(map(len, transforms))
    if size > _ROW_MASK:
        raise ValueError(f"at most {_ROW_MASK} symbols can be merged at once")
    prefix_keys, lf_mapping = _compute_lf_mapping(transforms, stride)
    sorted_prefixes = np.sort(prefix_keys)
    is_new_prefix = sorted_prefixes[1:] != sorted_prefixes[:-1]

    positions = np.arange(size, dtype=np.uint64)
    rows = np.arange(size)
    interval_ids = np.zeros(size, np.int32)
    is_boundary = np.ones(size, bool)
    boundary_counts = np.zeros(size, np.int32)
    for _ in range(depth // stride):
        sort_keys = prefix_keys.take(rows)
        sort_keys |= positions
        sort_keys.sort()
        sort_keys &= _ROW_MASK
        order = sort_keys.view(np.int64)
        rows = lf_mapping.take(rows.take(order))
        interval_ids = interval_ids.take(order)
        np.logical_or(
            is_new_prefix, interval_ids[1:] != interval_ids[:-1], out=is_boundary[1:]
        )
        np.cumsum(is_boundary, dtype=np.int32, out=interval_ids)
        boundary_counts += is_boundary
    return MergedBWT(rows, (depth // stride - boundary_counts) * stride)


def _compute_lf_mapping(
    transforms: Sequence[np.ndarray], stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `stride` preceding bytes as a sort key, and the row reached after `stride` LF steps."""
    symbols = np.concatenate(transforms)
    last_to_first = np.empty(len(symbols), np.int64)
    for offset, shard_symbols in zip(
        lengths_to_offsets([len(shard_symbols) for shard_symbols in transforms]),
        transforms,
    ):
        last_to_first[offset + np.argsort(shard_symbols, kind="stable")] = np.arange(
            offset, offset + len(shard_symbols)
        )

    prefix_keys = np.zeros(len(symbols), np.uint64)
    rows = np.arange(len(symbols))
    for step in range(stride):
        prefix_keys |= symbols.take(rows).astype(np.uint64) << (_ROW_BITS + 8 * step)
        rows = last_to_first.take(rows)
    return prefix_keys, rows
