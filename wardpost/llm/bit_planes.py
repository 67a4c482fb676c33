"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others per machine word.

A block of 64 fingerprints is stored as 64 bit planes, where plane `b` holds bit `b` of each. The 64
distances to a query are accumulated in a bit-sliced counter, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from wardpost.llm.batches import concat_ranges

BITS = 64

_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs `i < j < stops[i]` whose fingerprints are within Hamming distance `radius`."""
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(1, len(stops) + 1) < stops)
    first_blocks = (queries + 1) // _LANES
    block_counts = (stops[queries] - 1) // _LANES - first_blocks + 1
    queries = np.repeat(queries, block_counts)
    blocks = concat_ranges(first_blocks, block_counts)

    for start in range(0, len(queries), _COMPARISON_BATCH_SIZE):
        batch_queries = queries[start : start + _COMPARISON_BATCH_SIZE]
        batch_blocks = blocks[start : start + _COMPARISON_BATCH_SIZE]
        candidate_masks = _lane_mask_from(
            batch_queries + 1 - batch_blocks * _LANES
        ) & ~_lane_mask_from(stops[batch_queries] - batch_blocks * _LANES)
        match_indices, match_masks = _find_matching_lanes(
            planes, batch_blocks, fingerprints[batch_queries], candidate_masks, radius
        )
        mask_indices, lanes = np.nonzero(_unpack_bits(match_masks))
        yield batch_queries[match_indices[mask_indices]], batch_blocks[
            match_indices[mask_indices]
        ] * _LANES + lanes


def _find_matching_lanes(
    planes: np.ndarray,
    blocks: np.ndarray,
    queries: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Returns matching comparison indices and lane masks."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(blocks), _ALL_LANES * (bias >> digit & 1))
        for digit in range(counter_bits)
    ]
    comparisons = np.arange(len(blocks))

    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane].take(blocks) ^ -(queries >> plane & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        counter[0], carry = counter[0] ^ partial_sum, (diff_a & diff_b) | (
            counter[0] & partial_sum
        )
        for digit in range(1, counter_bits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_masks = lane_masks & ~carry

        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            comparisons, blocks, queries, lane_masks = (
                comparisons[active],
                blocks[active],
                queries[active],
                lane_masks[active],
            )
            counter = [digit[active] for digit in counter]
            if not len(active):
                break
    return comparisons, lane_masks


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into a bit-plane array of shape (planes, blocks)."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < _LANES,
        _ALL_LANES << first_lane.clip(0, _LANES - 1).astype(np.uint64),
        np.uint64(0),
    )
