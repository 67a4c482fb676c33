"""A MinHash containment index for finding short items whose shingles mostly appear in a long text.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long text. As in Zhu et
al., "LSH Ensemble" (2016), items are therefore partitioned by size. For each partition, a text is split
into windows of that size, and the containment threshold becomes a bound on Jaccard similarity.

Suppose an item has q shingles, the text contains at least t * q of them, and a window has at most w
shingles. Each shared shingle has the minimum hash in the union of the item and its window with
probability at least 1 / (q + w - 1), and these events are mutually exclusive. One hash function thus
finds the item with probability at least t * q / (q + w - 1), regardless of text length or shingle
positions. Each partition uses enough hash functions to meet the target false negative rate.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from wardpost.llm.batches import lengths_to_offsets, concat_ranges

Item = tuple[int | None, bytes]
Words = list[bytes]

_ASCII_TO_SPACES = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
)
# Latin-1, general and CJK punctuation and spaces.
_NON_ASCII_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f]")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIN_WINDOW = 8
_SHINGLE_BATCH_SIZE = 1 << 16
_PREFILTER_BITS_PER_KEY = 5


class Match(NamedTuple):
    """A search result: the text at index `text` contains `shared` of an item's `item_shingles` distinct shingles."""

    text: int
    item_id: int | None
    shared: int
    item_shingles: int


def tokenize_words(text: bytes) -> Words:
    """Split UTF-8 text into lowercase words on whitespace and punctuation."""
    normalized = _NON_ASCII_PUNCTUATION.sub(" ", text.decode(errors="replace").lower())
    return normalized.encode().translate(_ASCII_TO_SPACES).split()


def iter_shingles(words: Words, length: int) -> Iterator[tuple[bytes, ...]]:
    """Iterate over shingles of `length` words. Shorter input yields one shingle; empty input yields none."""
    return zip(
        *(islice(words, shift, None) for shift in range(min(length, len(words))))
    )


class ContainmentIndex:
    """A reusable index of (ID, UTF-8 text) items for containment search."""

    def __init__(
        self,
        items: Sequence[Item],
        shingle_words: int,
        threshold: float,
        false_negative_rate: float,
    ):
        self._items = items
        self._shingle_words = shingle_words
        self._threshold = threshold
        hashes_by_window = defaultdict(dict)
        for item_index, (_, text) in enumerate(items):
            if len(
                shingle_hashes := np.unique(
                    _hash_shingles([tokenize_words(text)], shingle_words)[0]
                )
            ):
                hashes_by_window[
                    max(1 << (len(shingle_hashes) - 1).bit_length(), _MIN_WINDOW)
                ][item_index] = shingle_hashes
        self._partitions = [
            _MinHashPartition(hashes_by_item, window, threshold, false_negative_rate)
            for window, hashes_by_item in hashes_by_window.items()
        ]

    def search(self, texts: Sequence[bytes]) -> Iterator[Match]:
        """Yield the items contained in each text, verifying MinHash candidates by exact shingle overlap."""
        tokenized_texts = [tokenize_words(text) for text in texts]
        hashes, offsets = _hash_shingles(tokenized_texts, self._shingle_words)
        candidates = defaultdict(set)
        for partition in self._partitions:
            for text_index, item_indices in partition.candidates(hashes, offsets):
                candidates[text_index].update(item_indices)
        for text_index, item_indices in candidates.items():
            candidate_items = [
                self._items[item_index] for item_index in sorted(item_indices)
            ]
            candidate_shingles = [
                set(iter_shingles(tokenize_words(item_text), self._shingle_words))
                for _, item_text in candidate_items
            ]
            matched_shingles = (
                set()
                .union(*candidate_shingles)
                .intersection(
                    iter_shingles(tokenized_texts[text_index], self._shingle_words)
                )
            )
            for (item_id, _), item_shingles in zip(candidate_items, candidate_shingles):
                if (num_shared := len(item_shingles & matched_shingles)) / len(
                    item_shingles
                ) >= self._threshold:
                    yield Match(text_index, item_id, num_shared, len(item_shingles))


class _MinHashPartition:
    """A MinHash LSH index of items with at most `window` shingles, using one hash value per band."""

    def __init__(
        self,
        hashes_by_item: dict[int, np.ndarray],
        window: int,
        threshold: float,
        false_negative_rate: float,
    ):
        min_item_size = min(map(len, hashes_by_item.values()))
        self._window = window
        self._fewest_shingles = max(int(threshold * min_item_size), 1)
        num_hash_functions = math.ceil(
            math.log(false_negative_rate)
            / math.log1p(-threshold * min_item_size / (min_item_size + window - 1))
        )
        self._multipliers = (
            np.random.default_rng(window).integers(
                1 << 32, size=num_hash_functions, dtype=np.uint32
            )
            | 1
        )

        signatures = np.stack(
            [
                np.outer(item_hashes, self._multipliers).min(axis=0)
                for item_hashes in hashes_by_item.values()
            ]
        )
        keys = (np.arange(num_hash_functions) << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.array(list(hashes_by_item), np.int32)[
            order // num_hash_functions
        ]
        # This prefilter rejects most values with one lookup instead of a binary search.
        self._sieve = np.zeros(
            1 << min(len(keys).bit_length() + _PREFILTER_BITS_PER_KEY, 24), bool
        )
        self._sieve[signatures & (len(self._sieve) - 1)] = True

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield (text index, item indices) for items that collide with one of the text's windows in any band."""
        shingle_counts = np.diff(offsets)
        window_counts = np.where(
            shingle_counts >= self._fewest_shingles,
            -(-shingle_counts // self._window),
            0,
        )
        text_indices = np.repeat(np.arange(len(shingle_counts)), window_counts)
        window_starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self._window
        )
        batch_size = max(_SHINGLE_BATCH_SIZE // self._window, 1)
        for batch_start in range(0, len(text_indices), batch_size):
            batch_slice = slice(batch_start, batch_start + batch_size)
            # Pad each text's last window by repeating its last shingle.
            window_hashes = hashes[
                np.minimum(
                    window_starts[batch_slice] + np.arange(self._window)[:, None],
                    offsets[text_indices[batch_slice] + 1] - 1,
                )
            ]
            signatures = np.stack(
                [
                    (window_hashes * multiplier).min(axis=0)
                    for multiplier in self._multipliers
                ]
            )
            yield from self._look_up(signatures, text_indices[batch_slice])

    def _look_up(
        self, signatures: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        prefilter_hits = np.flatnonzero(
            self._sieve.take(signatures & (len(self._sieve) - 1))
        )
        band_indices, window_indices = np.divmod(prefilter_hits, len(text_indices))
        keys = band_indices << 32 | signatures[band_indices, window_indices]
        starts = np.searchsorted(self._keys, keys)
        stops = np.searchsorted(self._keys, keys, side="right")
        for text_index, start, stop in set(
            zip(
                *np.stack([text_indices[window_indices], starts, stops])[
                    :, starts < stops
                ].tolist()
            )
        ):
            yield text_index, self._items[start:stop].tolist()


def _hash_shingles(
    tokenized_texts: list[Words], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 32-bit shingle hashes of all texts, and each text's offset into them."""
    tokenized_texts = [
        words + [b""] * (length - len(words)) if 0 < len(words) < length else words
        for words in tokenized_texts
    ]
    word_offsets = lengths_to_offsets([len(words) for words in tokenized_texts])
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(tokenized_texts)),
        np.uint64,
        word_offsets[-1],
    )
    shingle_counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    shingle_starts = concat_ranges(word_offsets[:-1], shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for shift in range(length):
        hashes = (hashes + word_hashes[shift:].take(shingle_starts)) * _HASH_MULTIPLIER
    return (hashes >> 32).astype(np.uint32), lengths_to_offsets(shingle_counts)
