"""Tests for Burrows-Wheeler transform merging and substring deduplication against brute force."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    prose,
    stored,
)
from tests.support import collect_sorted_rows
from wardpost.llm import bwt
from wardpost.llm.queries import repeated_substrings
from wardpost.llm.repeats import remove_repeats

SHARDS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30).map(bytes),
    min_size=1,
    max_size=4,
)


def remove_repeats_brute_force(rows, window):
    """Return the document ID, size in bytes, removed spans and retained bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return [results[row] for row in rows]


def run_remove_repeats(spark, rows, **options):
    results = remove_repeats(documents(spark, rows), **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


@settings(deadline=None, database=None)
@given(SHARDS, st.sampled_from([1, 2, 5]))
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards, stride):
    depth = 60
    transforms = [bwt.transform(np.frombuffer(shard, np.uint8)) for shard in shards]
    suffixes = [
        (shard * 2 * depth)[start : start + depth]
        for shard, transform in zip(shards, transforms)
        for start in transform.positions
    ]
    merged = bwt.merge([transform.symbols for transform in transforms], depth, stride)
    merged_suffixes = [suffixes[row] for row in merged.rows]
    assert sorted(merged.rows) == list(range(len(suffixes)))
    assert merged_suffixes == sorted(suffixes)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) // stride * stride
        for pair in zip(merged_suffixes, merged_suffixes[1:])
    ]
    assert merged.common.tolist() == [0, *prefix_lengths]


def test_removes_only_full_repeated_windows_within_document_boundaries(spark):
    passage = "".join(f"{i:02}" for i in range(50))
    rows = [(5, f"<{passage}>"), (7, f"[{passage}]"), (8, passage[:99])]
    rows += [(2, passage[:50]), (3, passage[50:]), (9, "a" * 101)]
    assert {
        doc_id: (spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in run_remove_repeats(spark, rows)
        if spans
    } == {
        7: (((1, 101),), b"[]"),
        9: (((1, 101),), b"a"),
    }


def test_duplicates_shared_passages_runs_and_edge_cases_match_brute_force(spark):
    base_text = prose(1, 400)
    passage = prose(2, 60)
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, base_text) for doc_id in range(10, 20)),
        *(
            (doc_id, replace_words(base_text, doc_id, 7 * doc_id))
            for doc_id in range(20, 40)
        ),
        *(
            (doc_id, f"{prose(doc_id, 30)} {passage} {prose(-doc_id - 99, 30)}")
            for doc_id in range(40, 60)
        ),
        (60, "la " * 500),
        (61, "é" * 300),
        (62, long_text[60_000:70_000]),
        (63, prose(9005, 60)),
    ]
    assert run_remove_repeats(spark, rows) == Counter(
        remove_repeats_brute_force(rows, 100)
    )


@pytest.mark.parametrize("window", [7, 40])
def test_splitting_skewed_anchors_preserves_results(spark, as_if_large, window):
    rng = random.Random(window)
    blocks = ["".join(rng.choices("abcdef", k=window // 3)) for _ in range(6)]
    rows = [(doc_id, "".join(rng.choices(blocks, k=8))) for doc_id in range(60)]
    assert run_remove_repeats(spark, rows, window=window, crowd=2) == Counter(
        remove_repeats_brute_force(rows, window)
    )


def test_query_matches_brute_force(spark, small_data_dir):
    expected = remove_repeats_brute_force(
        stored(small_data_dir, "documents", "doc_id", "text"), 100
    )
    assert collect_sorted_rows(repeated_substrings(spark, small_data_dir)) == sorted(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected
    )
