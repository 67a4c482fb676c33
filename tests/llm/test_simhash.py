"""Tests for SimHash fingerprints, bit-sliced comparison and clustering against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    prose,
    stored,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from wardpost.llm.bit_planes import find_pairs_within_radius
from wardpost.llm.queries import simhash_groups
from wardpost.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
    choose_table_masks,
)
from wardpost.llm.tables import read_documents

BASE_TEXT = prose(1, 900)
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, BASE_TEXT) for doc_id in range(100, 140)),
    *(
        (doc_id, replace_words(BASE_TEXT, 20 * doc_id, 21 * doc_id))
        for doc_id in range(1, 40)
    ),
    *((doc_id, prose(doc_id, 80)) for doc_id in range(200, 230)),
    (300, prose(200, 80).replace("ba", "BA").replace(" ", " \n")),
]


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in component_by_node[right]:
            component_by_node.update(
                dict.fromkeys(
                    component_by_node[left] | component_by_node[right],
                    component_by_node[left] | component_by_node[right],
                )
            )
    return component_by_node


def find_pairs_within_four_bits(values):
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


def cluster_brute_force(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    clusters = components(fingerprints, find_pairs_within_four_bits(fingerprints))
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_id
                    if other_fingerprint in clusters[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def random_walk(steps, seed):
    """Generate signed 64-bit values, each differing from the previous one by at most six bits."""
    rng, values = random.Random(seed), [0]
    for _ in range(steps):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_planes_find_exactly_the_pairs_within_hamming_radius(radius):
    values = random_walk(299, radius)
    bucket_ends = np.repeat([1, 64, 65, 128, 300], [1, 63, 1, 63, 172])
    actual = [
        pair
        for left, right in find_pairs_within_radius(values, bucket_ends, radius)
        for pair in zip(left.tolist(), right.tolist())
    ]
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    assert sorted(actual) == [
        (i, j)
        for i in range(300)
        for j in range(i + 1, bucket_ends[i])
        if distances[i, j] <= radius
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**8, 10**11])
def test_table_masks_bound_bucket_size_and_cover_four_bit_flips(fingerprints):
    masks = choose_table_masks(fingerprints, 4)
    rng = random.Random(0)
    assert all(fingerprints / 2 ** (mask % 2**64).bit_count() < 5000 for mask in masks)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_tiling_skewed_bucket_preserves_connected_components(spark, at_any_size):
    same_bucket_mask = ~choose_table_masks(0, 4)[0]
    values = set(random_walk(150, 1).tolist()) | {
        value & same_bucket_mask for value in random_walk(250, 2).tolist()
    }
    edges_df = find_spanning_edges(
        create_df(spark, "fingerprint long", [(value,) for value in values]),
        radius=4,
        tile_rows=20,
    )
    expected = components(values, find_pairs_within_four_bits(values))
    assert 20 < len(set(expected.values())) < 200
    assert components(values, collect_sorted_rows(edges_df)) == expected


def test_clusters_match_brute_force(spark, as_if_large):
    actual = collect_sorted_rows(
        cluster_near_duplicates(documents(spark, ROWS), tile_rows=4)
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == Counter(cluster_brute_force(ROWS))


def test_deduplication_keeps_one_original_row_per_cluster(spark):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    rows = collect_sorted_rows(deduplicated_df)
    # Two unrelated texts share doc_id 9007, and each represents its own cluster.
    assert Counter(row[0] for row in rows) == Counter(
        [*{cluster_id for _, _, cluster_id in cluster_brute_force(ROWS)}, 9007]
    )
    assert set(rows) <= set(collect_sorted_rows(input_df))


def test_deduplication_shuffles_text_once(spark, small_data_dir, as_if_large):
    plan = get_physical_plan(
        drop_near_duplicates(read_documents(spark, small_data_dir))
    )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_simhash_groups_query_matches_brute_force(spark, small_data_dir):
    expected = cluster_brute_force(
        stored(small_data_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(simhash_groups(spark, small_data_dir)) == sorted(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )
