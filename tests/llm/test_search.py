"""Tests for the M-tree index and multi-tree vector search against brute force."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns, write_corpus
from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from wardpost.llm import mtree
from wardpost.llm.queries import nearest_embeddings
from wardpost.llm.search import build_index, top_inner_products
from wardpost.llm.sql import NEAREST_EMBEDDINGS


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(40, 8))
    centroids *= 300 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.floor(
        centroids[rng.integers(40, size=count)] + rng.normal(0, 8, (count, 8))
    )


def test_pages_have_correct_covering_radii_and_parent_distances():
    vectors = np.vstack([make_clustered_vectors(700), np.ones((300, 8))])
    pages = mtree.build(np.arange(1000), vectors, page_size=8)

    def validate_and_collect_points(page):
        assert len(page.ids) <= 8
        for point, radius, child in zip(page.points, page.radii, page.children):
            subtree_points = validate_and_collect_points(pages[child])
            assert np.linalg.norm(
                subtree_points - point, axis=1
            ).max() == pytest.approx(radius)
            assert np.allclose(
                np.linalg.norm(pages[child].points - point, axis=1),
                pages[child].to_parent,
            )
        return np.vstack(
            [validate_and_collect_points(pages[child]) for child in page.children]
            or [page.points]
        )

    validate_and_collect_points(pages[0])
    assert sorted(
        np.concatenate([page.ids for page in pages if not len(page.children)])
    ) == list(range(1000))


@pytest.mark.parametrize("page_size", [2, 16, 128])
def test_search_is_exact_and_prunes_most_points(page_size):
    vectors = make_clustered_vectors(5000)
    ids = np.random.default_rng(1).permutation(5000)
    result = mtree.search(
        mtree.build(ids, vectors, page_size), vectors[:100], 10, own_ids=ids[:100]
    )
    for query_idx in range(100):
        expected = sorted(
            zip(
                -np.delete(vectors @ vectors[query_idx], query_idx),
                np.delete(ids, query_idx),
            )
        )[:10]
        assert list(zip(-result.scores[query_idx], result.ids[query_idx])) == expected
    assert result.computed < 0.3 * 100 * 5000


def test_search_across_trees_and_blocks_handles_ties_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    valid_rows = [
        *enumerate(rng.integers(-3, 4, (150, 4)).astype(float).tolist()),
        *((vec_id, [1.0, 2.0, 0.0, -1.0]) for vec_id in range(200, 280)),
        *[(301, [3.0, 3.0, 3.0, 3.0])] * 2,
        (302, [0.0] * 4),
        (303, []),
        (304, [9.0]),
        (-305, [1e6, -1e6, 0.0, 1.0]),
    ]
    invalid_rows = [
        (400, None),
        (401, [1.0, None]),
        (402, [math.nan]),
        (403, [-math.inf, 1.0]),
        (None, [9.0] * 4),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, "vec_id long, vector array<double>", valid_rows + invalid_rows)
    )
    index = build_index(vectors_df, tree_values=200, page_size=4)
    assert index.trees == 5

    expected = []
    for query_id, query in sorted(dict(valid_rows).items()):
        candidates = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:7], 1)
        ]
    assert collect_sorted_rows(top_inner_products(index, vectors_df, 7)) == expected


def test_query_rounds_down_and_returns_all_matches_when_fewer_than_k(spark, tmp_path):
    vectors = {
        20: [0.5, -0.01],
        1: [0.01, 1.0],
        2: [0.25, 0.0],
        3: [math.inf, 0.0],
        40: [math.nan, 1.0],
        60: None,
    }
    corpus_dir = write_corpus(
        tmp_path,
        embeddings=[
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in vectors.items()
        ],
    )
    assert collect_sorted_rows(nearest_embeddings(spark, corpus_dir)) == [
        (20, 1, 2, 32 * 16),
        (20, 2, 1, -64),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    reference_sql = f"WITH embeddings AS (FROM '{data_dir}/embeddings.parquet') FROM ({NEAREST_EMBEDDINGS})"
    assert_matches_sql(nearest_embeddings(spark, data_dir), reference_sql, data_dir)
