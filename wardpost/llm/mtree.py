"""A bulk-loaded M-tree (Ciaccia, Patella and Zezula 1997) for exact maximum inner product search.

The inner product is not a metric, so vectors are augmented with a component that gives them all the
same norm M, and queries with a zero (Bachrach et al. 2014). Then distance^2 = |q|^2 + M^2 - 2*score,
so the nearest points have the highest scores and the triangle inequality applies.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Relax bounds by this fraction of the norms so that rounding errors never prune a true result.
_ROUNDING_TOLERANCE = 1e-6
# Below this fraction of candidate pairs, individual dot products are faster than a matrix multiplication.
_SPARSE_THRESHOLD = 1 / 16


class Page(NamedTuple):
    """A tree node. Each entry stores a point, its id and its distance to the parent routing point.

    In an internal node, all points under `children[i]` lie within `radii[i]` of entry `i`. A leaf
    has no children and its radii are zero.
    """

    ids: np.ndarray
    points: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: np.ndarray


class SearchResult(NamedTuple):
    """The top-k scores and ids per query, by descending score. Missing results have a score of -inf.

    `computed` is the number of query-entry pairs that could not be pruned.
    """

    scores: np.ndarray
    ids: np.ndarray
    computed: int


def build(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Build a tree and return its pages, root first. `page_size` caps the entries per page and must be at least 2."""
    sq_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    rng = np.random.default_rng(0)
    pages = []
    page_specs = [(np.arange(len(ids)), np.zeros(len(ids)))]
    while len(pages) < len(page_specs):
        members, parent_distances = page_specs[len(pages)]
        if len(members) <= page_size:
            pages.append(
                Page(
                    ids[members],
                    points[members],
                    parent_distances,
                    np.zeros(len(members)),
                    np.zeros(0, np.int64),
                )
            )
            continue
        centres = []
        radii = []
        first_child = len(page_specs)
        for cluster in _cluster_points(points[members], page_size, rng):
            cluster_points = points[members[cluster]]
            centre = (cluster_points @ cluster_points.mean(axis=0)).argmax()
            distances = np.sqrt(_squared_norms(cluster_points - cluster_points[centre]))
            page_specs.append((members[cluster], distances))
            centres.append(cluster[centre])
            radii.append(distances.max())
        routing_idx = members[centres]
        children = np.arange(first_child, len(page_specs))
        pages.append(
            Page(
                ids[routing_idx],
                points[routing_idx],
                parent_distances[centres],
                np.array(radii),
                children,
            )
        )
    return pages


def search(
    pages: Sequence[Page],
    queries: np.ndarray,
    k: int,
    own_ids: np.ndarray | None = None,
) -> SearchResult:
    """Return the top `k` inner products per query, excluding its id in `own_ids` and breaking ties by smaller id.

    Pages are visited best-first by distance lower bound, at most once each, with all active queries batched.
    """
    max_norm = np.sqrt(_squared_norms(pages[0].points).max())
    query_sq_norms = _squared_norms(queries)
    sq_norm_sums = query_sq_norms + max_norm**2
    tolerance = _ROUNDING_TOLERANCE * (np.sqrt(query_sq_norms) + max_norm)
    top_k, num_computed = _TopK(len(queries), k), 0

    root_distances = np.zeros(len(queries))
    frontier = [(0.0, 0, np.arange(len(queries)), root_distances, 0.0)]
    while frontier:
        _, page_idx, query_idx, routing_distances, covering_radius = heapq.heappop(
            frontier
        )
        page = pages[page_idx]
        search_radii = (
            _scores_to_distances(sq_norm_sums[query_idx], top_k.scores[query_idx, -1])
            + tolerance[query_idx]
        )
        is_active = routing_distances - covering_radius <= search_radii
        query_idx = query_idx[is_active]
        routing_distances = routing_distances[is_active, None]
        search_radii = search_radii[is_active, None]

        # Prune with the triangle inequality: stored parent distances give a bound without reading the points.
        candidate_mask = (
            np.abs(routing_distances - page.to_parent) - page.radii <= search_radii
        )
        num_computed += np.count_nonzero(candidate_mask)
        scores = _compute_inner_products(
            queries[query_idx], page.points[:, :-1], candidate_mask
        )
        if not len(page.children):
            if own_ids is not None:
                candidate_mask &= own_ids[query_idx, None] != page.ids
            top_k.offer(query_idx, scores, page.ids, candidate_mask)
            continue
        distances = _scores_to_distances(sq_norm_sums[query_idx, None], scores)
        candidate_mask &= distances - page.radii <= search_radii
        for entry in np.flatnonzero(candidate_mask.any(axis=0)):
            child_distances = distances[candidate_mask[:, entry], entry]
            child_radius = page.radii[entry]
            child = (
                child_distances.min() - child_radius,
                page.children[entry],
                query_idx[candidate_mask[:, entry]],
                child_distances,
                child_radius,
            )
            heapq.heappush(frontier, child)
    return SearchResult(top_k.scores, top_k.ids, num_computed)


class _TopK:
    """Running top-`k` results for each query in a batch."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(
        self,
        query_idx: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        valid_mask: np.ndarray,
    ) -> None:
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        is_better = valid_mask & (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        )
        rows = np.flatnonzero(is_better.any(axis=1))
        if not len(rows):
            return
        query_idx = query_idx[rows]
        is_better = is_better[rows]
        columns = np.argsort(~is_better, axis=1, kind="stable")[
            :, : is_better.sum(axis=1).max()
        ]
        new_scores = np.where(
            np.take_along_axis(is_better, columns, axis=1),
            scores[rows[:, None], columns],
            -np.inf,
        )
        all_scores = np.hstack([self.scores[query_idx], new_scores])
        all_ids = np.hstack([self.ids[query_idx], ids[columns]])
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.ids.shape[1]]
        self.scores[query_idx] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[query_idx] = np.take_along_axis(all_ids, order, axis=1)


def _cluster_points(
    points: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster equal-norm points around sampled pivots. Fall back to an even split on heavy skew, e.g. from duplicates."""
    pivots = rng.choice(
        len(points), min(page_size, -(-2 * len(points) // page_size)), replace=False
    )
    similarities = points @ points[pivots].T
    assignments = similarities.argmax(axis=1)
    sizes = np.bincount(assignments)
    if 8 * sizes.max() > 7 * len(points):
        return np.array_split(
            np.argsort(similarities[:, sizes.argmax()], kind="stable"), len(pivots)
        )
    return [np.flatnonzero(assignments == pivot) for pivot in np.flatnonzero(sizes)]


def _compute_inner_products(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute query-vector inner products. Pairs excluded by `mask` may be left at zero."""
    if np.count_nonzero(mask) > _SPARSE_THRESHOLD * mask.size:
        return queries @ vectors.T
    scores = np.zeros(mask.shape)
    rows, columns = np.nonzero(mask)
    scores[rows, columns] = np.einsum("ij,ij->i", queries[rows], vectors[columns])
    return scores


def _scores_to_distances(sq_norm_sums: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(sq_norm_sums - 2 * scores, 0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
