"""An M-tree (Ciaccia, Patella and Zezula, 1997) over integer vectors, with best-first maximum inner product search.

Each page holds entries. An entry of an inner page points to a child page and has a covering radius for its subtree.
Every entry also stores its distance to the parent routing entry. The metric is Euclidean. Since
2 q.x = |q|^2 + |x|^2 - |q - x|^2, a minimum distance and the largest norm in a subtree give an upper bound on its scores.
"""

import heapq
from typing import NamedTuple

import numpy as np

PAGE_SIZE = 128
NO_PAGE = -1
NO_SCORE = -(2**63) + 1
# Scores that overflow 64 bits saturate at this magnitude and keep their sign.
OVERFLOW = 2**63 - 2

# Distances are floats. Bounds are widened by this fraction, far above any rounding error, so ties are never pruned.
_DISTANCE_TOLERANCE = 1e-6


class MTree(NamedTuple):
    """Tree entries sorted by page; page 0 is the root. `longest` is the largest squared norm in an entry's subtree."""

    page: np.ndarray
    child: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    longest: np.ndarray


class Matches(NamedTuple):
    """The top ids and scores per query, padded with `NO_SCORE`, and the number of inner products computed."""

    vec_ids: np.ndarray
    scores: np.ndarray
    n_products: int


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every row of `left` to every row of `right`."""
    return _distances_from_products(
        squared_norms(left),
        squared_norms(right),
        left.astype(float) @ right.T.astype(float),
    )


def difference_lower_bound(far: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Return a lower bound on the true difference of two rounded distances, regardless of their magnitude."""
    return far * (1 - _DISTANCE_TOLERANCE) - near * (1 + _DISTANCE_TOLERANCE)


def score_upper_bounds(
    query_sq_norms: np.ndarray, min_distances: np.ndarray, max_sq_norms: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's (row) score in each entry's (column) subtree, given `min_distances`."""
    return (
        (query_sq_norms[:, None] + max_sq_norms) * (1 + _DISTANCE_TOLERANCE)
        - np.maximum(min_distances, 0) ** 2
    ) / 2


def bulk_load(
    vec_ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
) -> MTree:
    """Build a tree top-down, splitting each overflowing page by assigning its vectors to the nearest sampled pivot."""
    rng = np.random.default_rng(0)
    sq_norms = squared_norms(vectors)
    pages = [(np.arange(len(vectors)), np.zeros(len(vectors)))]
    entries = []
    for page, (rows, parent_dists) in enumerate(pages):
        if len(rows) <= page_size:
            entries += [
                (page, NO_PAGE, row, dist, 0.0, sq_norms[row])
                for row, dist in zip(rows, parent_dists, strict=True)
            ]
            continue
        pivots = rng.choice(
            len(rows), min(page_size, 2 * len(rows) // page_size), replace=False
        )
        dists = pairwise_distances(vectors[rows], vectors[rows[pivots]])
        nearest = dists.argmin(axis=1)
        if (nearest == nearest[0]).all():
            # Identical vectors cannot be split by distance, so distribute them round-robin.
            nearest = np.arange(len(rows)) % len(pivots)
        for cluster in np.unique(nearest):
            child_rows = rows[nearest == cluster]
            pivot_dists = dists[nearest == cluster, cluster]
            pivot = pivots[cluster]
            entries.append(
                (
                    page,
                    len(pages),
                    rows[pivot],
                    parent_dists[pivot],
                    pivot_dists.max(),
                    sq_norms[child_rows].max(),
                )
            )
            pages.append((child_rows, pivot_dists))
    page, child, row, *stats = map(np.array, zip(*entries, strict=True))
    return MTree(page, child, vec_ids[row], vectors[row], *stats)


def best_first_search(
    tree: MTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> Matches:
    """Return each query's top `k` ids that reach its minimum score, excluding its own id. Ties go to the smaller id.

    All queries traverse the tree as one batch. A heap holds the pages that may still improve some query's results,
    highest upper bound first, along with those queries and their distances to the page's routing vector.
    """
    query_sq_norms = squared_norms(queries)
    sq_norms = squared_norms(tree.vector)
    queries = queries.astype(float)
    vectors = tree.vector.astype(float)
    best = _TopK(min_scores, k)
    all_query_idx = np.arange(len(queries))
    heap = [
        (0.0, 0, all_query_idx, np.zeros(len(queries)), np.full(len(queries), np.inf))
    ]
    n_products = 0
    while heap:
        _, page, query_idx, parent_dists, page_bounds = heapq.heappop(heap)
        can_improve = page_bounds >= best.floors[query_idx]
        query_idx = query_idx[can_improve]
        parent_dists = parent_dists[can_improve]
        entries = np.arange(*np.searchsorted(tree.page, [page, page + 1]))
        # Prune entries with the triangle inequality on the stored parent distances before computing any inner product.
        sides = parent_dists[:, None], tree.parent_distance[entries]
        min_dists = np.maximum(
            difference_lower_bound(sides[0], sides[1] + tree.radius[entries]),
            difference_lower_bound(sides[1], sides[0] + tree.radius[entries]),
        )
        is_candidate = (
            score_upper_bounds(
                query_sq_norms[query_idx], min_dists, tree.longest[entries]
            )
            >= best.floors[query_idx, None]
        )
        query_idx = query_idx[is_candidate.any(axis=1)]
        entries = entries[is_candidate.any(axis=0)]
        if not len(query_idx):
            continue
        products = queries[query_idx] @ vectors[entries].T
        n_products += products.size
        if tree.child[entries[0]] == NO_PAGE:
            is_self_match = query_ids[query_idx, None] == tree.vec_id[entries]
            # Doubles are exact as long as no sum reaches 2 ** 53. Other pairs are recomputed with integer arithmetic.
            is_exact = (
                np.sqrt(query_sq_norms[query_idx, None]) * np.sqrt(sq_norms[entries])
                < 2.0**52
            )
            scores = np.where(is_exact, products, 0).astype(np.int64)
            for row, column in zip(*np.nonzero(~is_exact), strict=True):
                scores[row, column] = _saturating_dot(
                    queries[query_idx[row]], vectors[entries[column]]
                )
            best.offer(
                query_idx,
                tree.vec_id[entries],
                np.where(is_self_match, NO_SCORE, scores),
            )
            continue
        dists = _distances_from_products(
            query_sq_norms[query_idx], sq_norms[entries], products
        )
        bounds = score_upper_bounds(
            query_sq_norms[query_idx],
            difference_lower_bound(dists, tree.radius[entries]),
            tree.longest[entries],
        )
        for child, child_dists, bound in zip(
            tree.child[entries], dists.T, bounds.T, strict=True
        ):
            can_improve = bound >= best.floors[query_idx]
            if can_improve.any():
                heapq.heappush(
                    heap,
                    (
                        -bound.max(),
                        child,
                        query_idx[can_improve],
                        child_dists[can_improve],
                        bound[can_improve],
                    ),
                )
    return Matches(best.vec_ids, best.scores, n_products)


def _saturating_dot(left: np.ndarray, right: np.ndarray) -> int:
    return max(
        -OVERFLOW,
        min(sum(int(a) * int(b) for a, b in zip(left, right, strict=True)), OVERFLOW),
    )


def _distances_from_products(
    left_sq_norms: np.ndarray, right_sq_norms: np.ndarray, products: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        np.maximum(left_sq_norms[:, None] + right_sq_norms - 2.0 * products, 0)
    )


class _TopK:
    """Tracks each query's current top-k matches and the minimum score (`floors`) that a new match must reach."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.vec_ids = np.zeros((len(min_scores), k), np.int64)
        self.scores = np.full((len(min_scores), k), NO_SCORE)

    def offer(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self.floors[query_idx, None]
        has_candidate = meets_threshold.any(axis=1)
        query_idx = query_idx[has_candidate]
        scores = np.where(
            meets_threshold[has_candidate], scores[has_candidate], NO_SCORE
        )
        vec_ids = np.hstack(
            [self.vec_ids[query_idx], np.broadcast_to(vec_ids, scores.shape)]
        )
        scores = np.hstack([self.scores[query_idx], scores])
        order = np.lexsort((vec_ids, -scores))[:, : self.scores.shape[1]]
        self.vec_ids[query_idx] = np.take_along_axis(vec_ids, order, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, order, axis=1)
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )
