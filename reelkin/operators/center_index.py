"""A two-level index over cell centres that avoids comparing a vector with all of them.

The centres are grouped into coarse clusters by direction. A vector is compared with every cluster centroid, and then
only with the centres in the nearest few clusters. For c centres, this takes O(sqrt(c)) dot products.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.functions.matrices import to_matrix, normalize_rows

# Clusters searched when assigning a vector to a cell. The total cluster count is chosen to minimize that search's cost.
N_HOME_CLUSTERS = 4
# Number of candidate cells shortlisted per probe.
SHORTLIST_FACTOR = 6

_NO_CELL = -1
_KMEANS_ITERATIONS = 5
_SCORES_PER_CHUNK = 2**21


class ProbeRoutes(NamedTuple):
    """One (`query`, `cell`) pair per probe, nearest cell first, and each query's routing cost in dot products."""

    query: np.ndarray
    cell: np.ndarray
    n_products: np.ndarray


class CenterIndex:
    """An index that groups unit-length `centers` into coarse clusters with spherical k-means."""

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        self._heads = centers[: math.isqrt(N_HOME_CLUSTERS * len(centers))]
        for _ in range(_KMEANS_ITERATIONS):
            chunks = np.array_split(
                centers, len(centers) * len(self._heads) // _SCORES_PER_CHUNK + 1
            )
            nearest = np.concatenate(
                [(chunk @ self._heads.T).argmax(axis=1) for chunk in chunks]
            )
            _, self._district_of_cell, self._n_cells = np.unique(
                nearest, return_inverse=True, return_counts=True
            )
            self._cells = np.split(
                np.argsort(self._district_of_cell, kind="stable"),
                np.cumsum(self._n_cells)[:-1],
            )
            self._heads = normalize_rows(
                np.array([centers[cells].sum(axis=0) for cells in self._cells])
            )

    def in_chunks(
        self, features: pa.Array, n_probes: int = 1
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and normalized vectors of each chunk of `features`."""
        max_candidates = min(
            len(self.centers),
            SHORTLIST_FACTOR * n_probes + N_HOME_CLUSTERS * self._n_cells.max(),
        )
        chunk_size = max(16, _SCORES_PER_CHUNK // (len(self._heads) + max_candidates))
        for start in range(0, len(features), chunk_size):
            yield slice(start, start + chunk_size), normalize_rows(
                to_matrix(features[start : start + chunk_size])
            )

    def homes(self, points: np.ndarray) -> ProbeRoutes:
        """Assign each unit vector to the nearest cell within its `N_HOME_CLUSTERS` nearest clusters."""
        clusters = self._nearest_districts(points)[:, :N_HOME_CLUSTERS]
        query = np.arange(len(points))
        best_cells = np.empty(clusters.shape, np.int32)
        best_scores = np.empty(clusters.shape)
        for rows, ranks, cells, scores in self._visits(
            points, clusters, np.ones(clusters.shape, bool)
        ):
            best_cells[rows, ranks], best_scores[rows, ranks] = cells[
                scores.argmax(axis=1)
            ], scores.max(axis=1)
        n_products = len(self._heads) + self._n_cells[clusters].sum(axis=1)
        return ProbeRoutes(
            query, best_cells[query, best_scores.argmax(axis=1)], n_products
        )

    def routes(
        self, points: np.ndarray, n_probes: int, sizes: np.ndarray, k: int
    ) -> ProbeRoutes:
        """Select `n_probes` nearby cells per unit vector, adding more until the sum of their `sizes` exceeds `k`."""
        clusters = self._nearest_districts(points)
        n_cells = self._n_cells[clusters]
        is_searched = self._probes_to_open(clusters, sizes, k) <= n_probes
        starts = np.cumsum(n_cells, axis=1) - n_cells
        n_candidates = (n_cells * is_searched).sum(axis=1)
        shortlist = np.full((len(points), n_candidates.max()), _NO_CELL, np.int32)
        distances = np.full(shortlist.shape, np.inf)
        for rows, ranks, cells, scores in self._visits(points, clusters, is_searched):
            indices = rows[:, None], starts[rows, ranks][:, None] + np.arange(
                len(cells)
            )
            shortlist[indices], distances[indices] = cells, -scores
        shortlist = np.take_along_axis(
            shortlist, np.argsort(distances, axis=1, kind="stable"), axis=1
        )
        is_needed = (np.arange(shortlist.shape[1]) < n_probes) | (
            np.cumsum(sizes[shortlist], axis=1) - sizes[shortlist] <= k
        )
        is_needed &= shortlist != _NO_CELL
        return ProbeRoutes(
            is_needed.nonzero()[0],
            shortlist[is_needed],
            len(self._heads) + n_candidates,
        )

    def trace(
        self,
        points: np.ndarray,
        probe_counts: Sequence[int],
        sizes: np.ndarray,
        k: int,
        query: np.ndarray,
        cell: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `routes` statistics for each value in `probe_counts`, reusing a single ranking of all cells.

        Each tuple counts the given (`query`, `cell`) pairs probed, the members scanned and the routing dot products.
        """
        clusters = self._nearest_districts(points)
        min_probes = self._probes_to_open(clusters, sizes, k)
        cluster_min_probes = np.empty(clusters.shape, np.int32)
        np.put_along_axis(cluster_min_probes, clusters, min_probes, axis=1)
        ranked = self.routes(points, len(self.centers), sizes, k).cell.reshape(
            len(points), -1
        )
        cell_min_probes = np.take_along_axis(
            cluster_min_probes, self._district_of_cell[ranked], axis=1
        )
        n_members = sizes[ranked]
        cell_ranks = np.empty_like(ranked)
        np.put_along_axis(cell_ranks, ranked, np.arange(len(self.centers)), axis=1)
        pair_ranks = cell_ranks[query, cell]

        def select_probes(
            rows: np.ndarray, n_probes: int, width: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return which of its `width` nearest cells each row probes, and whether its route ends within them."""
            is_candidate = cell_min_probes[rows, :width] <= n_probes
            members = n_members[rows, :width] * is_candidate
            n_candidates = np.cumsum(is_candidate, axis=1)
            n_scanned = np.cumsum(members, axis=1)
            is_needed = is_candidate & (
                (n_candidates <= n_probes) | (n_scanned - members <= k)
            )
            return is_needed, (n_candidates[:, -1] >= n_probes) & (n_scanned[:, -1] > k)

        for n_probes in probe_counts:
            probed, rows, n_scanned = (
                np.zeros(ranked.shape, bool),
                np.arange(len(points)),
                np.zeros(len(points), np.int64),
            )
            for width in (2 * n_probes + 8, len(self.centers)):
                is_needed, is_done = select_probes(rows, n_probes, width)
                probed[rows, :width], n_scanned[rows] = is_needed, (
                    n_members[rows, :width] * is_needed
                ).sum(axis=1)
                rows = rows[~is_done]
            n_products = (
                clusters.size + self._n_cells[clusters[min_probes <= n_probes]].sum()
            )
            yield probed[query, pair_ranks].sum(), n_scanned.sum(), n_products

    def _probes_to_open(
        self, clusters: np.ndarray, sizes: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the minimum probe count at which each of a query's clusters, nearest first, is searched."""
        n_cells = self._n_cells[clusters]
        n_members = np.bincount(self._district_of_cell, sizes)[clusters]
        n_probes = (np.cumsum(n_cells, axis=1) - n_cells) // SHORTLIST_FACTOR + 1
        n_probes[np.cumsum(n_members, axis=1) - n_members <= k] = 0
        n_probes[:, :N_HOME_CLUSTERS] = 0
        return n_probes

    def _nearest_districts(self, points: np.ndarray) -> np.ndarray:
        return np.argsort(-points[:, : self._heads.shape[1]] @ self._heads.T, axis=1)

    def _visits(
        self, points: np.ndarray, clusters: np.ndarray, is_searched: np.ndarray
    ) -> Iterator[tuple]:
        """Yield, per searched cluster: the query rows, its rank for each, its cells and the row-cell cosines."""
        rows, ranks = np.nonzero(is_searched)
        order = np.argsort(clusters[rows, ranks])
        rows, ranks = rows[order], ranks[order]
        searched, starts = np.unique(clusters[rows, ranks], return_index=True)
        for cluster, row, rank in zip(
            searched,
            np.split(rows, starts[1:]),
            np.split(ranks, starts[1:]),
            strict=True,
        ):
            cells = self._cells[cluster]
            yield row, rank, cells, points[row, : self.centers.shape[1]] @ self.centers[
                cells
            ].T


def is_probed(routes: ProbeRoutes, query: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Return whether each (`query`, `cell`) pair appears in `routes`."""
    return np.isin(
        query.astype(np.int64) << 32 | cell, routes.query << 32 | routes.cell
    )
