"""Approximate nearest neighbour search over an inverted file (IVF) index, probing the cells nearest to each query.

A cell holds about sqrt(n) / 2 of the n vectors, so the fraction that a query must probe shrinks as n grows.
Neighbouring cells are grouped into regions that each fit one tile. A query is shuffled to a region once, with the list
of cells to probe there, and is scored against those cells only. The region of its nearest cell is searched first, which
gives a score threshold for pruning in the other regions. Cells are looked up in a two-level index of their centres.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelkin.functions.matrices import (
    flatten_lists,
    list_sizes,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from reelkin.functions.vectors import COSINE_EPSILON
from reelkin.operators import tiles
from reelkin.operators.center_index import CenterIndex, ProbeRoutes, is_probed
from reelkin.operators.centers import fit_cells, sample_directions, with_cell_columns
from reelkin.operators.passes import run_in_passes
from reelkin.operators.ranking import top_k
from reelkin.settings import SearchSettings
from reelkin.sources.scratch import materialize

CALIBRATION_SIZE = 512

_SCORES_PER_CHUNK = 2**23
# Approximate total shuffle bytes that a query adds per region searched and per match in its neighbour list.
_BYTES_PER_VISIT = 256
_BYTES_PER_MATCH = 48


def default_cell_size(n_vectors: int) -> int:
    return math.isqrt(n_vectors) // 2 + 1


class ProbingSearch:
    """An IVF index over materialized `members` (`id`, `features`). A *probe* is one cell searched for a query."""

    def __init__(self, members: DataFrame, settings: SearchSettings):
        self.settings = settings
        self.k = settings.n_neighbors
        self._n_members = members.count()
        self.cell_size = settings.cell_size or default_cell_size(self._n_members)
        self.cells = fit_cells(
            members, self._n_members, self._n_members // self.cell_size
        )
        self.index = CenterIndex(self.cells.centers)
        self._region_of_cell = _assign_regions(self.cells.centers, self.cells.sizes)

    def matches(self, queries: DataFrame) -> DataFrame:
        """Return the `id` and `matches` of each query, probing extra cells if needed to find `k` neighbours."""
        n_probes = self.settings.n_probes or self.calibrate()
        n_regions = int(self._region_of_cell.max()) + 1
        if n_regions == 1:
            return self._matches(queries, n_probes)
        shuffle_bytes = queries.count() * (
            min(n_probes, n_regions) * _BYTES_PER_VISIT + self.k * _BYTES_PER_MATCH
        )
        return run_in_passes(
            partial(self._matches, n_probes=n_probes), [queries], "id", shuffle_bytes
        )

    def calibrate(self) -> int:
        """Return the minimum number of probes that reaches the target recall on a sample of the members.

        Computing the exact neighbours of the `CALIBRATION_SIZE` sampled members takes one scan of all members.
        """
        k, (centers, members, cell_sizes) = self.k, self.cells
        if len(centers) == 1:
            return 1
        queries = sample_directions(members, self._n_members, CALIBRATION_SIZE, seed=1)

        def find_partition_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_pairs = tiles.top_k_per_row([], k + 1)
            for batch in batches:
                scores = queries @ normalize_rows(to_matrix(batch["features"])).T
                query_idx, member_idx = np.nonzero(
                    scores >= tiles.kth_largest_lower_bound(scores, k + 1)[:, None]
                )
                batch_pairs = tiles.ScoredPairs(
                    query_idx,
                    batch["cell"].to_numpy()[member_idx],
                    scores[query_idx, member_idx],
                )
                top_pairs = tiles.top_k_per_row([top_pairs, batch_pairs], k + 1)
            yield pa.record_batch(
                {
                    "query": top_pairs.rows,
                    "cell": top_pairs.match_ids,
                    "score": top_pairs.scores,
                }
            )

        candidates = members.mapInArrow(
            find_partition_top_k, "query bigint, cell bigint, score double"
        )
        # Rank 1 is the query itself, or a duplicate of it.
        true_neighbors = (
            top_k(candidates, ["query"], "score DESC, cell", k + 1)
            .filter("rank > 1")
            .toArrow()
        )

        def meets_target_recall(n_probes: int) -> bool:
            routes = self.index.routes(queries, n_probes, cell_sizes, k)
            is_found = is_probed(
                routes,
                true_neighbors["query"].to_numpy(),
                true_neighbors["cell"].to_numpy(),
            )
            return is_found.sum() >= self.settings.recall * len(is_found)

        upper_bound = next(
            2**power for power in count() if meets_target_recall(2**power)
        )
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=meets_target_recall
            )
            if upper_bound > 1
            else 1
        )

    def _matches(self, queries: DataFrame, n_probes: int) -> DataFrame:
        routed = materialize(self._routed(queries, n_probes))
        initial_matches = self._visit(
            routed.selectExpr(
                "*", "double('-inf') AS floor", "inline(slice(stops, 1, 1))"
            ),
            n_probes,
        )
        if not self._region_of_cell.any():
            return initial_matches
        with_floors = materialize(
            tiles.with_score_floor(routed.join(initial_matches, "id", "left"), self.k)
        )
        remaining_matches = self._visit(
            with_floors.selectExpr("*", "inline(slice(stops, 2, size(stops)))"),
            n_probes,
        )
        return tiles.merge_matches(
            with_floors.select("id", "matches").union(remaining_matches), self.k
        )

    def _routed(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Add `stops` to each query: every `region` to search, starting with the nearest, and its `cells` to probe."""
        k = self.k
        index = self.index
        cell_sizes = self.cells.sizes
        region_of_cell = self._region_of_cell

        @arrow_udf("array<struct<region: int, cells: array<int>>>")
        def route_to_regions(features: pa.Array) -> pa.Array:
            chunk_routes = (
                index.routes(points, n_probes, cell_sizes, k)
                for _, points in index.in_chunks(features, n_probes)
            )
            return pa.concat_arrays(
                [
                    _group_probes_by_region(routes, region_of_cell)
                    for routes in chunk_routes
                ]
            )

        return queries.withColumn("stops", route_to_regions("features"))

    def _visit(self, visits: DataFrame, n_probes: int) -> DataFrame:
        visits = visits.select("region", "id", "features", "floor", "cells")
        members = with_cell_columns(self.cells.members, region=self._region_of_cell)
        region_sizes = dict(
            enumerate(
                np.bincount(self._region_of_cell, self.cells.sizes).astype(int).tolist()
            )
        )
        search_fn = partial(_probe_tile, k=self.k)
        probed_fraction = min(1, n_probes / len(self.cells.sizes))
        return tiles.search_tiles(
            visits,
            tiles.count_by_region(visits),
            members,
            region_sizes,
            self.k,
            search_fn,
            probed_fraction,
        )


def _assign_regions(centers: np.ndarray, cell_sizes: np.ndarray) -> np.ndarray:
    """Assign cells to regions by bisecting the centres along their principal axis until each region fits a tile."""
    region_of_cell = np.zeros(len(centers), np.int32)
    n_regions = 0
    stack = [np.arange(len(centers))]
    while stack:
        cells = stack.pop()
        n_tiles = math.ceil(cell_sizes[cells].sum() / tiles.TILE_MEMBERS)
        if n_tiles < 2 or len(cells) < 2:
            region_of_cell[cells], n_regions = n_regions, n_regions + 1
            continue
        centered = centers[cells] - centers[cells].mean(axis=0)
        cells = cells[
            np.argsort(
                centered @ np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
            )
        ]
        split_idx = np.searchsorted(
            np.cumsum(cell_sizes[cells]),
            cell_sizes[cells].sum() * (n_tiles // 2) / n_tiles,
        )
        stack += np.split(cells, [max(1, split_idx)])
    return region_of_cell


def _group_probes_by_region(
    routes: ProbeRoutes, region_of_cell: np.ndarray
) -> pa.Array:
    query_idx = routes.query
    cells = routes.cell
    n_regions = region_of_cell.max() + 1
    sort_key = (
        query_idx * n_regions
        + (
            region_of_cell[cells]
            - region_of_cell[cells[np.searchsorted(query_idx, query_idx)]]
        )
        % n_regions
    )
    order = np.argsort(sort_key, kind="stable")
    cells = cells[order]
    group_starts = np.flatnonzero(np.diff(sort_key[order], prepend=-1))
    fields = [
        region_of_cell[cells[group_starts]],
        to_list_array(cells, np.diff(group_starts, append=len(cells))),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["region", "cells"]),
        np.bincount(query_idx[group_starts]),
    )


def _probe_tile(visits: pa.Table, members: pa.Table, *, k: int) -> tiles.ScoredPairs:
    """Return the top `k` members in each query's probed cells, screening in float32 and rescoring in float64."""
    members = members.sort_by([("cell", "ascending"), ("id", "ascending")])
    queries = to_matrix(visits["features"])
    targets = to_matrix(members["features"])
    query_norms = np.linalg.norm(queries, axis=1)
    target_norms = np.linalg.norm(targets, axis=1)
    unit_queries = normalize_rows(queries).astype(np.float32)
    unit_targets = (targets / (target_norms[:, None] + COSINE_EPSILON)).astype(
        np.float32
    )
    query_ids = visits["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    score_floors = visits["floor"].to_numpy()
    cell_lists = visits["cells"].combine_chunks()
    cell_sizes = np.bincount(
        members["cell"], minlength=flatten_lists(cell_lists).max() + 1
    )
    n_candidates = np.add.reduceat(
        cell_sizes[flatten_lists(cell_lists)],
        np.cumsum(list_sizes(cell_lists)) - list_sizes(cell_lists),
    )

    results = []
    chunk_size = max(1, _SCORES_PER_CHUNK // max(1, n_candidates.max()))
    query_order = np.argsort(n_candidates)
    for chunk in np.split(query_order, range(chunk_size, len(query_order), chunk_size)):
        query_idx, member_idx = _screen_candidates(
            unit_queries[chunk],
            score_floors[chunk],
            cell_lists.take(chunk),
            unit_targets,
            cell_sizes,
            k + 1,
        )
        is_not_self = query_ids[chunk[query_idx]] != member_ids[member_idx]
        query_idx = chunk[query_idx[is_not_self]]
        member_idx = member_idx[is_not_self]
        dot_products = np.einsum("ij,ij->i", queries[query_idx], targets[member_idx])
        scores = tiles.rounded_cosines(
            dot_products, query_norms[query_idx] * target_norms[member_idx]
        )
        results.append(
            tiles.top_k_per_row(
                [tiles.ScoredPairs(query_idx, member_ids[member_idx], scores)], k
            )
        )
    return tiles.ScoredPairs(*map(np.concatenate, zip(*results, strict=True)))


def _screen_candidates(
    queries: np.ndarray,
    score_floors: np.ndarray,
    cell_lists: pa.ListArray,
    targets: np.ndarray,
    cell_sizes: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and member indices of the pairs that may be in a query's top `k`.

    Each row of the score matrix concatenates the scores of one query's probed cells.
    """
    cells = flatten_lists(cell_lists)
    query_idx = np.repeat(np.arange(len(queries)), list_sizes(cell_lists))
    n_candidates = np.bincount(query_idx, cell_sizes[cells]).astype(np.int64)
    cell_offsets = np.cumsum(cell_sizes) - cell_sizes
    approx_scores = np.full(
        (len(queries), max(1, n_candidates.max())), -np.inf, np.float32
    )
    probe_offsets = (
        query_idx * approx_scores.shape[1]
        + np.cumsum(cell_sizes[cells])
        - cell_sizes[cells]
        - (np.cumsum(n_candidates) - n_candidates)[query_idx]
    )
    probes_by_cell = np.argsort(cells, kind="stable")
    for probes in np.split(
        probes_by_cell, np.flatnonzero(np.diff(cells[probes_by_cell])) + 1
    ):
        cell_vectors = targets[cell_offsets[cells[probes[0]]] :][
            : cell_sizes[cells[probes[0]]]
        ]
        sliding_window_view(approx_scores.ravel(), len(cell_vectors), writeable=True)[
            probe_offsets[probes]
        ] = (queries[query_idx[probes]] @ cell_vectors.T)
    thresholds = (
        np.maximum(
            score_floors - tiles.SCREENING_TOLERANCE,
            tiles.kth_largest_lower_bound(approx_scores, k),
        )
        .clip(-2, 2)
        .astype(np.float32)
    )
    candidate_idx = np.flatnonzero(approx_scores >= thresholds[:, None])
    # A zero vector ties with every member, so keep at most k ties at the threshold per query.
    ties = np.flatnonzero(
        approx_scores.ravel()[candidate_idx]
        == thresholds[candidate_idx // approx_scores.shape[1]]
    )
    tied_rows = candidate_idx[ties] // approx_scores.shape[1]
    candidate_idx = np.delete(
        candidate_idx,
        ties[np.arange(len(ties)) - np.searchsorted(tied_rows, tied_rows) >= k],
    )
    probe_idx = np.searchsorted(probe_offsets, candidate_idx, side="right") - 1
    return (
        query_idx[probe_idx],
        cell_offsets[cells[probe_idx]] + candidate_idx - probe_offsets[probe_idx],
    )
