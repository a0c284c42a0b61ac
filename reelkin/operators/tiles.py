"""Top-k vector search within regions, computed as blocked matrix multiplications of bounded size.

A search partitions the indexed vectors (`members`) into regions and assigns each query to the regions it should
probe (`visits`, one row per query and region). Within a region, members are split into blocks called pieces and
queries into blocks called lanes. Each piece-lane pair forms a tile, the unit of work for one task, so a large or
frequently probed region simply has more tiles. A tile returns at most the top `k` matches per query, never the
full set of compared pairs.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr

from reelkin.functions.matrices import (
    flatten_lists,
    list_sizes,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from reelkin.functions.stars import DECIMALS
from reelkin.functions.vectors import COSINE_EPSILON
from reelkin.operators.frames import create_literal_df, join_literal_lookup
from reelkin.session import get_core_count, choose_task_count

TILE_MEMBERS = 65_536
TILE_VISITS = 65_536
# An exact search shuffles each side once per split (piece or lane) of the other. Beyond `TARGET_SPLITS`, splits
# therefore grow in size rather than in number, up to `MAX_SPLIT_GROWTH` times their base size.
TARGET_SPLITS = 4
MAX_SPLIT_GROWTH = 8
# Maximum number of partial match lists merged per query in one aggregation.
MERGE_FAN_IN = 1024

_ROWS_PER_PART = 8192
_MATCHES_PER_LANE = 2**23
_PAIRS_PER_CHUNK = 2**21
_TILES_PER_CORE = 2
_MIN_PAIRS_PER_TASK = 2 * 10**6
_PAIRS_PER_TASK = 2 * 10**8
# Shuffling one query row costs about as much as this many comparisons.
_PAIRS_PER_VISIT = 3000
# Larger than the rounding error of a single-precision dot product of two unit vectors.
SCREENING_TOLERANCE = 2e-5

# Scores are negated so that a plain ascending sort puts the best match first and breaks ties by smaller id.
MATCHES_FIELD = "matches array<struct<negated_score: double, match_id: bigint>>"
_TILE_SCHEMA = f"id bigint, piece int, {MATCHES_FIELD}"
_MATCH_SORT_KEYS = [(name, "ascending") for name in ("row", "negated", "id")]


class ScoredPairs(NamedTuple):
    """Scored (tile row index, member id) pairs. Within a row, pairs are sorted by descending score."""

    rows: np.ndarray
    match_ids: np.ndarray
    scores: np.ndarray


class _RegionLayout(NamedTuple):
    """Split counts for one region, and the offsets of its tile and piece indices."""

    n_pieces: int
    n_lanes: int
    first_tile: int
    first_piece: int


def count_by_region(df: DataFrame) -> dict[int, int]:
    """Return the row count of each region."""
    return dict(df.groupBy("region").count().collect())


def scaled_split_size(n_rows: int, size: int) -> int:
    """Return the piece or lane size for an exact search over `n_rows` rows: `size`, scaled up for large inputs."""
    return min(max(size, math.ceil(n_rows / TARGET_SPLITS)), size * MAX_SPLIT_GROWTH)


def find_best_matches(
    visits: DataFrame,
    n_visits: Mapping[int, int],
    members: DataFrame,
    n_members: Mapping[int, int],
    k: int,
    cosine: bool,
) -> DataFrame:
    """Return each query's `id` and `matches`, its top `k` members across the regions it probes.

    `members` has the columns `region`, `id` and `features`. `visits` also has `floor`, the minimum score of
    interest, and `banned`, an array of member ids to exclude. `n_visits` and `n_members` are the results of
    `count_by_region`, or upper bounds on them. The score is the rounded cosine similarity or the inner product.
    """
    piece_size = scaled_split_size(sum(n_members.values()), TILE_MEMBERS)
    # A task holds the match lists of a whole lane in memory, so a large `k` limits the lane size.
    max_lane_size = max(TILE_VISITS, _MATCHES_PER_LANE // max(1, k))
    lane_size = min(
        scaled_split_size(max(n_visits.values(), default=0), TILE_VISITS), max_lane_size
    )
    search = partial(_brute_force_search, k=k, cosine=cosine)
    return search_tiles(
        visits,
        n_visits,
        members,
        n_members,
        k,
        search,
        tile_size=(lane_size, piece_size),
    )


def _brute_force_search(
    visits: pa.Table, members: pa.Table, *, k: int, cosine: bool
) -> ScoredPairs:
    """Return the top `k` members per query. Each chunk of members raises the score threshold for the next."""
    accumulator = TopKAccumulator(visits, k)
    for chunk in iter_row_chunks(members):
        queries = accumulator.visits().append_column("banned", visits["banned"])
        accumulator.add(Tile(queries, chunk.sort_by("id"), k, cosine).best_of_all())
    return accumulator.best()


def search_tiles(
    visits: DataFrame,
    n_visits: Mapping[int, int],
    members: DataFrame,
    n_members: Mapping[int, int],
    k: int,
    search: Callable[[pa.Table, pa.Table], ScoredPairs],
    share: float = 1.0,
    tile_size: tuple[int, int] | None = None,
) -> DataFrame:
    """Find the top `k` matches like `find_best_matches`, using a custom per-tile `search` function.

    `share` is the approximate fraction of members that `search` compares with each query. `tile_size` is the
    target maximum number of queries and members per tile.
    """
    spark = visits.sparkSession
    layouts, n_tasks = _lay_out_tiles(spark, n_visits, n_members, share, tile_size)
    if not layouts:
        return create_literal_df(spark, [], _TILE_SCHEMA).drop("piece")
    # Regions with no queries or no members have no layout, so the join drops their rows.
    layout_table = pa.Table.from_pylist(
        [{"region": region, **layout._asdict()} for region, layout in layouts.items()]
    )

    def group_by_tile(df: DataFrame, piece_expr: str, lane_expr: str) -> GroupedData:
        joined_df = join_literal_lookup(df, "region", layout_table)
        split_df = joined_df.selectExpr(
            "*", f"{piece_expr} AS piece_no", f"{lane_expr} AS lane_no"
        )
        tiled_df = split_df.selectExpr(
            "int(first_tile + piece_no * n_lanes + lane_no) AS tile",
            "int(first_piece + piece_no) AS piece",
            # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
            *(f"{column} AS {column}" for column in df.columns if column != "region"),
        )
        return tiled_df.repartitionById(n_tasks, "tile").groupBy("tile")

    queries = group_by_tile(
        visits, "explode(sequence(0, n_pieces - 1))", "pmod(xxhash64(id), n_lanes)"
    )
    targets = group_by_tile(
        members, "pmod(xxhash64(id), n_pieces)", "explode(sequence(0, n_lanes - 1))"
    )
    matches_df = queries.cogroup(targets).applyInArrow(
        partial(_matches_in_tile, search=search), _TILE_SCHEMA
    )
    return merge_partial_matches(
        matches_df, sum(layout.n_pieces for layout in layouts.values()), k
    )


def merge_partial_matches(matches_df: DataFrame, n_pieces: int, k: int) -> DataFrame:
    """Merge the per-`piece` match lists into the top `k` matches per `id`, using tree aggregation if needed."""
    while n_pieces > MERGE_FAN_IN:
        matches_df = merge_matches(
            matches_df.withColumn("piece", expr(f"piece div {MERGE_FAN_IN}")),
            k,
            "piece",
        )
        n_pieces = math.ceil(n_pieces / MERGE_FAN_IN)
    return merge_matches(matches_df, k) if n_pieces > 1 else matches_df.drop("piece")


def merge_matches(matches_df: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    """Merge a small number of disjoint `matches` lists into the top `k` per `id` and `extra_keys`."""
    top_k_expr = f"slice(sort_array(flatten(collect_list(matches))), 1, {k}) AS matches"
    return matches_df.groupBy("id", *extra_keys).agg(expr(top_k_expr))


def with_score_floor(matches_df: DataFrame, k: int) -> DataFrame:
    """Add `floor`, the minimum score needed to enter `matches`, or -inf if there are fewer than `k` matches."""
    return matches_df.withColumn(
        "floor", expr(f"coalesce(-get(matches, {k - 1}).negated_score, double('-inf'))")
    )


def explode_ranked_matches(
    matches_df: DataFrame, id_col: str, match: str, score: str
) -> DataFrame:
    """Explode `matches` into one row per match with a 1-based `rank`, using the given output column names."""
    return matches_df.selectExpr(
        "id", "posexplode(matches) AS (place, entry)"
    ).selectExpr(
        f"id AS {id_col}",
        "place + 1 AS rank",
        f"entry.match_id AS {match}",
        f"0 - entry.negated_score AS {score}",
    )


def _lay_out_tiles(
    spark: SparkSession,
    n_visits: Mapping[int, int],
    n_members: Mapping[int, int],
    share: float,
    tile_size: tuple[int, int] | None,
) -> tuple[dict[int, _RegionLayout], int]:
    """Return the layout of each region with both queries and members, and a task count based on the total cost."""
    lane_size, piece_size = tile_size or (TILE_VISITS, TILE_MEMBERS)
    costs = {
        region: n_visits[region] * (size * share + _PAIRS_PER_VISIT)
        for region, size in n_members.items()
        if size and n_visits.get(region)
    }
    total_cost = sum(costs.values())
    n_tasks = min(
        choose_task_count(spark, total_cost / _PAIRS_PER_TASK),
        math.ceil(total_cost / _MIN_PAIRS_PER_TASK),
    )
    # Members are replicated to every lane, so add lanes beyond what the size limit requires only to keep cores busy.
    parallelism = min(n_tasks, _TILES_PER_CORE * get_core_count(spark))
    layouts, n_tiles, total_pieces = {}, 0, 0
    # Tiles are assigned to tasks round-robin, so numbering the most expensive regions first balances the load.
    for region in sorted(costs, key=lambda region: (-costs[region], region)):
        n_pieces = math.ceil(n_members[region] / piece_size)
        n_lanes = max(
            math.ceil(n_visits[region] / lane_size),
            round(parallelism * costs[region] / total_cost / n_pieces),
        )
        layouts[region] = _RegionLayout(n_pieces, n_lanes, n_tiles, total_pieces)
        n_tiles += n_pieces * n_lanes
        total_pieces += n_pieces
    return layouts, min(n_tasks, n_tiles)


def _matches_in_tile(
    visits: pa.Table,
    members: pa.Table,
    *,
    search: Callable[[pa.Table, pa.Table], ScoredPairs],
) -> pa.Table:
    """Return `matches` for each query with a match in this tile. Queries are chunked to bound working memory."""
    chunks = iter_row_chunks(visits) if len(visits) and len(members) else []
    match_lists = [
        to_match_lists(search(chunk, members), len(chunk)) for chunk in chunks
    ]
    matches = pa.chunked_array(
        match_lists or [to_match_lists(_concat_pairs([]), len(visits))]
    )
    return (
        visits.select(["id", "piece"])
        .append_column("matches", matches)
        .filter(list_sizes(matches) > 0)
    )


def to_match_lists(pairs: ScoredPairs, n_rows: int) -> pa.ListArray:
    """Convert scored pairs to a `matches` column with one list per tile row."""
    order = np.argsort(pairs.rows, kind="stable")
    entries = pa.StructArray.from_arrays(
        [-pairs.scores[order], pairs.match_ids[order]], ["negated_score", "match_id"]
    )
    return to_list_array(entries, np.bincount(pairs.rows, minlength=n_rows))


def top_k_per_row(batches: Sequence[ScoredPairs], k: int) -> ScoredPairs:
    """Return the top `k` pairs per row across all batches, breaking ties by smaller id. Input may be unsorted."""
    rows, match_ids, scores = _concat_pairs(batches)
    order = np.asarray(
        pc.sort_indices(
            pa.table({"row": rows, "negated": -scores, "id": match_ids}),
            _MATCH_SORT_KEYS,
        )
    )
    counts = np.bincount(rows)
    top_indices = order[
        np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]
    return ScoredPairs(rows[top_indices], match_ids[top_indices], scores[top_indices])


def _concat_pairs(batches: Sequence[ScoredPairs]) -> ScoredPairs:
    empty = ScoredPairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return ScoredPairs(*map(np.concatenate, zip(empty, *batches, strict=True)))


def iter_row_chunks(table: pa.Table) -> Iterator[pa.Table]:
    """Split a table into roughly equal chunks of at most `_ROWS_PER_PART` rows."""
    size = max(
        1, math.ceil(len(table) / max(1, math.ceil(len(table) / _ROWS_PER_PART)))
    )
    return (table[start : start + size] for start in range(0, len(table), size))


class TopKAccumulator:
    """Running top `k` matches for query rows with `features` and an optional `floor`.

    A row's `floor` rises to its k-th best score once it has `k` matches.
    """

    def __init__(self, queries: pa.Table, k: int):
        self.rows = queries
        self._k = k
        self._found = []
        self._n_new = 0
        self._floors = np.full(len(queries), -np.inf)
        if "floor" in queries.column_names:
            self._floors[:] = queries["floor"].to_numpy()

    def visits(self) -> pa.Table:
        """Return each query's `features` and current `floor`."""
        return pa.table(
            {"features": self.rows["features"], "floor": self._floors.copy()}
        )

    def add(self, pairs: ScoredPairs) -> None:
        self._found.append(pairs)
        self._n_new += len(pairs.rows)
        if 2 * self._n_new >= self._k * len(self.rows):
            self.best()

    def best(self) -> ScoredPairs:
        """Reduce the buffered pairs to the top `k` per row, update the score thresholds and return the pairs."""
        top_k = top_k_per_row(self._found, self._k)
        self._found, self._n_new, counts = (
            [top_k],
            0,
            np.bincount(top_k.rows, minlength=len(self.rows)),
        )
        is_full = counts == self._k
        self._floors[is_full] = np.maximum(
            self._floors[is_full], top_k.scores[np.cumsum(counts)[is_full] - 1]
        )
        return top_k

    def lists(self) -> pa.ListArray:
        """Return the current top `k` per row as a `matches` column."""
        return to_match_lists(self.best(), len(self.rows))


def rounded_cosines(dot_products: np.ndarray, norm_products: np.ndarray) -> np.ndarray:
    """Compute the rounded cosine similarities stored in neighbor tables from dot products and products of norms."""
    return np.round(dot_products / (norm_products + COSINE_EPSILON), DECIMALS)


class Tile:
    """A score matrix with one row per query and one column per member (sorted by id), never fully materialized.

    All pairs are screened in single precision; only the remaining candidates are rescored in double precision.
    """

    def __init__(self, visits: pa.Table, members: pa.Table, k: int, cosine: bool):
        self.k = k
        self.cosine = cosine
        self.member_ids = members["id"].to_numpy()
        self.queries = to_matrix(visits["features"])
        self.targets = to_matrix(members["features"])
        self.query_norms, self.target_norms = np.linalg.norm(
            self.queries, axis=1
        ), np.linalg.norm(self.targets, axis=1)

        # Screening uses scores scaled to [-1, 1], so that a single tolerance applies to all pairs.
        self.floors, scaled_targets = visits["floor"].to_numpy(), normalize_rows(
            self.targets
        )
        if not cosine:
            max_norm = self.target_norms.max() or 1.0
            self.floors = (
                self.floors
                / np.where(self.query_norms > 0, self.query_norms, 1.0)
                / max_norm
            )
            scaled_targets = self.targets / max_norm
        self.left = normalize_rows(self.queries).astype(np.float32)
        self.right = np.ascontiguousarray(scaled_targets.T, np.float32)
        min_norm_product = math.prod(
            norms.min(where=norms > 0, initial=1)
            for norms in (self.query_norms, self.target_norms)
        )
        self.epsilon_matters = (
            cosine and min_norm_product * SCREENING_TOLERANCE < 10 * COSINE_EPSILON
        )

        self.banned_rows = self.banned_columns = np.empty(0, np.int64)
        if "banned" in visits.column_names:
            excluded_ids = flatten_lists(visits["banned"])
            rows = np.repeat(np.arange(visits.num_rows), list_sizes(visits["banned"]))
            columns = np.minimum(
                np.searchsorted(self.member_ids, excluded_ids), members.num_rows - 1
            )
            is_in_tile = self.member_ids[columns] == excluded_ids
            self.banned_rows = rows[is_in_tile]
            self.banned_columns = columns[is_in_tile]

    def best_of_all(self) -> ScoredPairs:
        """Return the top `k` pairs for every row of the tile."""
        step = max(1, _PAIRS_PER_CHUNK // len(self.member_ids))
        return _concat_pairs(
            [
                self.best(self.products(i, i + step), i, 0)
                for i in range(0, len(self.left), step)
            ]
        )

    def products(self, start: int, stop: int) -> np.ndarray:
        """Compute approximate scores for a range of rows, with excluded pairs set to -inf."""
        approx_scores = self.left[start:stop] @ self.right
        if self.epsilon_matters:
            norm_products = np.outer(self.query_norms[start:stop], self.target_norms)
            approx_scores *= norm_products / (norm_products + COSINE_EPSILON)
        excluded = slice(*np.searchsorted(self.banned_rows, [start, stop]))
        approx_scores[
            self.banned_rows[excluded] - start, self.banned_columns[excluded]
        ] = -np.inf
        return approx_scores

    def best(
        self, approx_scores: np.ndarray, first_row: int, first_column: int
    ) -> ScoredPairs:
        """Return the top `k` pairs per row for a submatrix of the scores from `products`."""
        end_row = first_row + approx_scores.shape[0]
        end_column = first_column + approx_scores.shape[1]
        mask = self._screen(
            approx_scores, slice(first_row, end_row), slice(first_column, end_column)
        )
        # Scan the mask in memory order, which is column-major for a transposed submatrix.
        order = "C" if mask.flags.c_contiguous else "F"
        rows, columns = np.unravel_index(
            np.flatnonzero(mask.ravel(order)), mask.shape, order
        )
        rows = rows + first_row
        columns = columns + first_column
        dot_products = np.einsum("ij,ij->i", self.queries[rows], self.targets[columns])
        scores = self._score(
            dot_products, self.query_norms[rows] * self.target_norms[columns]
        )
        return top_k_per_row(
            [ScoredPairs(rows, self.member_ids[columns], scores)], self.k
        )

    def _score(self, dot_products: np.ndarray, norm_products: np.ndarray) -> np.ndarray:
        return (
            rounded_cosines(dot_products, norm_products)
            if self.cosine
            else dot_products
        )

    def _screen(
        self, approx_scores: np.ndarray, rows: slice, columns: slice
    ) -> np.ndarray:
        """Return a mask of the top `k` candidates per row. Each stricter filter runs only if too many remain."""

        def meets_threshold(threshold: np.ndarray) -> np.ndarray:
            # The lowest threshold, -2, accepts everything except the excluded pairs.
            return (
                approx_scores
                >= np.clip(threshold - SCREENING_TOLERANCE, -2, 2).astype(np.float32)[
                    :, None
                ]
            )

        mask = meets_threshold(self.floors[rows])
        if np.count_nonzero(mask) > min(len(mask) * self.k, mask.size // 100):
            mask &= meets_threshold(kth_largest_lower_bound(approx_scores, self.k))
            if np.count_nonzero(mask) > len(mask) * max(
                2 * self.k, mask.shape[1] // 20
            ):
                mask &= self._break_ties(rows, columns, mask)
        return mask

    def _break_ties(self, rows: slice, columns: slice, mask: np.ndarray) -> np.ndarray:
        """Filter candidates by exact score, for when zero vectors or near-duplicates tie across much of the tile."""
        norm_products = np.outer(self.query_norms[rows], self.target_norms[columns])
        scores = np.where(
            mask,
            self._score(self.queries[rows] @ self.targets[columns].T, norm_products),
            -np.inf,
        )
        kth_score = np.partition(scores, -self.k, axis=1)[:, [-self.k]]
        is_tied = scores == kth_score
        return (scores > kth_score) | (is_tied & (np.cumsum(is_tied, axis=1) <= self.k))


def kth_largest_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a tight lower bound on each row's k-th largest value, using the maxima of up to `8 * k` column groups."""
    n_rows, n_columns = scores.shape
    if n_columns < k:
        return np.full(n_rows, -np.inf)
    n_groups = min(n_columns, 8 * k)
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, n_groups - k, axis=1)[:, n_groups - k]
