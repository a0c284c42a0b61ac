"""Exact k-nearest-neighbour search over all vectors, computing each pairwise dot product at most once.

Vectors are clustered into cells by direction, and each cell is split into blocks of bounded size. Each block is first
searched on its own, which gives every vector a similarity threshold for better neighbours. Each pair of blocks is then
compared in one tile, whose dot products are used for both. A vector skips a cell if the cell's angular radius or its
boundary shows that neither side's matches can improve, so well-separated block pairs are pruned entirely.

A vector is shuffled to every block it is compared with, and gets a partial top-k list from each. Larger inputs
therefore use larger blocks rather than more of them, up to what a task can hold. The task processes its blocks in
chunks, raising the thresholds as it goes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode

from reelkin.functions.matrices import from_matrix, to_list_array
from reelkin.operators.centers import (
    iter_center_similarities,
    fit_cells,
    with_cell_columns,
)
from reelkin.operators.tiles import (
    MATCHES_FIELD,
    TopKAccumulator,
    Tile,
    iter_row_chunks,
    merge_partial_matches,
    with_score_floor,
)
from reelkin.session import get_core_count, choose_task_count
from reelkin.settings import SearchSettings
from reelkin.sources.scratch import materialize

BLOCK_SIZE = 393_216
# Below this mean size, shuffling a vector to a cell costs more than the comparisons saved by boundary pruning.
MIN_CELL_SIZE = 16_384

_ROWS_PER_STRIPE = 256
_TILES_PER_CORE = 3
# A cell may exceed the mean size by this factor before it is split.
_CELL_SLACK = 1.5
# Margin in radians, larger than any rounding error in the cosines used for the pruning bounds.
_ANGLE_TOLERANCE = 1e-3


class ExactSearch:
    """The stages of one exact search over materialized `members` (`id`, `features`)."""

    def __init__(self, members: DataFrame, settings: SearchSettings):
        self._k = settings.n_neighbors
        n_members = members.count()
        cell_size = settings.cell_size or _default_cell_size(
            n_members, get_core_count(members.sparkSession)
        )
        # A cell too small to fill its own top-k lists would have to be compared with all other cells.
        self._centers, assigned, sizes = fit_cells(
            members, n_members, n_members // cell_size, 2 * self._k, exact=True
        )
        n_blocks = -(
            -sizes // min(BLOCK_SIZE, int(_CELL_SLACK * max(cell_size, MIN_CELL_SIZE)))
        )
        self._cell_of_block = np.repeat(np.arange(len(sizes)), n_blocks)
        self.n_blocks = len(self._cell_of_block)
        blocked = with_cell_columns(
            assigned, end=np.cumsum(n_blocks), n_blocks=n_blocks
        ).selectExpr(
            "int(end - 1 - pmod(xxhash64(id), n_blocks)) AS block",
            "cell",
            "id",
            "features",
        )
        search = partial(_search_block, k=self._k, centers=self._centers)
        schema = f"{blocked.schema.toDDL()}, closeness double, {MATCHES_FIELD}"
        self._started = _search_by_key(blocked, "block", self.n_blocks, search, schema)
        if self.n_blocks > 1:
            self._started = materialize(with_score_floor(self._started, self._k))

    def matches(self) -> DataFrame:
        """Return the `id` and `matches` of every member."""
        partials = self._started.selectExpr("id", "block AS piece", "matches")
        if self.n_blocks > 1:
            search = partial(_search_block_pair, k=self._k)
            n_tiles = math.comb(self.n_blocks, 2)
            partials = partials.union(
                _search_by_key(
                    self.meetings(), "tile", n_tiles, search, partials.schema.toDDL()
                )
            )
        return merge_partial_matches(partials, self.n_blocks, self._k)

    def meetings(self) -> DataFrame:
        """Replicate each member for every other block (`piece`) it must be compared with, adding the pair's `tile`."""
        centers = self._centers
        cell_of_block = self._cell_of_block
        cell_bounds = (
            self._started.groupBy("cell")
            .agg(F.min("closeness"), F.min("floor"))
            .toArrow()
        )
        cells, min_similarity, min_floor = (
            column.to_numpy() for column in cell_bounds.columns
        )
        radius, max_angle = np.zeros((2, len(centers)))
        radius[cells], max_angle[cells] = _cosine_to_angle(
            min_similarity
        ), _max_match_angle(min_floor)

        @arrow_udf("array<int>")
        def find_candidate_blocks(
            features: pa.Array, cell: pa.Array, floor: pa.Array
        ) -> pa.Array:
            chunks = []
            for rows, _, similarity in iter_center_similarities(features, centers):
                own_cell = cell[rows].to_numpy()
                center_dist = (
                    np.sqrt(np.maximum(2 - 2 * centers[own_cell] @ centers.T, 0)) + 1e-6
                )
                boundary_dist = (
                    np.take_along_axis(similarity, own_cell[:, None], axis=1)
                    - similarity
                ) / center_dist
                min_angle = np.maximum(
                    _cosine_to_angle(similarity) - radius,
                    np.arcsin(np.clip(boundary_dist, 0, 1)),
                )
                is_candidate = (
                    min_angle
                    <= np.maximum(
                        _max_match_angle(floor[rows].to_numpy())[:, None], max_angle
                    )
                )[:, cell_of_block]
                chunks.append(
                    to_list_array(
                        is_candidate.nonzero()[1].astype(np.int32),
                        is_candidate.sum(axis=1),
                    )
                )
            return pa.concat_arrays(chunks)

        replicated = self._started.withColumn(
            "piece", explode(find_candidate_blocks("features", "cell", "floor"))
        )
        tile = "bigint(greatest(block, piece)) * (greatest(block, piece) - 1) DIV 2 + least(block, piece) AS tile"
        return replicated.filter("piece != block").selectExpr(
            tile, "block", "piece", "id", "features", "floor"
        )


def _default_cell_size(n_members: int, n_cores: int) -> int:
    """Return the cell size giving the fewest cells whose tiles keep all cores busy, capped so a cell fits a block."""
    n_cells = next(n for n in count(2) if math.comb(n, 2) >= _TILES_PER_CORE * n_cores)
    return max(MIN_CELL_SIZE, min(n_members // n_cells, int(BLOCK_SIZE / _CELL_SLACK)))


def _cosine_to_angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _max_match_angle(floor: np.ndarray) -> np.ndarray:
    """Return the maximum angle to a match. Near-zero vectors score about 0 at any angle, so only floors > 0 prune."""
    return np.where(floor > 0, _cosine_to_angle(floor), np.pi) + _ANGLE_TOLERANCE


def _search_by_key(
    rows: DataFrame, key: str, n_keys: int, search: Callable, schema: str
) -> DataFrame:
    """Apply `search` per 0-based key. Keys are assigned to tasks round-robin, as data size understates the work."""
    n_tasks = max(2, min(n_keys, choose_task_count(rows.sparkSession, n_keys)))
    partitioned = rows.selectExpr(
        "*", f"int({key} % {n_tasks}) AS task"
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", key).applyInArrow(
        _as_batch_function(search), schema
    )


def _as_batch_function(
    search: Callable,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap `search` for `applyInArrow`. Spark infers the input type from type hints, which a partial lacks."""

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in search(
            pa.Table.from_batches(batches).drop_columns("task").sort_by("id")
        ):
            yield from result.to_batches()

    return search_group


def _search_block(rows: pa.Table, *, k: int, centers: np.ndarray) -> Iterator[pa.Table]:
    """Yield the rows with their cosine similarity to the cell centre and their top-k matches within the block."""
    center = centers[[rows["cell"][0].as_py()]]
    accumulators = [TopKAccumulator(chunk, k) for chunk in iter_row_chunks(rows)]
    for acc in accumulators:
        queries = acc.visits().append_column(
            "banned", from_matrix(acc.rows["id"].to_numpy()[:, None])
        )
        acc.add(Tile(queries, acc.rows, k, cosine=True).best_of_all())
    while accumulators:
        acc = accumulators.pop()
        for other in accumulators:
            _update_mutual_matches(acc, other, k)
        similarities = [
            chunk[:, 0]
            for _, _, chunk in iter_center_similarities(acc.rows["features"], center)
        ]
        yield acc.rows.append_column(
            "closeness", [np.concatenate(similarities)]
        ).append_column("matches", acc.lists())


def _search_block_pair(rows: pa.Table, *, k: int) -> Iterator[pa.Table]:
    """Search two blocks against each other and yield the matches for both."""

    def get_nonempty_matches(acc: TopKAccumulator) -> pa.Table:
        result = acc.rows.select(["id", "piece"]).append_column("matches", acc.lists())
        return result.filter(pc.greater(pc.list_value_length(result["matches"]), 0))

    is_lower = pc.field("block") < pc.field("piece")
    upper_accs = [
        TopKAccumulator(chunk, k) for chunk in iter_row_chunks(rows.filter(~is_lower))
    ]
    for lower_acc in (
        TopKAccumulator(chunk, k) for chunk in iter_row_chunks(rows.filter(is_lower))
    ):
        for upper_acc in upper_accs:
            _update_mutual_matches(lower_acc, upper_acc, k)
        yield get_nonempty_matches(lower_acc)
    yield from map(get_nonempty_matches, upper_accs)


def _update_mutual_matches(
    left: TopKAccumulator, right: TopKAccumulator, k: int
) -> None:
    """Update both accumulators with their matches in each other, computing dot products one row stripe at a time."""
    forward = Tile(left.visits(), right.rows, k, cosine=True)
    backward = Tile(right.visits(), left.rows, k, cosine=True)
    for start in range(0, len(left.rows), _ROWS_PER_STRIPE):
        products = forward.products(start, start + _ROWS_PER_STRIPE)
        left.add(forward.best(products, start, 0))
        right.add(backward.best(products.T, 0, start))
