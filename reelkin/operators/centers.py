"""Partition vectors by direction into cells, each holding the points near one centre.

The choice of centres affects only the cost of an exact search, not its results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from reelkin.functions.matrices import from_matrix, to_matrix, normalize_rows
from reelkin.operators.center_index import CenterIndex
from reelkin.operators.frames import join_literal_lookup
from reelkin.sources.scratch import materialize

# Size limit for the centres, which are sent to every task. Their count grows with the square root of the input size.
MAX_CENTER_BYTES = 2**29

_KMEANS_ITERATIONS = 3
_SCORES_PER_CHUNK = 2**21


class Cells(NamedTuple):
    """Unit-length `centers`, the materialized `members` with their `cell`, and the member count of each cell."""

    centers: np.ndarray
    members: DataFrame
    sizes: np.ndarray


def sample_vectors(
    vectors: DataFrame, n_vectors: int, size: int, seed: int
) -> DataFrame:
    """Deterministically sample at most `size` of about `n_vectors` rows by hashing the id."""
    bucket_expr = f"pmod(xxhash64(id, {seed}), {max(1, n_vectors)})"
    # Without the filter, every partition would send `size` rows to the single task that applies the global limit.
    return (
        vectors.filter(f"{bucket_expr} < {2 * size + 32}")
        .orderBy(expr(bucket_expr), "id")
        .limit(size)
    )


def sample_directions(
    vectors: DataFrame, n_vectors: int, size: int, seed: int
) -> np.ndarray:
    """Sample at most `size` non-zero vectors and return them as a matrix of unit-length rows."""
    nonzero = vectors.filter("exists(features, x -> x != 0)")
    sample = sample_vectors(nonzero, n_vectors, size, seed).select("features").toArrow()
    return (
        normalize_rows(to_matrix(sample["features"]))
        if sample.num_rows
        else np.empty((0, 0))
    )


def fit_cells(
    vectors: DataFrame,
    n_vectors: int,
    n_cells: int,
    least_size: int = 1,
    exact: bool = False,
) -> Cells:
    """Fit up to `n_cells` cells with spherical k-means over all vectors, collecting only per-cell sums to the driver.

    A centre is dropped if it is assigned fewer than `least_size` vectors in any iteration. Vectors are assigned through
    a `CenterIndex`, except that with `exact` the final assignment always uses the true nearest centre. Exact mode has
    few cells, and every iteration uses all vectors. Otherwise the vectors are split into one mini-batch per iteration
    (Sculley, 2010), so that each is routed only once during fitting.
    """
    if (
        n_cells > 1
        and 8 * n_cells * vectors.selectExpr("size(features)").first()[0]
        > MAX_CENTER_BYTES
    ):
        raise ValueError(
            f"the centres of {n_cells} cells are too large to broadcast; choose larger cells"
        )
    centers = (
        sample_directions(vectors, n_vectors, n_cells, seed=0)
        if n_cells > 1
        else np.empty((0, 0))
    )
    for iteration in range(_KMEANS_ITERATIONS):
        batch = (
            vectors
            if exact
            else vectors.filter(f"pmod(hash(id), {_KMEANS_ITERATIONS}) = {iteration}")
        )
        centers = (
            _mean_directions(batch, centers, least_size)
            if len(centers) > 1
            else centers
        )
    if len(centers) < 2:
        return Cells(
            np.zeros((1, 0)),
            vectors.selectExpr("*", "0 AS cell"),
            np.array([n_vectors]),
        )
    index = CenterIndex(centers)

    @arrow_udf("int")
    def assign_cell(features: pa.Array) -> pa.Array:
        if exact:
            cells = [
                similarity.argmax(axis=1)
                for _, _, similarity in iter_center_similarities(features, centers)
            ]
        else:
            cells = [
                index.homes(points).cell for _, points in index.in_chunks(features)
            ]
        return pa.array(np.concatenate(cells), pa.int32())

    members = materialize(vectors.withColumn("cell", assign_cell("features")))
    counts = members.groupBy("cell").count().toArrow()
    return Cells(
        centers,
        members,
        np.bincount(counts["cell"], counts["count"], len(centers)).astype(np.int64),
    )


def iter_center_similarities(
    features: pa.Array, centers: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's row slice, normalized vectors and cosine similarities to all centres."""
    chunk_size = max(16, _SCORES_PER_CHUNK // len(centers))
    for start in range(0, len(features), chunk_size):
        rows = slice(start, start + chunk_size)
        points = normalize_rows(to_matrix(features[rows]))
        yield rows, points, points[:, : centers.shape[1]] @ centers.T


def with_cell_columns(df: DataFrame, **columns: np.ndarray) -> DataFrame:
    """Add one column per keyword argument, indexing its array by each row's `cell`."""
    n_cells = len(next(iter(columns.values())))
    return join_literal_lookup(
        df, "cell", pa.table({"cell": np.arange(n_cells, dtype=np.int32), **columns})
    )


def _mean_directions(
    vectors: DataFrame, centers: np.ndarray, least_size: int
) -> np.ndarray:
    """Return the normalized mean of each cell, skipping cells with no direction or fewer than `least_size` vectors."""
    index = CenterIndex(centers)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centers)
        sizes = np.zeros(len(centers), np.int64)
        for batch in batches:
            for _, points in index.in_chunks(batch["features"]):
                nearest = index.homes(points).cell
                sizes += np.bincount(nearest, minlength=len(centers))
                # Quantize to integers so that the sums are order-independent and the cells are deterministic.
                np.add.at(sums, nearest, np.rint(points * 2**20))
        cells = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"cell": cells, "size": sizes[cells], "sums": from_matrix(sums[cells])}
        )

    sum_exprs = ", ".join(f"sum(sums[{dim}])" for dim in range(centers.shape[1]))
    partial_sums = vectors.select("features").mapInArrow(
        sum_by_cell, "cell bigint, size bigint, sums array<double>"
    )
    totals = partial_sums.groupBy("cell").agg(
        expr(f"array({sum_exprs}) AS sums"), expr("sum(size) AS size")
    )
    sums = totals.filter(f"size >= {least_size}").toArrow().sort_by("cell")["sums"]
    return normalize_rows(to_matrix(sums)) if len(sums) else centers[:1]
