"""Compute cosine similarities for given pairs of vectors without shuffling a vector for every pair.

The vectors are hash-partitioned into a few regions. Each query vector is sent once per region, along with the ids of
its neighbours in that region, so a list of fifty neighbours needs a few copies of the vector instead of fifty.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.functions.matrices import flatten_lists, list_sizes, to_list_array
from reelkin.functions.stars import DECIMALS
from reelkin.functions.vectors import COSINE_EPSILON
from reelkin.operators.joins import lookup
from reelkin.session import run_concurrently, get_core_count, choose_task_count

VECTORS_PER_REGION = 2**19
PAIRS_PER_LANE = 2**22

_PAIRS_PER_CHUNK = 2**14
_SCHEMA = "id bigint, neighbor_ids array<bigint>, cosines array<double>"


def compute_pair_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the rounded cosine `similarity` of each (`id`, `neighbor_id`) pair with both ids in valid `vectors`."""
    spark = pairs.sparkSession
    pairs = pairs.select("id", "neighbor_id").dropna()
    n_pairs, n_vectors = run_concurrently(spark, pairs.count, vectors.count)
    n_regions = max(1, math.ceil(n_vectors / VECTORS_PER_REGION))
    n_tiles = max(
        min(get_core_count(spark), n_pairs // _PAIRS_PER_CHUNK),
        n_pairs / PAIRS_PER_LANE,
        2,
    )
    n_lanes = math.ceil(n_tiles / n_regions)
    n_tasks = min(n_regions * n_lanes, choose_task_count(spark, n_regions * n_lanes))

    def region_expr(key: str) -> str:
        return f"pmod(xxhash64('region', bigint({key})), {n_regions})"

    grouped = pairs.repartition("id").groupBy(
        "id", expr(f"{region_expr('neighbor_id')} AS region")
    )
    visits = lookup(
        grouped.agg(expr("collect_list(bigint(neighbor_id)) AS neighbor_ids")),
        vectors,
        "id",
        like=pairs,
    )
    tile_expr = f"int(region * {n_lanes} + pmod(xxhash64(id), {n_lanes})) AS tile"
    visits = visits.selectExpr(
        tile_expr, "bigint(id) AS id", "features", "neighbor_ids"
    )
    members = vectors.selectExpr(
        "*", f"explode(sequence(0, {n_lanes - 1})) AS lane"
    ).selectExpr(
        f"int({region_expr('id')} * {n_lanes} + lane) AS tile",
        "bigint(id) AS id",
        "features AS features",
    )
    visits, members = (
        df.repartitionById(n_tasks, "tile").groupBy("tile") for df in (visits, members)
    )
    scored = visits.cogroup(members).applyInArrow(_cosines_in_tile, _SCHEMA)
    return scored.selectExpr(
        "id", "inline(arrays_zip(neighbor_ids, cosines)) AS (neighbor_id, cosine)"
    ).selectExpr("id", "neighbor_id", f"round(cosine, {DECIMALS}) AS similarity")


def _cosines_in_tile(visits: pa.Table, members: pa.Table) -> pa.Table:
    """For each query vector in `visits`, return its neighbours found in `members` and their cosine similarities."""
    member_idx = pc.index_in(
        pc.list_flatten(visits["neighbor_ids"]), members["id"].combine_chunks()
    )
    query_idx = np.repeat(np.arange(len(visits)), list_sizes(visits["neighbor_ids"]))[
        np.asarray(member_idx.is_valid())
    ]
    member_idx = np.asarray(member_idx.drop_null())
    cosines = np.empty(len(query_idx))
    if len(query_idx):
        query_vecs, member_vecs = (
            flatten_lists(table["features"]).reshape(len(table), -1)
            for table in (visits, members)
        )
        query_norms = np.sqrt(_rowwise_dot(query_vecs, query_vecs))
        member_norms = np.sqrt(_rowwise_dot(member_vecs, member_vecs))
        for chunk in (
            slice(start, start + _PAIRS_PER_CHUNK)
            for start in range(0, len(query_idx), _PAIRS_PER_CHUNK)
        ):
            norm_products = (
                query_norms[query_idx[chunk]] * member_norms[member_idx[chunk]]
            )
            cosines[chunk] = _rowwise_dot(
                query_vecs[query_idx[chunk]], member_vecs[member_idx[chunk]]
            ) / (norm_products + COSINE_EPSILON)
    sizes = np.bincount(query_idx, minlength=len(visits))
    ids = members["id"].to_numpy()[member_idx]
    return pa.table(
        {
            "id": visits["id"],
            "neighbor_ids": to_list_array(ids, sizes),
            "cosines": to_list_array(cosines, sizes),
        }
    )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise dot products in double precision, summed in the order of `vectors.dot` so rounding matches."""
    sums = np.zeros(len(left))
    for a, b in zip(left.T, right.T, strict=True):
        sums += a.astype(np.float64) * b
    return sums
