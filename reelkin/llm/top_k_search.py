"""Exact top-k search by integer inner product, using a distributed M-tree.

The root page routes every vector to a region. Each region is stored as one or more subtrees of bounded size, so many
identical vectors do not create a hot key. A query first searches one subtree of its nearest region. The k-th score
found there becomes its pruning threshold (`floor`), and it then visits only the regions whose covering radius still
allows that score. Queries are cogrouped with subtrees in blocks of bounded size. When vectors are uniformly distributed
in many dimensions, no metric index can prune much, and the cost approaches O(queries * vectors).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit, xxhash64

from reelkin.functions.matrices import flatten_lists, from_matrix, list_sizes
from reelkin.llm.arrays import expand_group_indices
from reelkin.llm.batches import Columns, map_batches, map_groups
from reelkin.llm.mtree import (
    NO_SCORE,
    OVERFLOW,
    MTree,
    best_first_search,
    bulk_load,
    pairwise_distances,
    difference_lower_bound,
    score_upper_bounds,
    squared_norms,
)
from reelkin.operators.ranking import top_k
from reelkin.sources.scratch import materialize

SCALE = 1024
TOP_K = 10
# Maximum number of entries in the root page, which is sent to every task. Larger regions just have more subtrees.
MAX_REGIONS = 4096
MAX_TREE_SIZE = 16_384
QUERIES_PER_BLOCK = 2048

_ROWS_PER_CHUNK = 256
_TREES_PER_REGION = 2**32
# Far above the single-precision range; larger components would overflow squared distances.
_MAX_COMPONENT = 1e140
_ENTRY_SCHEMA = """page long, child long, vec_id long, vector array<double>,
    parent_distance double, radius double, longest double"""


class RootPage(NamedTuple):
    """The routing vector, covering radius, maximum squared norm and subtree count of each region."""

    vector: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    n_trees: np.ndarray


class VectorIndex(NamedTuple):
    """The root page and a materialized table of all subtree entries."""

    root: RootPage
    entries: DataFrame


def quantize_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return only `vec_id` and `vector`, which holds floor(scale * x) for each component x of `embedding`.

    Rows with a null ID, a null embedding, or a null or non-finite component are dropped. All others are kept regardless
    of length, but a scaled component above 1e140 in magnitude raises an error. Duplicate IDs are resolved by keeping
    the lexicographically greatest vector.
    """
    valid = embeddings.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    floor_expr = f"""CASE WHEN abs(x) < {2**52} THEN double(floor(x)) WHEN abs(x) <= {_MAX_COMPONENT} THEN x
                     ELSE raise_error('an embedding is too long to be measured') END"""
    vector_expr = (
        f"transform(transform(embedding, x -> {scale} * double(x)), x -> {floor_expr})"
    )
    return valid.groupBy(expr("bigint(vec_id) AS vec_id")).agg(
        expr(f"max({vector_expr}) AS vector")
    )


def build_index(
    vectors: DataFrame, n_regions: int | None = None, max_tree_size: int = MAX_TREE_SIZE
) -> VectorIndex:
    """Build an index over the output of `quantize_embeddings`, zero-padding shorter vectors.

    The input is scanned several times. The root page's routing vectors are a sample of `n_regions` rows, which defaults
    to half the square root of the row count.
    """
    n_vectors, n_dims = vectors.agg(
        count("*"), expr("greatest(1, max(size(vector)))")
    ).first()
    n_regions = min(n_regions or math.isqrt(n_vectors) // 2 + 1, MAX_REGIONS)
    sample = vectors.orderBy(xxhash64("vec_id")).limit(n_regions).toArrow()["vector"]
    routing_vectors = (
        np.unique(_to_matrix(sample, n_dims), axis=0)
        if n_vectors
        else np.zeros((1, n_dims))
    )

    def assign_regions(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, matrix in _iter_chunks(batch, n_dims):
            distances = pairwise_distances(matrix, routing_vectors)
            yield [
                *rows.columns,
                distances.argmin(axis=1),
                distances.min(axis=1),
                squared_norms(matrix),
            ]

    schema = (
        "vec_id long, vector array<double>, region long, distance double, square double"
    )
    routed = materialize(
        map_batches(vectors.select("vec_id", "vector"), assign_regions, schema)
    )
    sizes, radii, max_squared_norms = region_stats = np.zeros((3, len(routing_vectors)))
    for region, *stats in (
        routed.groupBy("region")
        .agg(count("*"), F.max("distance"), F.max("square"))
        .collect()
    ):
        region_stats[:, region] = stats
    tree_size = min(max_tree_size, 2 * n_vectors // n_regions + 1)
    root = RootPage(
        routing_vectors,
        radii,
        max_squared_norms,
        np.ceil(sizes / tree_size).astype(np.int64),
    )

    def build_subtree(group: pa.RecordBatch) -> Columns:
        group = group.sort_by("vec_id")
        tree = bulk_load(
            group["vec_id"].to_numpy(), _to_matrix(group["vector"], n_dims)
        )
        return [
            pa.repeat(group["tree"][0], len(tree.page)),
            *tree._replace(vector=from_matrix(tree.vector)),
        ]

    salted = _with_region_count(routed, "n_trees", root.n_trees).selectExpr(
        f"region * {_TREES_PER_REGION} + pmod(xxhash64(vec_id, region), n_trees) AS tree",
        "vec_id",
        "vector",
    )
    return VectorIndex(
        root,
        materialize(
            map_groups(salted, "tree", build_subtree, f"tree long, {_ENTRY_SCHEMA}")
        ),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = TOP_K,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return `query_id`, one-based `rank`, `vec_id` and `score` for the top `k` matches of each query.

    `queries` must come from `quantize_embeddings`. A query never matches its own ID, and ties are broken by the smaller
    ID. A query returns fewer than `k` rows only if there are too few candidates, so an empty index returns none. The
    search fails if any returned score would overflow 64 bits.
    """
    queries = queries.selectExpr("vec_id AS query_id", "vector")
    first_visits = _visits(
        index.root, queries.withColumn("floor", lit(NO_SCORE)), first=True
    )
    initial_matches = materialize(_search_subtrees(index, first_visits, k, block_size))
    thresholds = initial_matches.groupBy("query_id").agg(
        expr(f"IF(count(*) = {k}, min(score), NULL) AS floor")
    )
    bounded_queries = queries.join(thresholds, "query_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )
    candidates = initial_matches.union(
        _search_subtrees(
            index, _visits(index.root, bounded_queries, first=False), k, block_size
        )
    )
    score_expr = f"IF(abs(score) < {OVERFLOW}, score, raise_error(concat('a score overflows for id ', query_id))) score"
    return top_k(candidates, ["query_id"], "score DESC, vec_id", k).selectExpr(
        "query_id", "rank", "vec_id", score_expr
    )


def _visits(root: RootPage, queries: DataFrame, first: bool) -> DataFrame:
    """Add the `trees` to search per query: the initial subtree if `first`, else all others the root cannot prune."""

    def select_subtrees(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, matrix in _iter_chunks(batch, root.vector.shape[1]):
            distances = np.where(
                root.n_trees > 0, pairwise_distances(matrix, root.vector), np.inf
            )
            bounds = score_upper_bounds(
                squared_norms(matrix),
                difference_lower_bound(distances, root.radius),
                root.longest,
            )
            is_nearest = distances.argmin(axis=1)[:, None] == np.arange(
                len(root.vector)
            )
            query_idx, region = np.nonzero(
                is_nearest if first else bounds >= rows["floor"].to_numpy()[:, None]
            )
            visit_idx, subtree_idx = expand_group_indices(root.n_trees[region])
            query_idx = query_idx[visit_idx]
            region = region[visit_idx]
            is_first = is_nearest[query_idx, region] & (
                subtree_idx == rows["draw"].to_numpy()[query_idx] % root.n_trees[region]
            )
            query_idx = query_idx[is_first == first]
            tree_ids = (region * _TREES_PER_REGION + subtree_idx)[is_first == first]
            trees = pa.ListArray.from_arrays(
                np.searchsorted(query_idx, np.arange(len(rows) + 1)), tree_ids
            )
            yield [rows["query_id"], rows["vector"], rows["floor"], trees]

    hashed = queries.withColumn("draw", xxhash64("query_id"))
    return materialize(
        map_batches(
            hashed,
            select_subtrees,
            "query_id long, vector array<double>, floor long, trees array<long>",
        )
    )


def _search_subtrees(
    index: VectorIndex, visits: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return the matches for each query and subtree in `visits`. A subtree is replicated once per block of queries."""
    root = index.root
    region_col = expr(f"tree DIV {_TREES_PER_REGION}")
    visits = visits.selectExpr("* EXCEPT (trees)", "explode(trees) AS tree").withColumn(
        "region", region_col
    )
    n_blocks = np.zeros_like(root.n_trees)
    n_dims = root.vector.shape[1]
    for region, n_visits in visits.groupBy("region").count().collect():
        n_blocks[region] = math.ceil(n_visits / root.n_trees[region] / block_size)
    visits = _with_region_count(visits, "n_blocks", n_blocks).selectExpr(
        "tree",
        "pmod(xxhash64(query_id, tree), n_blocks) AS block",
        "query_id",
        "vector",
        "floor",
    )
    entries = _with_region_count(
        index.entries.withColumn("region", region_col), "n_blocks", n_blocks
    ).selectExpr(
        "* EXCEPT (region, n_blocks)", "explode(sequence(0L, n_blocks - 1)) AS block"
    )

    def search_block(query_block: pa.Table, tree_entries: pa.Table) -> pa.Table:
        query_ids = query_block["query_id"].to_numpy()
        if not (len(query_block) and len(tree_entries)):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), query_ids[:0])
            )
        tree_entries = tree_entries.sort_by("page")
        tree = MTree(
            *(
                (
                    _to_matrix(tree_entries[f], n_dims)
                    if f == "vector"
                    else tree_entries[f].to_numpy()
                )
                for f in MTree._fields
            )
        )
        queries = _to_matrix(query_block["vector"], n_dims)
        thresholds = query_block["floor"].to_numpy()
        vec_ids, scores, _ = best_first_search(tree, query_ids, queries, thresholds, k)
        match_idx = np.nonzero(scores != NO_SCORE)
        return pa.table(
            {
                "query_id": query_ids[match_idx[0]],
                "vec_id": vec_ids[match_idx],
                "score": scores[match_idx],
            }
        )

    blocks = visits.groupBy("tree", "block").cogroup(entries.groupBy("tree", "block"))
    return blocks.applyInArrow(search_block, "query_id long, vec_id long, score long")


def _with_region_count(
    rows: DataFrame, column_name: str, counts: np.ndarray
) -> DataFrame:
    """Add the count for each row's `region` as `column_name`, dropping rows whose count is zero."""
    regions = np.flatnonzero(counts)
    region_counts = rows.sparkSession.createDataFrame(
        pa.table({"region": regions, column_name: counts[regions]})
    )
    return rows.join(broadcast(region_counts), "region")


def _iter_chunks(
    batch: pa.RecordBatch, n_dims: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, len(batch), _ROWS_PER_CHUNK):
        rows = batch.slice(start, _ROWS_PER_CHUNK)
        yield rows, _to_matrix(rows["vector"], n_dims)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors into `n_dims` columns. Extra query components are dropped, as they would only multiply zeros."""
    row_idx, col_idx = expand_group_indices(list_sizes(vectors))
    matrix = np.zeros((len(vectors), n_dims))
    matrix[row_idx[col_idx < n_dims], col_idx[col_idx < n_dims]] = flatten_lists(
        vectors
    )[col_idx < n_dims]
    return matrix
