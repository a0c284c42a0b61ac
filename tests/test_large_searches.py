"""Test large vector searches: vector replication is bounded, tasks work in chunks, and results are unchanged."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from reelkin.functions.vectors import cosine, norm
from reelkin.operators import exact_search, pair_cosines, search, tiles
from reelkin.operators.exact_search import ExactSearch
from reelkin.operators.neighbors import compute_neighbor_changes
from reelkin.operators.search import find_additional_neighbors, find_nearest_neighbors
from reelkin.settings import SearchSettings
from reelkin.sources import schemas
from tests import brute_force
from tests.support import (
    assert_same_rows,
    inspecting_writes,
    collect_vectors,
    write_rows,
)

K = 5
EXACT = SearchSettings(K, recall=1.0)


def create_random_vectors_df(spark, output_dir, n_vectors):
    """Create a DataFrame of random vectors, including some zero vectors and scaled duplicates."""
    matrix = np.random.default_rng(5).normal(size=(n_vectors, 12))
    matrix[:4], matrix[4:20] = 0, matrix[4] * 2.0 ** np.arange(16)[:, None]
    rows = enumerate(matrix.tolist())
    return spark.read.parquet(
        write_rows(output_dir / f"{n_vectors}.parquet", schemas.VECTORS, rows)
    )


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    return create_random_vectors_df(spark, tmp_path_factory.mktemp("even"), 600)


def test_replication_factor_stays_bounded_as_vector_count_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_search, "MIN_CELL_SIZE", 50)
    replication_factors = [
        ExactSearch(create_random_vectors_df(spark, tmp_path, n), EXACT)
        .meetings()
        .count()
        / n
        for n in (1000, 20_000)
    ]
    assert replication_factors[1] < 1.2 * replication_factors[0]


def test_chunked_block_search_returns_exact_neighbors(vectors, monkeypatch):
    monkeypatch.setattr(tiles, "_ROWS_PER_PART", 23)
    vectors_table = vectors.selectExpr(
        "int(id % 2) AS block", "int(1 - id % 2) AS piece", "0 AS cell", "*"
    ).toArrow()
    expected = brute_force.neighbors(collect_vectors(vectors), K)

    def extract_pairs(tables):
        rows = (row for table in tables for row in table.to_pylist())
        return [
            (row["id"], entry["match_id"]) for row in rows for entry in row["matches"]
        ]

    assert sorted(
        extract_pairs(
            exact_search._search_block(vectors_table, k=K, centers=np.eye(12))
        )
    ) == sorted((query_id, neighbor_id) for query_id, _, neighbor_id, _ in expected)
    cross_block_pairs = extract_pairs(
        exact_search._search_block_pair(vectors_table, k=K)
    )
    assert len(cross_block_pairs) == len(set(cross_block_pairs)) == 600 * K
    assert {
        (query_id, neighbor_id)
        for query_id, _, neighbor_id, _ in expected
        if (query_id - neighbor_id) % 2
    } <= set(cross_block_pairs)


def test_search_with_few_large_cells_returns_exact_neighbors(vectors, monkeypatch):
    monkeypatch.setattr(exact_search, "MIN_CELL_SIZE", 50)
    assert_same_rows(
        find_nearest_neighbors(vectors, EXACT),
        brute_force.neighbors(collect_vectors(vectors), K),
    )


def test_tile_search_processes_queries_in_bounded_batches():
    ids = np.arange(tiles.TILE_VISITS)
    batch_sizes = []

    def fake_search(queries, candidates):
        batch_sizes.append(len(queries))
        row_indices = np.flatnonzero(queries["id"].to_numpy() % 3)
        return tiles.ScoredPairs(
            row_indices,
            -queries["id"].to_numpy()[row_indices],
            np.ones(len(row_indices)),
        )

    result = tiles._matches_in_tile(
        pa.table({"id": ids, "piece": ids * 0}),
        pa.table({"id": [1]}),
        search=fake_search,
    )
    assert [
        (row["id"], row["matches"][0]["match_id"]) for row in result.to_pylist()
    ] == [(n, -n) for n in ids if n % 3]
    assert max(batch_sizes) <= len(ids) / 8


def test_find_additional_neighbors_searches_few_large_regions(vectors, monkeypatch):
    for module in (search, tiles):
        monkeypatch.setattr(module, "TILE_MEMBERS", 25)
    grids = []
    original_lay_out_tiles = tiles._lay_out_tiles
    monkeypatch.setattr(
        tiles,
        "_lay_out_tiles",
        lambda *args: grids.append(original_lay_out_tiles(*args)) or grids[-1],
    )
    expected = brute_force.neighbors(collect_vectors(vectors), K)
    existing_pairs = [
        (query_id, neighbor_id)
        for query_id, rank, neighbor_id, _ in expected
        if rank <= 2
    ]
    existing_df = vectors.sparkSession.createDataFrame(
        existing_pairs, "id bigint, neighbor_id bigint"
    )
    result_df = find_additional_neighbors(
        vectors, existing_df, vectors.selectExpr("id", f"{K - 2} AS n_wanted")
    )
    assert_same_rows(
        result_df,
        [(query_id, *entry) for query_id, rank, *entry in expected if rank > 2],
    )
    assert [sum(layout.n_pieces for layout in grid.values()) for grid, _ in grids] == [
        4
    ]


def test_chunked_candidate_search_returns_exact_neighbors(vectors, monkeypatch):
    monkeypatch.setattr(tiles, "_ROWS_PER_PART", 23)
    vectors_table = (
        vectors.selectExpr("*", "double('-inf') AS floor", "array(id) AS banned")
        .orderBy("id")
        .toArrow()
    )
    result = tiles._brute_force_search(
        vectors_table, vectors_table[::-1], k=K, cosine=True
    )
    expected = sorted(brute_force.neighbors(collect_vectors(vectors), K))
    assert list(zip(result.rows, result.match_ids)) == [
        (query_id, neighbor_id) for query_id, _, neighbor_id, _ in expected
    ]


def test_rescoring_stored_pairs_replicates_each_vector_once_per_region(
    spark, vectors, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(pair_cosines, "VECTORS_PER_REGION", 200)
    monkeypatch.setattr(pair_cosines, "PAIRS_PER_LANE", 3000)
    stored_df = spark.range(620 * 30).selectExpr(
        "id % 620 AS id", "(id * 7 + id div 620) % 640 AS neighbor_id"
    )
    stored_df = stored_df.union(stored_df.filter("id = 30")).selectExpr(
        "*", "0D AS similarity"
    )
    with_norm_df = vectors.withColumn("length", norm("features"))
    joined_df = stored_df.join(with_norm_df, "id").join(
        with_norm_df.toDF("neighbor_id", "other", "other_length"), "neighbor_id"
    )
    expected = joined_df.select(
        "id", "neighbor_id", cosine("features", "other", "length", "other_length")
    ).collect()
    left_row_counts = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda *args: left_row_counts.append(args[0]._df.count())
        or original_cogroup(*args),
    )
    assert sorted(
        compute_neighbor_changes(stored_df, vectors, EXACT).drop("action").collect()
    ) == sorted(expected)
    assert len(left_row_counts) == 1 and left_row_counts[0] <= 3 * 600


def test_excess_duplicates_get_neighbors_without_full_shuffle(
    spark, tmp_path, configure
):
    matrix = np.random.default_rng(6).normal(size=(2000, 12))
    matrix[: 2 * K] = matrix[0]
    vectors_df = spark.read.parquet(
        write_rows(
            tmp_path / "copies.parquet", schemas.VECTORS, enumerate(matrix.tolist())
        )
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    plans = []
    with inspecting_writes(plans.append):
        result_df = find_nearest_neighbors(vectors_df, EXACT)
    assert "last_id" in plans[-1] and "Exchange hashpartitioning" not in plans[-1]
    assert_same_rows(result_df, brute_force.neighbors(collect_vectors(vectors_df), K))
