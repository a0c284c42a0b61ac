import numpy as np
import pytest

from reelkin.operators import centers, exact_search, tiles
from reelkin.operators.exact_search import ExactSearch
from reelkin.operators.search import cap_duplicate_vectors, find_nearest_neighbors
from reelkin.settings import SearchSettings
from reelkin.sources import schemas
from tests import brute_force
from tests.support import assert_same_rows, collect_vectors, write_rows

K = 10


def create_vectors_df(spark, output_dir, matrix):
    ids = np.random.default_rng(0).permutation(len(matrix)) * 5_000_000_007 - 10**10
    return spark.read.parquet(
        write_rows(
            output_dir / "vectors.parquet", schemas.VECTORS, zip(ids, matrix.tolist())
        )
    )


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 8))[rng.integers(30, size=2000)] + rng.normal(
        scale=0.5, size=(2000, 8)
    )
    return create_vectors_df(spark, tmp_path_factory.mktemp("clustered"), matrix)


@pytest.fixture(scope="module")
def peculiar(spark, tmp_path_factory):
    """Return edge-case vectors: a third are identical, and some others are scaled duplicates, zero, tiny or huge."""
    matrix = np.random.default_rng(2).normal(size=(900, 4))
    matrix[:300] = matrix[0]
    matrix[300:340] = matrix[300] * np.arange(1, 41)[:, None]
    matrix[340:380] = 0
    matrix[380:390] *= 1e-12
    matrix[390:395] *= 1e30
    return create_vectors_df(spark, tmp_path_factory.mktemp("peculiar"), matrix)


@pytest.mark.parametrize("cell_size", [None, 60, 12])
def test_exact_search_matches_brute_force(peculiar, cell_size):
    result_df = find_nearest_neighbors(peculiar, SearchSettings(K, 1.0, cell_size))
    assert_same_rows(result_df, brute_force.neighbors(collect_vectors(peculiar), K))


def test_exact_search_with_oversized_cells_split_into_many_tiles(
    peculiar, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(exact_search, "BLOCK_SIZE", 60)
    monkeypatch.setattr(exact_search, "_ROWS_PER_STRIPE", 11)
    monkeypatch.setattr(tiles, "TILE_MEMBERS", 25)
    monkeypatch.setattr(tiles, "TILE_VISITS", 100)
    monkeypatch.setattr(tiles, "MERGE_FAN_IN", 4)
    result_df = find_nearest_neighbors(peculiar, SearchSettings(K, 1.0, cell_size=200))
    expected = brute_force.neighbors(collect_vectors(peculiar), K)
    assert_same_rows(result_df, expected)
    subset_result_df = find_nearest_neighbors(
        peculiar, SearchSettings(K, 1.0), owners=peculiar.filter("id % 3 = 0")
    )
    assert_same_rows(subset_result_df, [row for row in expected if row[0] % 3 == 0])


def test_block_pairs_are_compared_at_most_once_and_distant_pairs_are_pruned(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.normal(size=(30, 8)), 50, axis=0) + rng.normal(
        scale=0.05, size=(1500, 8)
    )
    vectors_df = create_vectors_df(spark, tmp_path, matrix)
    settings = SearchSettings(K, 1.0, cell_size=30)
    search = ExactSearch(vectors_df, settings)
    comparisons = {
        tuple(row)
        for row in search.meetings()
        .select("block", "piece", "tile")
        .distinct()
        .collect()
    }
    block_pairs = {frozenset(comparison[:2]) for comparison in comparisons}
    assert (
        len({tile for *_, tile in comparisons})
        == len(block_pairs)
        < search.n_blocks * (search.n_blocks - 1) / 2 / 5
    )
    assert_same_rows(
        find_nearest_neighbors(vectors_df, settings),
        brute_force.neighbors(collect_vectors(vectors_df), K),
    )


def test_large_duplicate_groups_are_capped_at_k_plus_one(peculiar):
    assert cap_duplicate_vectors(peculiar, SearchSettings(K, 1.0)).count() == 900 - (
        300 - K - 1
    ) - (40 - K - 1)


@pytest.mark.parametrize(
    "matrix",
    [np.ones((1, 3)), np.zeros((70, 3)), np.array([[1.0, 0], [-1, 0], [0, 0]])],
)
@pytest.mark.parametrize("recall", [0.98, 1.0])
def test_degenerate_inputs(spark, tmp_path, matrix, recall):
    vectors_df = create_vectors_df(spark, tmp_path, matrix)
    result_df = find_nearest_neighbors(
        vectors_df, SearchSettings(K, recall, cell_size=1)
    )
    assert_same_rows(result_df, brute_force.neighbors(collect_vectors(vectors_df), K))


@pytest.mark.parametrize("table", ["clustered", "peculiar"])
def test_approximate_search_meets_recall_target(request, table):
    vectors_df = request.getfixturevalue(table)
    result_rows = find_nearest_neighbors(
        vectors_df, SearchSettings(K, cell_size=50)
    ).collect()
    assert (
        brute_force.validate_and_compute_recall(
            result_rows, collect_vectors(vectors_df), K
        )
        >= 0.96
    )


def test_packing_cells_into_regions_does_not_change_neighbors(
    clustered, monkeypatch, as_on_a_cluster
):
    settings = SearchSettings(K, n_probes=4)
    single_region_rows = find_nearest_neighbors(clustered, settings).collect()
    monkeypatch.setattr(tiles, "TILE_MEMBERS", 40)
    assert_same_rows(find_nearest_neighbors(clustered, settings), single_region_rows)


def test_fit_cells_assigns_every_vector_exactly_once(clustered, monkeypatch):
    assigned_ids = []
    original_mean_directions = centers._mean_directions

    def spy_mean_directions(batch_df, *args):
        assigned_ids.extend(row.id for row in batch_df.collect())
        return original_mean_directions(batch_df, *args)

    monkeypatch.setattr(centers, "_mean_directions", spy_mean_directions)
    assert centers.fit_cells(clustered, 2000, 80).sizes.sum() == 2000
    assert sorted(assigned_ids) == sorted(collect_vectors(clustered))


def test_too_many_centroids_are_rejected_before_collecting_to_driver(
    clustered, monkeypatch
):
    monkeypatch.setattr(centers, "MAX_CENTER_BYTES", 1000)
    monkeypatch.setattr(centers, "sample_directions", None)
    with pytest.raises(ValueError, match="too large"):
        find_nearest_neighbors(clustered, SearchSettings(K, cell_size=1))
