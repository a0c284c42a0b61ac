"""Test large-model training: only one pass and the latest vectors are kept on disk, and results are unchanged."""

import numpy as np
import pyarrow as pa
import pytest

from reelkin.functions.matrices import normalize_rows
from reelkin.operators import passes, tiles
from reelkin.operators.center_index import CenterIndex, is_probed
from reelkin.operators.probing_search import ProbingSearch
from reelkin.settings import SearchSettings
from reelkin.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import assert_same_rows, read_rows, write_rows


@pytest.fixture
def refit(spark, odd_dir):
    """Return the ratings and stored movie vectors, the training row count, and three NumPy ALS refit iterations."""
    warehouse = Warehouse(spark, odd_dir)
    training_rows = brute_force.get_training_rows(read_rows(odd_dir, "ratings"))
    iterations = brute_force.refit_als(
        training_rows,
        brute_force.filter_valid_vectors(read_rows(odd_dir, "movie_vectors")),
        3,
    )
    return (
        (warehouse.read("ratings"), warehouse.read("movie_vectors")),
        len(training_rows),
        list(iterations),
    )


def test_multi_pass_approximate_search_matches_single_pass(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_MEMBERS", 100)
    monkeypatch.setattr(passes, "MAX_PASSES", 2)
    rows = enumerate(np.random.default_rng(2).normal(size=(300, 4)).tolist())
    vectors_df = spark.read.parquet(
        write_rows(
            tmp_path / "vectors.parquet", "id bigint, features array<float>", rows
        )
    )
    search = ProbingSearch(vectors_df, SearchSettings(5, n_probes=4))
    queries_per_pass = []
    original_routed = ProbingSearch._routed

    def spy_routed(search, queries_df, n_probes):
        queries_per_pass.append(queries_df.count())
        return original_routed(search, queries_df, n_probes)

    single_pass_rows = search.matches(vectors_df).collect()
    monkeypatch.setattr(passes, "BYTES_PER_PASS", 1)
    monkeypatch.setattr(ProbingSearch, "_routed", spy_routed)
    assert_same_rows(search.matches(vectors_df), single_pass_rows)
    assert (
        sum(queries_per_pass) == len(single_pass_rows) == 300
        and max(queries_per_pass) < 200
    )


@pytest.mark.parametrize("k", [5, 200, 10_000])
def test_trace_computes_totals_for_all_probe_counts_with_one_routing_call(
    monkeypatch, k
):
    rng = np.random.default_rng(3)
    probe_counts = [1, 2, 3, 8, 26, 130, 400]
    index = CenterIndex(normalize_rows(rng.normal(size=(400, 30))))
    cell_sizes = rng.integers(0, 9, 400)
    points = normalize_rows(np.vstack([np.zeros(30), rng.normal(size=(99, 30))]))
    point_cell_pairs = (rng.integers(0, 100, 5000), rng.integers(0, 400, 5000))
    expected = []
    for n_probes in probe_counts:
        routes = index.routes(points, n_probes, cell_sizes, k)
        expected.append(
            (
                is_probed(routes, *point_cell_pairs).sum(),
                cell_sizes[routes.cell].sum(),
                routes.n_products.sum(),
            )
        )
    routing_calls, original_routes = [], index.routes
    monkeypatch.setattr(
        index, "routes", lambda *args: routing_calls.append(1) or original_routes(*args)
    )
    assert (
        list(index.trace(points, probe_counts, cell_sizes, k, *point_cell_pairs))
        == expected
    )
    assert len(routing_calls) == 1
