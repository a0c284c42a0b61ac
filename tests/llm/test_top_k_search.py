import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from reelkin.llm import queries
from reelkin.llm.mtree import NO_PAGE, NO_SCORE, best_first_search, bulk_load
from reelkin.llm.queries_sql import TOP_INNER_PRODUCTS_SQL
from reelkin.llm.tables import read_table
from reelkin.llm.top_k_search import build_index, quantize_embeddings, search
from reelkin.operators.frames import create_literal_df
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table


def create_quantized_vectors_df(spark, rows):
    return quantize_embeddings(
        with_conflicting_columns(
            create_literal_df(spark, rows, "vec_id long, embedding array<float>")
        )
    )


def brute_force_top_k(ids, matrix, query_indices, k):
    for i in query_indices:
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip((matrix @ matrix[i]).tolist(), ids)
            if vec_id != ids[i]
        )
        yield from (
            (ids[i], rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    return rng.normal(size=(20, 6))[rng.integers(20, size=n_rows)] + rng.normal(
        scale=0.1, size=(n_rows, 6)
    )


@pytest.mark.parametrize(
    "scale", [3, 1024, 2**27], ids=["many ties", "plain", "beyond doubles"]
)
def test_tree_search_matches_brute_force(scale):
    matrix = np.floor(scale * generate_clustered_vectors(3000)).astype(np.int64)
    ids = np.random.default_rng(1).permutation(3000)
    result = best_first_search(
        bulk_load(ids, matrix, page_size=8),
        ids[:60],
        matrix[:60],
        np.full(60, NO_SCORE),
        5,
    )
    expected = [row[2:] for row in brute_force_top_k(ids, matrix, range(60), 5)]
    assert list(zip(result.vec_ids.ravel(), result.scores.ravel())) == expected


def test_tree_satisfies_covering_radius_invariant_and_prunes_most_inner_products():
    matrix = np.floor(1024 * generate_clustered_vectors(5000)).astype(np.int64)
    ids = np.arange(5000)
    tree = bulk_load(ids, matrix, page_size=16)
    assert (
        sorted(tree.vec_id[tree.child == NO_PAGE]) == list(ids)
        and np.bincount(tree.page).max() <= 16
    )
    routing_entry_by_page = {
        child: entry for entry, child in enumerate(tree.child) if child != NO_PAGE
    }
    for entry in np.flatnonzero(tree.child == NO_PAGE):
        routing_entry = routing_entry_by_page[tree.page[entry]]
        assert math.dist(
            tree.vector[entry], tree.vector[routing_entry]
        ) == pytest.approx(tree.parent_distance[entry])
        while routing_entry is not None:
            assert (
                math.dist(tree.vector[entry], tree.vector[routing_entry])
                <= tree.radius[routing_entry] + 1e-6
            )
            routing_entry = routing_entry_by_page.get(tree.page[routing_entry])
    assert (
        best_first_search(
            tree, ids[:50], matrix[:50], np.full(50, NO_SCORE), 10
        ).n_products
        < 50 * 5000 / 3
    )


def test_partitioned_search_matches_brute_force_with_many_duplicate_vectors(
    spark, as_on_a_cluster
):
    embeddings = generate_clustered_vectors(900).astype(np.float32)
    embeddings[:300], embeddings[300:320] = embeddings[0], 0
    ids = (np.random.default_rng(2).permutation(900) * 5_000_000_011 - 10**12).tolist()
    vectors_df = create_quantized_vectors_df(spark, list(zip(ids, embeddings.tolist())))
    index = build_index(vectors_df, max_tree_size=40)
    assert index.entries.groupBy("tree").count().groupBy().max("count").first()[0] < 80
    query_indices = [i for i, vec_id in enumerate(ids) if vec_id % 7 == 0]
    expected = brute_force_top_k(
        ids,
        np.floor(1024 * embeddings.astype(float)).astype(np.int64),
        query_indices,
        10,
    )
    assert_same_rows(
        search(index, vectors_df.filter("vec_id % 7 = 0"), block_size=16), expected
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [math.inf, 0.0]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (6, []),
        (7, [1.0]),
        (7, [0.5]),
        (8, [1.0, 1.0, 9.0]),
    ]
    vectors_df = create_quantized_vectors_df(spark, invalid_rows + valid_rows)
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id < 6"))
    assert_same_rows(
        result_df, [(0, 1, 7, 1024 * 1024), (0, 2, 8, 1024 * 1023), (0, 3, 6, 0)]
    )


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    vectors_df = create_quantized_vectors_df(
        spark,
        [
            (0, [1.0]),
            (1, [1.5e6]),
            (2, [2.0, 3e38]),
            (3, [-1e30]),
            (4, [1.0, 0.0, 1.0]),
        ],
    )
    index = build_index(vectors_df)
    query_df = vectors_df.filter("vec_id = 0")
    assert_same_rows(
        search(index, query_df, k=3),
        [(0, 1, 1, 1_500_000 * 2**20), (0, 2, 2, 2**21), (0, 3, 4, 2**20)],
    )
    with pytest.raises(SparkRuntimeException, match="overflows"):
        search(index, query_df, k=4).collect()


def test_large_routing_vectors_do_not_cause_small_vectors_to_be_pruned():
    matrix = np.floor(1024 * generate_clustered_vectors(400))
    ids = np.arange(400)
    matrix[:, 0] = np.where(ids < 60, 0, np.floor(1e18 * (1 + ids % 7)))
    result = best_first_search(
        bulk_load(ids, matrix, page_size=64),
        ids[:60],
        matrix[:60],
        np.full(60, NO_SCORE),
        5,
    )
    expected = [
        row[2:]
        for row in brute_force_top_k(ids, matrix[:, 1:].astype(np.int64), range(60), 5)
    ]
    assert list(zip(result.vec_ids.ravel(), result.scores.ravel())) == expected


def test_empty_index_returns_no_rows(spark):
    assert (
        search(
            build_index(create_quantized_vectors_df(spark, [])),
            create_quantized_vectors_df(spark, [(0, [1.0])]),
        ).collect()
        == []
    )


def test_top_k_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        TOP_INNER_PRODUCTS_SQL, embeddings=read_table(spark, sample_dir, "embeddings")
    )
    assert_same_table(queries.top_k_search(spark, sample_dir).toArrow(), expected)
