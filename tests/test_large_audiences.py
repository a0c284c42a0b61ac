"""Test large-audience recommendations: term bundles are not split, the shuffle is multi-pass, and results are unchanged."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from reelkin.functions.stars import scaled_ranking_scores, ranking_score
from reelkin.operators import passes, recommend
from reelkin.operators.frames import create_literal_df
from reelkin.operators.recommend import Recommender
from reelkin.queries import recommendations_sql
from reelkin.queries.inputs import InputTables
from reelkin.settings import METHODS
from reelkin.sources import scratch
from tests.support import assert_same_table, recording_writes, run_sql, write_tables

SQL_BY_METHOD = {
    "item": recommendations_sql.ITEM_RECOMMENDATIONS,
    "user": recommendations_sql.USER_RECOMMENDATIONS,
}


@pytest.fixture
def shuffles(monkeypatch) -> list:
    """Force the large-audience path with two passes, and record each shuffle's term and bucket counts per user."""
    shuffle_stats = []
    original_certain_entries = Recommender._certain_entries

    def spy_certain_entries(recommender, method, audience, bundles):
        count_exprs = expr("sum(size(movie_ids)) AS n_terms"), expr(
            "count(DISTINCT shelf) AS n_shelves"
        )
        shuffle_stats.append(bundles.groupBy("user_id").agg(*count_exprs).collect())
        return original_certain_entries(recommender, method, audience, bundles)

    monkeypatch.setattr(recommend, "SMALL_AUDIENCE", -1)
    monkeypatch.setattr(passes, "BYTES_PER_PASS", 20_000)
    monkeypatch.setattr(passes, "MAX_PASSES", 2)
    monkeypatch.setattr(Recommender, "_certain_entries", spy_certain_entries)
    return shuffle_stats


@pytest.mark.parametrize("method", METHODS)
def test_only_heavy_user_spans_multiple_buckets_and_terms_are_split_across_passes(
    spark, tmp_path, shuffles, method
):
    users, movies = range(1, 61), range(400)
    rating_rows = [
        (user, (user * 7 + step * 31) % 400, 1 + (user + step) % 9 / 2)
        for user in users
        for step in range(5)
    ]
    rating_rows += [(0, movie, 1 + movie % 8 / 2) for movie in movies[::3]]
    data_dir = write_tables(
        tmp_path,
        ratings=[(row_no, *row, 1) for row_no, row in enumerate(rating_rows)],
        movies=[(movie, None, None) for movie in movies],
        movie_neighbors=[
            (movie, (movie + step) % 400, step / 4 - 0.4)
            for movie in movies
            for step in range(1, 5)
        ],
        user_neighbors=[
            (user, (user + step) % 60 + 1, step / 4 - 0.4)
            for user in range(61)
            for step in range(1, 5)
        ],
    )
    inputs = InputTables(spark, data_dir)
    expected = run_sql(SQL_BY_METHOD[method], data_dir)
    recommender = Recommender(
        inputs.current_ratings(),
        inputs["movies"],
        inputs.stored_lists(method),
        shelf_size=100,
    )
    assert_same_table(
        recommender.titled_top_movies().select(expected.column_names).toArrow(),
        expected,
    )

    assert [row.user_id for rows in shuffles for row in rows if row.n_shelves > 1] == [
        0
    ]
    terms_per_pass = [
        sum(row.n_terms for row in rows if row.user_id) for rows in shuffles
    ]
    assert max(terms_per_pass) < 0.7 * sum(terms_per_pass)


def test_empty_audience_returns_no_recommendations(spark, odd_dir, shuffles):
    inputs = InputTables(spark, odd_dir)
    recommender = Recommender(
        inputs.current_ratings(), inputs["movies"], inputs.stored_lists("user")
    )
    assert recommender.top_movies(
        create_literal_df(spark, [], "user_id bigint")
    ).isEmpty()


def test_numpy_ranking_scores_match_spark_expression(spark):
    values = [
        -math.inf,
        0.0,
        1.0000000005,
        1.0000000004,
        3.6999999999999997,
        7.0,
        math.inf,
        math.nan,
    ]
    scores_df = create_literal_df(
        spark, [(value,) for value in values], "v double"
    ).select(ranking_score(col("v")))
    assert (scaled_ranking_scores(np.array(values)) / 1e9).tolist() == [
        score for (score,) in scores_df.collect()
    ]


@pytest.mark.parametrize("method", METHODS)
def test_lists_with_too_few_fallback_candidates_are_also_computed_in_passes(
    spark, tmp_path, monkeypatch, method
):
    monkeypatch.setattr(recommend, "SMALL_AUDIENCE", -1)
    monkeypatch.setattr(passes, "BYTES_PER_PASS", 20_000)
    monkeypatch.setattr(passes, "MAX_PASSES", 2)
    users = range(40)
    movies = range(400)
    bundle_stats = []
    original_bundles = Recommender._bundles

    def spy_bundles(recommender, *args):
        bundles_df = original_bundles(recommender, *args)
        bundle_stats.append(
            bundles_df.selectExpr(
                "sum(size(movie_ids)) AS n_terms", "max(shelf) AS last_shelf"
            ).first()
        )
        return bundles_df

    monkeypatch.setattr(Recommender, "_bundles", spy_bundles)
    rating_rows = [
        (user, (user * 7 + step * 31) % 400, 4 + step % 2 / 2)
        for user in users
        for step in range(5)
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[(row_no, *row, 1) for row_no, row in enumerate(rating_rows)],
        movies=[(movie, None, None) for movie in movies],
        movie_neighbors=[
            (movie, (movie + step) % 400, step / 4 - 0.4)
            for movie in movies
            for step in (1, 2)
        ],
        user_neighbors=[
            (user, (user + step) % 40, step / 4 - 0.4)
            for user in users
            for step in (1, 2)
        ],
    )
    inputs = InputTables(spark, data_dir)
    expected = run_sql(SQL_BY_METHOD[method], data_dir)
    neighbor_lists = inputs.stored_lists(method)
    recommender = Recommender(
        inputs.current_ratings(),
        inputs["movies"],
        neighbor_lists,
        shelf_size=100,
        head_size=4,
    )
    assert_same_table(
        recommender.titled_top_movies().select(expected.column_names).toArrow(),
        expected,
    )

    assert {row.last_shelf for row in bundle_stats} == {0}
    assert max(row.n_terms for row in bundle_stats) < 0.7 * sum(
        row.n_terms for row in bundle_stats
    )


def test_few_heavy_users_trigger_large_audience_path(
    spark, tmp_path, shuffles, monkeypatch
):
    monkeypatch.setattr(recommend, "SMALL_AUDIENCE", 5000)
    monkeypatch.setattr(recommend, "_RATINGS_PER_TASK", 5000)
    rating_rows = [
        (user, (user + step) % 1000, 1 + step % 9 / 2)
        for user in range(10)
        for step in range(600)
    ]
    rating_rows += [(user, user % 1000, 3.0) for user in range(10, 5000)]
    data_dir = write_tables(
        tmp_path,
        ratings=[(row_no, *row, 1) for row_no, row in enumerate(rating_rows)],
        movie_neighbors=[(movie, (movie + 500) % 1000, 0.5) for movie in range(1000)],
    )
    inputs = InputTables(spark, data_dir)
    heavy_users_df = spark.range(10).toDF("user_id")
    recommender = Recommender(
        inputs.current_ratings(), inputs["movies"], inputs.stored_lists("item")
    )
    expected = run_sql(
        f"SELECT * FROM ({SQL_BY_METHOD['item']}) WHERE user_id < 10", data_dir
    )
    assert_same_table(
        recommender.titled_top_movies(heavy_users_df)
        .select(expected.column_names)
        .toArrow(),
        expected,
    )
    assert len(shuffles) == 2


@pytest.mark.parametrize("method", METHODS)
def test_passes_and_hub_detection_do_not_materialize_inputs_for_all_users(
    spark, tmp_path, shuffles, monkeypatch, method
):
    users = range(60)
    movies = range(300)
    written_row_counts = []
    original_write = scratch._stored
    rating_rows = [
        (user, (user * 7 + step * 31) % 300, 1 + (user + step) % 9 / 2)
        for user in users
        for step in range(8)
    ]
    # Add two hubs that affect few users' scores: a user with many ratings and a movie in many neighbor lists.
    rating_rows += [(99, movie, 1 + movie % 8 / 2) for movie in range(260, 301)]
    movie_edges = [
        (movie, (movie + step) % 300, step / 4 - 0.4)
        for movie in movies
        for step in range(1, 5)
    ]
    user_edges = [
        (user, (user + step) % 60, step / 4 - 0.4)
        for user in users
        for step in range(1, 9)
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[(row_no, *row, 1) for row_no, row in enumerate(rating_rows)],
        movies=[(movie, None, None) for movie in movies],
        movie_neighbors=[*movie_edges, *((movie, 300, 0.5) for movie in range(40))],
        user_neighbors=[*user_edges, (0, 99, 0.5)],
    )
    inputs = InputTables(spark, data_dir)
    expected = run_sql(SQL_BY_METHOD[method], data_dir)
    recommender = Recommender(
        inputs.current_ratings(),
        inputs["movies"],
        inputs.stored_lists(method),
        hub_size=30,
    )

    def spy_write(df, path):
        written_df = original_write(df, path)
        if "user_id" in written_df.columns and {"rating", "similarity"} & set(
            written_df.columns
        ):
            written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "_stored", spy_write)
    assert_same_table(
        recommender.titled_top_movies().select(expected.column_names).toArrow(),
        expected,
    )
    assert len(shuffles) == 2 and max(written_row_counts) < 0.7 * len(user_edges)


def test_large_inputs_are_materialized_sequentially(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(passes, "BYTES_PER_FILLED_CORE", 0, raising=False)
    inputs = InputTables(spark, odd_dir)
    with recording_writes() as writes:
        Recommender(inputs.current_ratings(), inputs["movies"], inputs.stored_lists())
    assert [
        write.beside
        for write in writes
        if {"rating", "similarity"} & set(write.columns)
    ] == [[]] * 3


def test_per_method_recommendations_are_not_retained_after_union(
    spark, odd_dir, shuffles, scratch_root
):
    inputs = InputTables(spark, odd_dir)
    recommender = Recommender(
        inputs.current_ratings(), inputs["movies"], inputs.stored_lists()
    )
    with recording_writes() as writes:
        exposure_df = scratch.materialize(
            recommend.compute_movie_exposure(recommender.top_movies())
        )
    assert_same_table(
        exposure_df.toArrow(), run_sql(recommendations_sql.EXPOSURE, odd_dir)
    )
    assert not [
        table
        for table in writes[-1].kept
        if "score" in table.columns and "method" not in table.columns
    ]
