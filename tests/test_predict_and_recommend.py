"""Test error-prone rules against hand-computed results, and cover code paths that only run on large data."""

import math

import pytest

from reelkin.operators import hubs
from reelkin.operators.frames import create_literal_df
from reelkin.operators.neighbors import rank_neighbors
from reelkin.operators.predict import half_star_predictions, predict_for_serving
from reelkin.operators.ratings import evaluator_mean
from reelkin.operators.recommend import Recommender
from reelkin.queries.inputs import InputTables
from reelkin.queries.recommendations_sql import (
    ITEM_RECOMMENDATIONS,
    USER_RECOMMENDATIONS,
)
from reelkin.sources import schemas
from tests.support import assert_same_rows, assert_same_table, run_sql, write_tables

# User 1 has mean 3 after re-rating movie 10, user 2 has mean 4 and user 3 has mean 0.
HISTORY = [
    (1, 10, 0.5),
    (1, 10, 4.0),
    (1, 11, 2.0),
    (2, 10, 3.0),
    (2, 12, 5.0),
    (3, 10, 0.0),
]
GLOBAL_MEAN = 14 / 5
SQL_BY_METHOD = {"item": ITEM_RECOMMENDATIONS, "user": USER_RECOMMENDATIONS}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("small"),
        ratings=[(row_no, *row, 100 - row_no) for row_no, row in enumerate(HISTORY)],
        movies=[(movie, f"Movie {movie}", "") for movie in (10, 11, 13, 14, 15)],
        movie_neighbors=[
            (12, 10, 0.75),
            (12, 11, 0.25),
            (13, 10, -0.5),
            (14, 10, 0.0),
            (10, 15, 1.0),
            (5, 10, 1.0),
        ],
        user_neighbors=[(1, 2, 0.5), (9, 2, 0.5)],
    )
    return InputTables(spark, data_dir)


def test_neighbors_are_ranked_by_absolute_similarity(spark):
    rows = [(1, 2, 0.1), (1, 3, -0.3), (1, 4, -0.9), (1, 5, 0.3), (1, 6, math.nan)]
    neighbors_df = create_literal_df(spark, rows, schemas.NEIGHBORS)
    assert_same_rows(
        rank_neighbors(neighbors_df, 3).select("rank", "neighbor_id"),
        [(1, 4), (2, 5), (3, 3)],
    )


def test_serving_predictions(spark, inputs):
    expected = {
        ("item", 1, 12): (3.5, 2, False),
        ("item", 1, 13): (0.5, 1, False),
        ("item", 1, 14): (3.0, 1, True),
        ("item", 2, 15): (4.0, 0, True),
        ("item", 3, 15): (0.5, 0, True),
        ("item", 9, 12): (3.0, 0, True),
        ("user", 1, 12): (4.0, 1, False),
        ("user", 9, 12): (1.0, 1, False),
        ("user", 2, 15): (4.0, 0, True),
        ("user", 3, 15): (GLOBAL_MEAN, 0, True),
        ("baseline", 1, 12): (GLOBAL_MEAN, 0, False),
    }
    pairs_df = create_literal_df(
        spark, list({key[1:] for key in expected}), "user_id bigint, movie_id bigint"
    )
    predictions = predict_for_serving(
        pairs_df, inputs.current_ratings(), inputs.stored_lists(), baseline=True
    )
    predictions = predictions.select(
        "model", "user_id", "movie_id", "prediction", "n_support", "used_fallback"
    ).collect()
    assert_same_rows(
        [row for row in predictions if row[:3] in expected],
        [(*key, *values) for key, values in expected.items()],
    )


def test_half_star_predictions_do_not_clamp_early_or_skip_zero_mean(spark, inputs):
    pairs_df = create_literal_df(
        spark, [(1, 13), (3, 15), (8, 15)], "user_id bigint, movie_id bigint"
    )
    overall_mean = evaluator_mean(inputs["ratings"])
    result_df = half_star_predictions(
        pairs_df, inputs.current_ratings(), inputs.stored_lists(), overall_mean
    )
    assert_same_rows(
        result_df,
        [
            (1, 13, -4.0, 3.0, 0.5, 3.0),
            (3, 15, 0.0, 0.0, 0.5, 0.5),
            (8, 15, None, None, 2.5, 2.5),
        ],
    )


def test_ranking_includes_fallback_scores_and_excludes_unknown_movies(spark, inputs):
    recommender = Recommender(
        inputs.current_ratings(), inputs["movies"], inputs.stored_lists("item"), top_n=3
    )
    result_df = recommender.titled_top_movies(
        create_literal_df(spark, [(1,), (8,)], "user_id bigint")
    )
    assert_same_rows(
        result_df.select("user_id", "rank", "movie_id", "title", "score"),
        [
            (1, 1, 12, None, 3.5),
            (1, 2, 14, "Movie 14", 3.0),
            (1, 3, 15, "Movie 15", 3.0),
            (8, 1, 10, "Movie 10", 3.0),
            (8, 2, 11, "Movie 11", 3.0),
            (8, 3, 12, None, 3.0),
        ],
    )


def test_recommendations_match_sql_with_many_buckets_and_too_few_fallback_candidates(
    spark, odd_dir, as_on_a_cluster
):
    edge_case_inputs = InputTables(spark, odd_dir)
    recommender = Recommender(
        edge_case_inputs.current_ratings(),
        edge_case_inputs["movies"],
        edge_case_inputs.stored_lists(),
        shelf_size=9,
        head_size=12,
    )
    result_df = recommender.titled_top_movies()
    for method, sql in SQL_BY_METHOD.items():
        expected = run_sql(sql, odd_dir)
        assert_same_table(
            result_df.filter(f"method = '{method}'")
            .select(expected.column_names)
            .toArrow(),
            expected,
        )


@pytest.mark.parametrize(
    "offers_per_question", [0, 1], ids=["everyone follows a hub", "some do"]
)
def test_recommendations_match_sql_with_multiple_hubs_and_negative_similarities(
    spark, odd_dir, monkeypatch, offers_per_question
):
    monkeypatch.setattr(hubs, "HUB_SIZE", 4)
    monkeypatch.setattr(hubs, "OFFERS_PER_QUESTION", offers_per_question)
    edge_case_inputs = InputTables(spark, odd_dir)
    result_df = Recommender(
        edge_case_inputs.current_ratings(),
        edge_case_inputs["movies"],
        edge_case_inputs.stored_lists(),
        shelf_size=30,
    ).titled_top_movies()
    for method, sql in SQL_BY_METHOD.items():
        expected = run_sql(sql, odd_dir)
        assert_same_table(
            result_df.filter(f"method = '{method}'")
            .select(expected.column_names)
            .toArrow(),
            expected,
        )
