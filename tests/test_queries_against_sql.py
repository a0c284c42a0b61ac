"""Compare every query that has an exact result with its brute-force reference SQL."""

from contextlib import nullcontext

import pytest
from reelkin.queries import (
    predictions,
    predictions_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
)
from reelkin.sources.scratch import materialize
from tests.support import assert_no_cross_join, inspecting_writes, large_data_paths

SQL_BY_QUERY = {
    predictions.predict_half_stars: predictions_sql.HALF_STAR_PREDICTIONS,
    predictions.predict_item_based: predictions_sql.ITEM_PREDICTIONS,
    predictions.predict_user_based: predictions_sql.USER_PREDICTIONS,
    predictions.score_holdout_rows: predictions_sql.SCORED_TEST_ROWS,
    quality.audit_holdout: quality_sql.HOLDOUT_AUDIT,
    quality.audit_neighbor_tables: quality_sql.NEIGHBOR_AUDIT,
    quality.dataset_summary: quality_sql.TABLE_SIZES,
    quality.integrity_report: quality_sql.RULE_VIOLATIONS,
    quality.invalid_rating_rows: quality_sql.INVALID_RATINGS,
    quality.model_coverage_gaps: quality_sql.COVERAGE_GAPS,
    quality.orphan_rated_movies: quality_sql.ORPHAN_MOVIES,
    quality.profile_vectors: quality_sql.VECTOR_PROFILE,
    quality.unknown_genres: quality_sql.UNKNOWN_GENRES,
    ratings.current_ratings: ratings_sql.CURRENT_RATINGS,
    ratings.explode_movie_genres: ratings_sql.MOVIE_GENRES,
    ratings.genre_rating_summary: ratings_sql.GENRE_SUMMARY,
    ratings.global_mean_ratings: ratings_sql.GLOBAL_MEANS,
    ratings.movie_universe: ratings_sql.MOVIE_UNIVERSE,
    ratings.rated_movie_lists: ratings_sql.RATED_LISTS,
    ratings.user_mean_ratings: ratings_sql.USER_MEANS,
}


@pytest.fixture(
    scope="module", params=["odd", "empty", "sample", "odd as on a cluster"]
)
def data_dir(request, spark):
    dataset_name, _, simulate_cluster = request.param.partition(" ")
    with large_data_paths(spark) if simulate_cluster else nullcontext():
        yield request.getfixturevalue(f"{dataset_name}_dir")


def test_cross_join_check_detects_cross_join_in_materialized_plan(spark):
    with inspecting_writes(assert_no_cross_join), pytest.raises(AssertionError):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))
