"""Test that high-cardinality aggregations use more tasks as their input grows, without changing results."""

import re

import pytest

from reelkin.operators import joins
from reelkin.operators.ratings import find_new_rows
from reelkin.queries import ratings, ratings_sql
from reelkin.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_executed_plan,
    run_sql,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(joins, "_BYTES_PER_BUSY_CORE", 2000)


def get_max_shuffle_partitions(key: str, plan: str) -> int:
    """Return the largest partition count the plan requests for a repartition by `user_id` and `key`."""
    partition_counts = re.findall(
        rf"hashpartitioning\(user_id#\w+, {key}#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return max(map(int, partition_counts), default=0)


def test_genre_summary_repartitions_ratings_before_counting_users(spark, odd_dir):
    summary_df = ratings.genre_rating_summary(spark, odd_dir)
    assert (
        get_max_shuffle_partitions("genre", get_executed_plan(summary_df))
        > spark.sparkContext.defaultParallelism
    )
    assert_same_table(summary_df.toArrow(), run_sql(ratings_sql.GENRE_SUMMARY, odd_dir))


def test_find_new_rows_compares_large_batch_with_history_in_one_shuffle(
    spark, as_on_a_cluster
):
    existing_rows = [(1, 3.0), (2, 3.0), (5, 1.0)]
    incoming_rows = [
        (1, 3.0),
        (2, 2.0),
        (3, None),
        (3, None),
        (4, 5.0),
        (4, 4.0),
        (None, 1.0),
        (None, 1.0),
    ]
    input_dfs = (
        materialize(spark.createDataFrame(rows, "row_no long, rating double"))
        for rows in (incoming_rows, existing_rows)
    )
    new_rows_df = find_new_rows(*input_dfs)
    unused_row_no_df = new_rows_df.filter("row_no IS NOT NULL AND is_free")
    assert get_executed_plan(unused_row_no_df).count("Exchange") == 1
    assert_same_rows(
        new_rows_df,
        [
            (2, 2.0, False),
            (3, None, True),
            (4, 4.0, True),
            (4, 5.0, False),
            (None, 1.0, False),
        ],
    )
