"""Test loads and merges using CSV files on disk. The malformed lines are synthetic."""

import pytest

from reelkin.errors import DuplicateKeyError, RejectedLinesError
from reelkin.plans.audit import audit_neighbors
from reelkin.plans.database import load_database, read_rating_files
from reelkin.queries import ratings
from reelkin.sources.warehouse import Warehouse, create_shallow_clone
from tests.support import assert_same_rows, write_lines, write_tables

MOVIE_HEADER = "movieId,title,genres"
RATING_HEADER = "userId,movieId,rating,timestamp"
MOVIE_LINES = [
    MOVIE_HEADER,
    '1,"Wall, ""The""",Drama|War',
    "2,,",
    "1,Again,Drama",
    "3,Too few",
]
RATING_LINES = [
    RATING_HEADER,
    "1,1,4.5,100",
    "1,2,,101",
    "2,x,3.0,102",
    "3,9,2.0,",
    "",
    "1,1,10,99",
]


@pytest.fixture
def files(tmp_path):
    return write_lines(tmp_path / "movies.csv", *MOVIE_LINES), write_lines(
        tmp_path / "ratings.csv", *RATING_LINES
    )


@pytest.fixture
def stored(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "stored",
        movies=[(1, "Old", "Comedy|Crime|Horror"), (7, None, None)],
        ratings=[(5, 1, 1, 1.0, 500), (6, 1, 7, 2.0, 600)],
    )
    return create_shallow_clone(spark, data_dir)


def test_load_overwrites_existing_tables_and_quarantines_invalid_lines(
    spark, stored, files
):
    summary_df = load_database(spark, stored, *files)
    assert_same_rows(
        summary_df, [("movies", 2, 2, 2), ("genres", 3, 2, 2), ("ratings", 2, 1, 4)]
    )
    warehouse = Warehouse(spark, stored)
    assert_same_rows(
        warehouse.read("movies"), [(1, 'Wall, "The"', "Drama|War"), (2, "", "")]
    )
    assert_same_rows(warehouse.read("genres"), [(1, "Drama"), (1, "War"), (2, "")])
    assert_same_rows(
        warehouse.read("ratings"), [(2, 1, 1, 4.5, 100), (7, 1, 1, 10.0, 99)]
    )
    assert_same_rows(
        warehouse.read("quarantine").select("file_name", "line_no", "reason"),
        [
            ("movies.csv", 4, "duplicate_id"),
            ("movies.csv", 5, "too_few_cells"),
            ("ratings.csv", 3, "bad_rating"),
            ("ratings.csv", 4, "bad_id"),
            ("ratings.csv", 5, "bad_timestamp"),
            ("ratings.csv", 6, "blank"),
        ],
    )


def test_loading_only_ratings_preserves_movie_tables(spark, tmp_path, stored, files):
    load_database(spark, stored, movie_files=files[0])
    header_only_path = write_lines(tmp_path / "clean.csv", RATING_HEADER)
    summary_df = load_database(
        spark, stored, rating_files=header_only_path, strict=True
    )
    assert_same_rows(
        summary_df, [("movies", 2, 2, 2), ("genres", 3, 2, 2), ("ratings", 0, 0, 0)]
    )


def test_strict_load_fails_on_invalid_lines_without_committing(spark, stored, files):
    with pytest.raises(RejectedLinesError, match="6 lines.*line 4 of movies.csv"):
        load_database(spark, stored, *files, strict=True)
    warehouse = Warehouse(spark, stored)
    assert (
        not warehouse.has("genres")
        and warehouse.read("movies").filter("title = 'Old'").count() == 1
    )


def test_permissive_read_does_not_require_header(spark, tmp_path):
    path = write_lines(tmp_path / "bare.csv", "3,13,2.5", *RATING_LINES)
    expected = [
        (3, 13, 2.5, None),
        (1, 1, 4.5, 100),
        (3, 9, 2.0, None),
        (1, 1, 10.0, 99),
    ]
    assert_same_rows(read_rating_files(spark, path), expected)


def test_audit_fails_on_duplicate_neighbor_pair(spark, tmp_path):
    with pytest.raises(DuplicateKeyError, match="user_neighbors"):
        audit_neighbors(
            spark, write_tables(tmp_path, user_neighbors=[(2, 1, 0.5), (2, 1, 0.6)])
        )
