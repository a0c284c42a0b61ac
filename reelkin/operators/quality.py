"""Data quality checks for table constraints that Parquet cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from reelkin.functions.stars import is_finite
from reelkin.functions.vectors import is_valid_vector, norm
from reelkin.operators.catalog import explode_genres
from reelkin.operators.frames import cross_join_constants, union_with_label, union_all
from reelkin.operators.joins import lookup
from reelkin.operators.neighbors import (
    NEIGHBOR_KEY,
    filter_valid_links,
    filter_valid_vectors,
)
from reelkin.operators.parsing import check_movie_format, parse_movie_lines
from reelkin.operators.ratings import RATING_KEY, distinct_pairs, filter_usable_ratings
from reelkin.settings import MAX_STARS, MIN_STARS, N_FACTORS, N_NEIGHBORS

# The documented genre values. Catalogue entries must match them exactly.
KNOWN_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
    "(no genres listed)",
)


def find_duplicate_movie_ids(movie_lines: DataFrame) -> DataFrame:
    """Return the movie ids on more than one well-formed input line, with their number of distinct versions."""
    return (
        check_movie_format(parse_movie_lines(movie_lines))
        .filter("reason IS NULL")
        .groupBy("movie_id")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count(DISTINCT title, genres) AS n_versions"),
            expr("min(line_id) AS first_line_id"),
            expr("max(line_id) AS last_line_id"),
        )
        .filter("n_lines > 1")
    )


def find_orphan_movies(history: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movies referenced by any rating, even an unusable one, but missing from the catalogue."""
    return (
        history.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(expr("count(*) AS n_rows"), expr("count(DISTINCT user_id) AS n_users"))
        .join(movies.select("movie_id"), "movie_id", "left_anti")
    )


def find_invalid_ratings(history: DataFrame) -> DataFrame:
    """Return the rows with a missing field or a rating off the half-star scale, with the first matching `reason`."""
    reason = f"""CASE WHEN user_id IS NULL THEN 'missing_user'
                      WHEN movie_id IS NULL THEN 'missing_movie'
                      WHEN rating IS NULL THEN 'missing_rating'
                      WHEN rating NOT BETWEEN {MIN_STARS} AND {MAX_STARS} THEN 'out_of_range'
                      WHEN rating * 2 != rint(rating * 2) THEN 'off_step' END"""
    cleaned = history.withColumn("rating", when(is_finite("rating"), col("rating")))
    return cleaned.selectExpr(
        "row_no", *RATING_KEY, "rating", f"{reason} AS reason"
    ).filter("reason IS NOT NULL")


def find_unknown_genres(movies: DataFrame) -> DataFrame:
    """Return the genre values not in `KNOWN_GENRES`, with their occurrence and distinct movie counts."""
    return (
        explode_genres(movies)
        .filter(~col("genre").isin(*KNOWN_GENRES))
        .groupBy("genre")
        .agg(expr("count(*) AS n_pieces"), expr("count(DISTINCT movie_id) AS n_movies"))
    )


def audit_neighbor_table(
    neighbors: DataFrame, list_size: int = N_NEIGHBORS
) -> DataFrame:
    """Return a single row of data quality metrics for validating a neighbour table before serving.

    `n_repeated_pairs` must be 0. `n_mutual` counts rows whose reversed pair is also present, and `max_listed`
    is the number of lists that contain the most frequent neighbour.
    """
    per_id = (
        neighbors.groupBy("id")
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                "count_if(NOT coalesce(similarity BETWEEN -1 AND 1, false)) AS n_bad_similarity"
            ),
            expr("count_if(similarity < 0) AS n_negative"),
            expr("count_if(id = neighbor_id) AS n_self"),
        )
        .selectExpr(
            "*",
            "1 AS n_ids",
            f"int(n_rows < {list_size}) AS n_short_lists",
            f"int(n_rows > {list_size}) AS n_long_lists",
        )
    )
    per_pair = (
        neighbors.groupBy(
            expr("least(id, neighbor_id)"), expr("greatest(id, neighbor_id)")
        )
        .agg(
            expr("count_if(id <= neighbor_id) AS n_up"),
            expr("count_if(id > neighbor_id) AS n_down"),
        )
        .selectExpr(
            "2 * least(n_up, n_down) AS n_mutual",
            "int(n_up > 1) + int(n_down > 1) AS n_repeated_pairs",
        )
    )
    per_neighbor = neighbors.groupBy("neighbor_id").agg(expr("count(*) AS n_listed"))
    sum_columns = [
        "n_rows",
        "n_ids",
        "n_bad_similarity",
        "n_negative",
        "n_self",
        "n_short_lists",
        "n_long_lists",
    ]
    return union_all([per_id, per_pair, per_neighbor]).selectExpr(
        *(
            f"coalesce(sum({column}), 0) AS {column}"
            for column in [*sum_columns, *per_pair.columns]
        ),
        "coalesce(max(n_listed), 0) AS max_listed",
    )


def summarize_vectors(vectors: DataFrame, n_factors: int = N_FACTORS) -> DataFrame:
    """Return a single row with the count and dimensions of all vectors and norm statistics of the valid ones."""
    valid_norm = when(is_valid_vector("features", n_factors), norm("features"))
    return vectors.select(
        expr("array_size(features) AS dim"), valid_norm.alias("length")
    ).selectExpr(
        "count(*) AS n_vectors",
        "min(dim) AS min_dim",
        "max(dim) AS max_dim",
        "count(*) - count(length) AS n_invalid",
        "count_if(length = 0) AS n_zero",
        "min(length) AS min_norm",
        "avg(length) AS mean_norm",
        "max(length) AS max_norm",
    )


def count_holdout_categories(test_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Count test rows by category: unusable, leaked from training, cold-start (unknown user or movie) or warm."""
    train_pairs = distinct_pairs(filter_usable_ratings(history))
    test_pairs = test_rows.groupBy(
        *RATING_KEY, is_finite("rating").alias("has_rating")
    ).agg(expr("count(*) AS n_rows"))
    for key in RATING_KEY:
        test_pairs = lookup(
            test_pairs,
            train_pairs.selectExpr(key, f"true AS knows_{key}").distinct(),
            key,
            "left",
            like=test_rows,
        )
    category = """CASE WHEN user_id IS NULL OR movie_id IS NULL OR has_rating IS NOT TRUE THEN 'unusable'
                       WHEN knows_pair THEN 'leaked'
                       WHEN knows_user_id AND knows_movie_id THEN 'warm'
                       WHEN knows_movie_id THEN 'cold_user'
                       WHEN knows_user_id THEN 'cold_movie'
                       ELSE 'cold_both' END"""
    return (
        test_pairs.join(
            train_pairs.withColumn("knows_pair", lit(True)), RATING_KEY, "left"
        )
        .groupBy(expr(f"{category} AS category"))
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("count(DISTINCT movie_id) AS n_movies"),
        )
    )


def find_coverage_gaps(
    side: str, history: DataFrame, vectors: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Return the user or movie ids (per `side`) with some, but not all, of ratings, a valid vector and neighbours."""
    ids_by_source = union_all(
        [
            filter_usable_ratings(history).selectExpr(
                f"{side}_id AS id", "true AS is_rating"
            ),
            filter_valid_vectors(vectors).selectExpr("id", "true AS is_vector"),
            filter_valid_links(neighbors).selectExpr("id", "true AS is_link"),
        ]
    )
    return (
        ids_by_source.groupBy("id")
        .agg(
            expr("count(is_rating) AS n_ratings"),
            expr("count(is_vector) > 0 AS has_vector"),
            expr("count(is_link) > 0 AS has_list"),
        )
        .filter("NOT (n_ratings > 0 AND has_vector AND has_list)")
    )


def compute_table_sizes(ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct users and distinct movies of each table, given its `user_id` and `movie_id` columns."""
    spark = next(iter(ids_by_table.values())).sparkSession
    exploded_ids = union_with_label(ids_by_table, "table_name").selectExpr(
        "*", "posexplode(array(user_id, movie_id)) AS (at, id)"
    )
    per_id = exploded_ids.groupBy("table_name", "at", "id").agg(expr("count(*) AS n"))
    return (
        union_all([per_id, cross_join_constants(spark, table_name=list(ids_by_table))])
        .groupBy("table_name")
        .agg(
            expr("coalesce(sum(n) FILTER (WHERE at = 0), 0) AS n_rows"),
            expr("count(id) FILTER (WHERE at = 0) AS n_users"),
            expr("count(id) FILTER (WHERE at = 1) AS n_movies"),
        )
    )


def count_rule_violations(
    movies: DataFrame,
    genres: DataFrame,
    history: DataFrame,
    neighbors: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the rows that violate each uniqueness, foreign key and domain constraint."""

    def count_duplicates(table: DataFrame, *keys: str) -> DataFrame:
        return table.groupBy(*keys).agg(expr("count(*) - 1 AS n"))

    def count_orphans(table: DataFrame) -> DataFrame:
        per_movie = (
            table.filter("movie_id IS NOT NULL")
            .groupBy("movie_id")
            .agg(expr("count(*) AS n"))
        )
        return per_movie.join(movies, "movie_id", "left_anti")

    violations = {
        "movies_are_unique": count_duplicates(movies, "movie_id"),
        "genres_name_a_movie": count_orphans(genres),
        "genres_are_documented": genres.filter(
            ~col("genre").isin(*KNOWN_GENRES)
        ).selectExpr("1L AS n"),
        "ratings_name_a_movie": count_orphans(history),
        "ratings_are_valid": find_invalid_ratings(history).selectExpr("1L AS n"),
        **{
            f"{side}_neighbors_are_unique": count_duplicates(table, *NEIGHBOR_KEY)
            for side, table in neighbors.items()
        },
    }
    violation_counts = {
        rule: df.selectExpr("coalesce(sum(n), 0) AS n_violations")
        for rule, df in violations.items()
    }
    return union_with_label(violation_counts, "rule")
