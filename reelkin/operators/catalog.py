"""Movie catalogue transformations: genres, titles and rating statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from reelkin.functions.cells import split_genres
from reelkin.operators.joins import lookup, repartition_by_size
from reelkin.operators.ranking import rank_within_groups
from reelkin.session import estimate_size_bytes


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and genre token, including duplicate and empty tokens."""
    return movies.select("movie_id", explode(split_genres("genres")).alias("genre"))


def explode_distinct_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and distinct genre."""
    return movies.select(
        "movie_id", explode(array_distinct(split_genres("genres"))).alias("genre")
    )


def with_titles(
    df: DataFrame,
    movies: DataFrame,
    missing: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add each movie's `title`, using `missing` for untitled or uncatalogued movies. `like` is passed to `lookup`."""
    titled = lookup(df, movies.select("movie_id", "title"), "movie_id", "left", like)
    return titled if missing is None else titled.fillna({"title": missing})


def known_movie_ids(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every recommendable `movie_id`: the distinct non-null ids in the catalogue or the ratings."""
    return (
        movies.select("movie_id")
        .union(ratings.select("movie_id"))
        .filter("movie_id IS NOT NULL")
        .distinct()
    )


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the title, rating count and mean rating of every catalogued or rated movie."""
    rating_stats = ratings.groupBy("movie_id").agg(
        expr("count(*) AS n"), expr("avg(rating) AS mean_rating")
    )
    return (
        movies.selectExpr("movie_id", "title", "true AS listed")
        .join(rating_stats, "movie_id", "full")
        .selectExpr(
            "movie_id",
            "listed IS NOT NULL AS in_catalog",
            "title",
            "coalesce(n, 0) AS n_ratings",
            "mean_rating",
        )
    )


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movie count, rating count, distinct user count and mean rating of each genre."""
    genres = explode_distinct_genres(movies)
    rating_stats = (
        repartition_by_size(
            lookup(ratings, genres, "movie_id"),
            ["user_id", "genre"],
            estimate_size_bytes(ratings),
        )
        .groupBy("genre")
        .agg(
            expr("count(*) AS n"),
            expr("count(DISTINCT user_id) AS users"),
            expr("avg(rating) AS mean"),
        )
    )
    return (
        genres.groupBy("genre")
        .agg(expr("count(*) AS n_movies"))
        .join(rating_stats, "genre", "left")
        .selectExpr(
            "genre",
            "n_movies",
            "coalesce(n, 0) AS n_ratings",
            "coalesce(users, 0) AS n_users",
            "mean AS mean_rating",
        )
    )


def collect_rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's rated movies with titles, ranked by descending rating and then by movie id."""
    ranked = rank_within_groups(
        ratings.select("user_id", "movie_id", "rating"),
        ["user_id"],
        ["-rating", "movie_id"],
    )
    titled = with_titles(ranked, movies, missing="")
    return titled.selectExpr(
        "user_id", "int(rank) AS rank", "movie_id", "title", "rating"
    )
