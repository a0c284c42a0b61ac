"""Queries over the ratings and the movie catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import catalog
from reelkin.operators.ratings import global_means, get_latest_ratings
from reelkin.operators.split import split_per_user
from reelkin.queries.inputs import InputTables
from reelkin.sources.scratch import create_scratch_folder
from reelkin.sources.warehouse import Warehouse


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and movie (last write wins) and include the write count."""
    return get_latest_ratings(InputTables(spark, data_dir)["ratings"])


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating, which the predictors use for mean-centering and as a fallback."""
    return InputTables(spark, data_dir).current_ratings().user_means


def global_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean used for serving (current ratings) and by the evaluator (all usable rows)."""
    return global_means(InputTables(spark, data_dir)["ratings"])


def split_ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to train or test, holding out a reproducible random 20% of each user's rows."""
    return split_per_user(InputTables(spark, data_dir)["ratings"])


def explode_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the `genres` table from the catalog, with one row per movie and genre token."""
    genres = catalog.explode_genres(InputTables(spark, data_dir)["movies"])
    return Warehouse(spark, create_scratch_folder(spark)).publish("genres", genres)


def movie_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recommendable movie (in the catalog or rated) with its rating count and mean rating."""
    inputs = InputTables(spark, data_dir)
    return catalog.movie_rating_stats(inputs["movies"], inputs.current_ratings().rows)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie, rating and user counts and the mean rating per genre."""
    inputs = InputTables(spark, data_dir)
    return catalog.genre_rating_stats(inputs["movies"], inputs.current_ratings().rows)


def rated_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated movies with titles, ranked by rating in descending order."""
    inputs = InputTables(spark, data_dir)
    return catalog.collect_rated_movies(inputs.current_ratings().rows, inputs["movies"])
