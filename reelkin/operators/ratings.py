"""Deduplicate the rating history into current ratings and compute the means used for prediction."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.functions.stars import is_finite
from reelkin.operators.frames import union_with_label
from reelkin.operators.joins import fits_broadcast, lookup, repartition_by_size
from reelkin.session import estimate_size_bytes
from reelkin.settings import EVALUATOR_DEFAULT_STARS, SERVING_DEFAULT_STARS
from reelkin.sources.scratch import materialize

RATING_KEY = ["user_id", "movie_id"]


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def filter_usable_ratings(df: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a finite rating. Ratings off the half-star scale are kept."""
    return drop_null_ids(df).filter(is_finite("rating"))


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct non-null (user, movie) pairs."""
    return drop_null_ids(df).select(*RATING_KEY).distinct()


def get_latest_ratings(history: DataFrame) -> DataFrame:
    """Return the usable row with the highest `row_no` per user and movie; `n_writes` counts the pair's usable rows."""
    value_columns = [
        column for column in history.columns if column not in (*RATING_KEY, "row_no")
    ]
    return (
        filter_usable_ratings(history)
        .groupBy(*RATING_KEY)
        .agg(
            expr("max(row_no) AS row_no"),
            *(
                expr(f"max_by({column}, row_no) AS {column}")
                for column in value_columns
            ),
            expr("count(*) AS n_writes"),
        )
    )


def find_new_rows(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct `incoming` rows not in the history, with `is_free` marking those whose `row_no` is available.

    When different rows share a `row_no`, the existing row takes precedence, or else the row that sorts first.
    """
    with_row_no = incoming.filter("row_no IS NOT NULL")
    columns = incoming.columns
    # A semi join with a batch too large to broadcast would add a shuffle, so compare it with the full history instead.
    existing = (
        lookup(history, with_row_no.select("row_no"), "row_no", "left_semi")
        if fits_broadcast(incoming)
        else history
    )
    combined = with_row_no.selectExpr("*", "true AS is_new").union(
        existing.selectExpr(*columns, "false AS is_new")
    )
    combined = repartition_by_size(
        combined,
        ["row_no"],
        estimate_size_bytes(combined if existing is history else incoming),
    )
    deduplicated = combined.groupBy(*columns).agg(expr("every(is_new) AS is_new"))
    is_free_expr = f"row_number() OVER (PARTITION BY row_no ORDER BY is_new, {', '.join(columns)}) = 1 AS is_free"
    without_row_no = (
        incoming.filter("row_no IS NULL").distinct().selectExpr("*", "false AS is_free")
    )
    return (
        deduplicated.selectExpr("*", is_free_expr)
        .filter("is_new")
        .drop("is_new")
        .union(without_row_no)
    )


def user_means(current_ratings: DataFrame) -> DataFrame:
    """Return `n_ratings` and `mean_rating` for each user."""
    return current_ratings.groupBy("user_id").agg(
        expr("count(*) AS n_ratings"), expr("avg(rating) AS mean_rating")
    )


def _overall_mean(df: DataFrame, default: float) -> DataFrame:
    return df.selectExpr(
        "count(*) AS n_ratings", f"coalesce(avg(rating), {default}D) AS global_mean"
    )


def serving_mean(current_ratings: DataFrame) -> DataFrame:
    """Return a single row with the fallback `global_mean` for serving, computed over the current ratings."""
    return _overall_mean(current_ratings, SERVING_DEFAULT_STARS)


def evaluator_mean(history: DataFrame) -> DataFrame:
    """Return a single row with the half-star evaluator's fallback `global_mean`, including overwritten ratings."""
    return _overall_mean(filter_usable_ratings(history), EVALUATOR_DEFAULT_STARS)


def global_means(history: DataFrame) -> DataFrame:
    """Return the serving and evaluator global means, labelled by `variant`."""
    means = {
        "serving": serving_mean(get_latest_ratings(history)),
        "evaluator": evaluator_mean(history),
    }
    return union_with_label(means, "variant")


def evaluator_fallbacks(history: DataFrame) -> DataFrame:
    """Return each user's usable row count, rated movie count and mean rating, with the evaluator's global mean."""
    per_user = materialize(
        filter_usable_ratings(history)
        .groupBy(*RATING_KEY)
        .agg(
            expr("max_by(rating, row_no) AS latest"),
            expr("count(*) AS n"),
            expr("sum(rating) AS total"),
        )
        .groupBy("user_id")
        .agg(
            expr("sum(n) AS n_lines"),
            expr("count(*) AS n_movies"),
            expr("avg(latest) AS mean_rating"),
            expr("sum(total) AS total"),
        )
    )
    global_mean = per_user.selectExpr("sum(total) / sum(n_lines)").scalar()
    return per_user.drop("total").withColumn("global_mean", global_mean)


@dataclass(frozen=True)
class CurrentRatings:
    """One `rating` per `user_id` and `movie_id`, with the per-user means and the single-row `serving_mean`."""

    rows: DataFrame
    user_means: DataFrame
    overall: DataFrame
    is_stored: bool = False

    @classmethod
    def of(
        cls, current_ratings: DataFrame, is_stored: bool = False
    ) -> "CurrentRatings":
        """Build from usable rows that are unique by user and movie. Set `is_stored` if they are a plain table scan."""
        rows = current_ratings.select(*RATING_KEY, "rating")
        return cls(rows, user_means(rows), serving_mean(rows), is_stored)

    @classmethod
    def from_history(cls, history: DataFrame) -> "CurrentRatings":
        """Build from a rating history, keeping the latest rating per user and movie by `row_no`."""
        return cls.of(get_latest_ratings(history))

    def stored(self) -> "CurrentRatings":
        """Materialize the ratings, unless already stored, for reuse across jobs."""
        return (
            self if self.is_stored else self.of(materialize(self.rows), is_stored=True)
        )

    def of_users(self, users: DataFrame) -> "CurrentRatings":
        """Filter the ratings to `users` and materialize them. The global mean still covers all users."""
        rows = materialize(lookup(self.rows, users, "user_id", "left_semi"))
        return CurrentRatings(rows, user_means(rows), self.overall, is_stored=True)
