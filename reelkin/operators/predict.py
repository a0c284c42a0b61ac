"""Predict ratings for a table of (user, movie) pairs.

The item-based predictor averages the user's own ratings of the movie's neighbours. The user-based predictor
adds the average mean-centred rating of the user's neighbours to the user's mean. Both weight ratings by the
signed similarity and normalize by the sum of the absolute similarities.

`neighbor_lists` maps each requested method (`item`, `user`) to its ranked neighbour lists.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit, when

from reelkin.functions.stars import DECIMALS, clamp_rating, to_half_star_rating
from reelkin.operators.frames import union_with_label, union_all
from reelkin.operators.joins import (
    with_join_hint,
    fits_broadcast,
    lookup,
    apply_bloom_filter,
    repartition_by_size,
    ensure_parallelism,
    with_bloom_filter,
)
from reelkin.operators.ratings import RATING_KEY, CurrentRatings
from reelkin.session import estimate_size_bytes
from reelkin.settings import BASELINE, ITEM_BASED, SERVING_DEFAULT_STARS, USER_BASED
from reelkin.sources.scratch import materialize

# A request is considered small if its size is at most this fraction of the ratings table.
SMALL_REQUEST_FRACTION = 0.001

_LIST_COLUMNS = ["rank AS neighbor_rank", "neighbor_id", "similarity"]


def prefilter_for_users(
    request: DataFrame, ratings: CurrentRatings, neighbor_lists: Mapping[str, DataFrame]
) -> tuple[CurrentRatings, Mapping[str, DataFrame]]:
    """Filter the ratings and user neighbour lists to those needed for the `user_id` values in a small `request`.

    A small request, such as a micro-batch, then scans the large tables once without shuffling them. The inputs
    are returned unchanged if the request is large or the ratings can be broadcast.
    """
    if fits_broadcast(ratings.rows) or estimate_size_bytes(
        request
    ) > SMALL_REQUEST_FRACTION * estimate_size_bytes(ratings.rows):
        return ratings, neighbor_lists
    user_ids = request.select("user_id").distinct()
    if USER_BASED in neighbor_lists:
        neighbor_lists = {
            **neighbor_lists,
            USER_BASED: materialize(
                lookup(
                    neighbor_lists[USER_BASED], user_ids.toDF("id"), "id", "left_semi"
                )
            ),
        }
        user_ids = user_ids.union(
            neighbor_lists[USER_BASED].select("neighbor_id")
        ).distinct()
    return ratings.of_users(user_ids), neighbor_lists


def join_neighbor_ratings(
    pairs: DataFrame, ratings: CurrentRatings, neighbor_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each pair to its neighbour ratings, returning one row per pair, `model` and neighbour with a rating.

    Each row keeps the columns of `pairs` and adds `neighbor_id`, `neighbor_rank`, `similarity`, the `rating`
    and the `center` to subtract from it. The ratings are joined on the composite (user, movie) key, so popular
    movies and highly active users cannot skew the join.
    """
    probes = {}
    if ITEM_BASED in neighbor_lists:
        similar_movies = neighbor_lists[ITEM_BASED].selectExpr(
            "id AS movie_id", *_LIST_COLUMNS
        )
        candidates = lookup(
            with_bloom_filter(pairs, ratings.rows, *RATING_KEY),
            similar_movies,
            "movie_id",
            like=pairs,
        )
        probes[ITEM_BASED] = apply_bloom_filter(candidates, "neighbor_id").selectExpr(
            "*", "0D AS center", "user_id AS rater_id", "neighbor_id AS rated_id"
        )
    if USER_BASED in neighbor_lists:
        rater_means = with_bloom_filter(
            ratings.user_means.selectExpr("user_id", "mean_rating AS center"),
            ratings.rows,
            *RATING_KEY,
        )
        similar_users = neighbor_lists[USER_BASED].selectExpr(
            "id AS user_id", *_LIST_COLUMNS
        )
        similar_users = lookup(
            similar_users,
            rater_means.withColumnRenamed("user_id", "neighbor_id"),
            "neighbor_id",
        )
        probes[USER_BASED] = apply_bloom_filter(
            lookup(pairs, similar_users, "user_id"), "movie_id"
        ).selectExpr("*", "neighbor_id AS rater_id", "movie_id AS rated_id")
    known_ratings = with_join_hint(
        ratings.rows.withColumnsRenamed({"user_id": "rater_id", "movie_id": "rated_id"})
    )
    return (
        union_with_label(probes, "model")
        .join(known_ratings, ["rater_id", "rated_id"])
        .drop("rater_id", "rated_id")
    )


def estimate_ratings(
    pairs: DataFrame,
    ratings: CurrentRatings,
    neighbor_lists: Mapping[str, DataFrame],
    baseline: bool = False,
    k_values: Sequence[int] = (),
) -> DataFrame:
    """Estimate a rating for each of the distinct `pairs` from its neighbours, without fallback or clamping.

    Returns one row per pair and `model` and, if `k_values` is given, per `k`, the number of top neighbours used.
    `estimate` is null if there are no neighbour ratings or all their weights are zero; `n_support` counts the
    neighbours with a rating. `n_ratings` and `mean_rating` are statistics of the user.
    """
    ratings, neighbor_lists = prefilter_for_users(pairs, ratings, neighbor_lists)
    ratings = ratings.stored()
    pairs = ensure_parallelism(pairs.select(*RATING_KEY))
    models = [BASELINE, *neighbor_lists] if baseline else list(neighbor_lists)
    # One placeholder row per pair and model carries the user's mean and preserves pairs with no neighbour ratings.
    placeholders = lookup(pairs, ratings.user_means, "user_id", "left").select(
        "*", explode(lit(models)).alias("model"), expr("0 AS neighbor_rank")
    )
    contributions = union_all(
        [join_neighbor_ratings(pairs, ratings, neighbor_lists), placeholders]
    )
    group_keys = [*RATING_KEY, "model"]
    if k_values:
        contributions = repartition_by_size(
            contributions,
            RATING_KEY,
            estimate_size_bytes(pairs) * len(models) * len(k_values),
        )
        contributions = contributions.withColumn(
            "k", explode(lit(list(k_values)))
        ).filter("neighbor_rank <= k")
        group_keys.append("k")
    offset_expr = f"IF(model = '{USER_BASED}', coalesce(max(mean_rating), 0), 0)"
    return contributions.groupBy(*group_keys).agg(
        expr(
            f"{offset_expr} + try_divide(sum(similarity * (rating - center)), sum(abs(similarity))) AS estimate"
        ),
        expr("int(count(similarity)) AS n_support"),
        expr("coalesce(max(n_ratings), 0) AS n_ratings"),
        expr("max(mean_rating) AS mean_rating"),
    )


def serving_fallback(method: str, global_mean: Column) -> Column:
    """Return the serving prediction for pairs with no estimate, using the user's `mean_rating` if available."""
    if method == ITEM_BASED:
        return expr(f"coalesce(mean_rating, {SERVING_DEFAULT_STARS}D)")
    return coalesce(expr("nullif(mean_rating, 0)"), global_mean)


def predict_for_serving(
    pairs: DataFrame,
    ratings: CurrentRatings,
    neighbor_lists: Mapping[str, DataFrame],
    baseline: bool = False,
    k_values: Sequence[int] = (),
) -> DataFrame:
    """Extend `estimate_ratings` with the serving `prediction`, clamped to the rating scale, and `used_fallback`.

    If `baseline` is set, an additional model always predicts the global mean.
    """
    ratings = ratings.stored()
    global_mean = ratings.overall.select("global_mean").scalar()
    prediction = global_mean if baseline else lit(None)
    for method in neighbor_lists:
        clamped = clamp_rating(
            coalesce("estimate", serving_fallback(method, global_mean))
        )
        prediction = when(expr(f"model = '{method}'"), clamped).otherwise(prediction)
    return estimate_ratings(
        pairs, ratings, neighbor_lists, baseline, k_values
    ).withColumns(
        {
            "prediction": prediction,
            "used_fallback": expr(f"estimate IS NULL AND model != '{BASELINE}'"),
        }
    )


def pivot_by_model(
    predictions: DataFrame, models: Sequence[str], *columns: str
) -> DataFrame:
    """Pivot to one row per pair, with a `<model>_<column>` column for each model and column."""
    return predictions.groupBy(*RATING_KEY).agg(
        *(
            expr(f"max({column}) FILTER (WHERE model = '{model}') AS {model}_{column}")
            for column in columns
            for model in models
        )
    )


def half_star_predictions(
    pairs: DataFrame,
    ratings: CurrentRatings,
    neighbor_lists: Mapping[str, DataFrame],
    overall_mean: DataFrame,
) -> DataFrame:
    """Return the evaluator's predictions per pair: the unclamped `<method>_raw` and the half-star `<method>_stars`.

    If there is no estimate, the raw value falls back to the user's mean. For an unknown user it is null, and
    the half-star rating falls back to the `global_mean` in the single-row `overall_mean`.
    """
    raw_prediction = expr(f"round(coalesce(estimate, mean_rating), {DECIMALS})")
    pivoted = pivot_by_model(
        estimate_ratings(pairs, ratings, neighbor_lists).withColumn(
            "raw", raw_prediction
        ),
        list(neighbor_lists),
        "raw",
    )
    global_mean = overall_mean.selectExpr(f"round(global_mean, {DECIMALS})").scalar()
    return pivoted.withColumns(
        {
            f"{method}_stars": to_half_star_rating(
                coalesce(f"{method}_raw", global_mean)
            )
            for method in neighbor_lists
        }
    )
