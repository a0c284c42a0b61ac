"""Rating predictions for the holdout set, based on the stored neighbors."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import predict
from reelkin.operators.evaluate import with_predictions
from reelkin.operators.ratings import (
    RATING_KEY,
    distinct_pairs,
    evaluator_mean,
    filter_usable_ratings,
)
from reelkin.queries.inputs import InputTables
from reelkin.settings import BASELINE, ITEM_BASED, METHODS, USER_BASED


def _predict(inputs: InputTables, method: str) -> DataFrame:
    pairs = distinct_pairs(inputs["holdout_ratings"])
    predictions = predict.predict_for_serving(
        pairs, inputs.current_ratings(), inputs.stored_lists(method)
    )
    return predictions.select(*RATING_KEY, "prediction", "n_support", "used_fallback")


def predict_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each holdout pair from the user's ratings of similar movies."""
    return _predict(InputTables(spark, data_dir), ITEM_BASED)


def predict_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each holdout pair from the mean-centered ratings of similar users."""
    return _predict(InputTables(spark, data_dir), USER_BASED)


def predict_half_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluator's predictions for each holdout pair, both raw (unclamped) and rounded to half stars."""
    inputs = InputTables(spark, data_dir)
    return predict.half_star_predictions(
        distinct_pairs(inputs["holdout_ratings"]),
        inputs.current_ratings(),
        inputs.stored_lists(),
        evaluator_mean(inputs["ratings"]),
    )


def score_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each usable holdout row with the baseline and both serving predictors."""
    inputs = InputTables(spark, data_dir)
    holdout_df = filter_usable_ratings(inputs["holdout_ratings"]).select(
        *RATING_KEY, "rating"
    )
    predictions = predict.predict_for_serving(
        distinct_pairs(holdout_df),
        inputs.current_ratings(),
        inputs.stored_lists(),
        baseline=True,
    )
    return with_predictions(
        holdout_df,
        predict.pivot_by_model(predictions, [BASELINE, *METHODS], "prediction"),
    )
