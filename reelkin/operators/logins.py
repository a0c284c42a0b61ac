"""Validate login requests, resolving each entered user id to a valid id or an error message."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from reelkin.functions.cells import parse_integer
from reelkin.operators.ratings import filter_usable_ratings

# User-facing error messages, in the order in which their conditions are checked.
MISSING_ID_ERROR = "Missing user_id"
NON_INTEGER_ID_ERROR = "User ID must be an integer."
NEGATIVE_ID_ERROR = "User ID must be >= 0."
NOT_READY_ERROR = "Dataset still loading. Please wait for initial loading to finish."


def can_serve(movies: DataFrame, ratings: DataFrame) -> bool:
    """Return whether there is a catalogue and at least one usable rating. Serving does not require neighbours."""
    return not (movies.isEmpty() or filter_usable_ratings(ratings).isEmpty())


def validate_requests(requests: DataFrame, is_ready: bool = True) -> DataFrame:
    """Return one row per request, with retries deduplicated, holding either a `user_id` or an `error`.

    A user without ratings is valid. If `is_ready` is false, even well-formed requests are rejected.
    """
    error = (
        when(expr("user_text IS NULL"), MISSING_ID_ERROR)
        .when(expr("number IS NULL"), NON_INTEGER_ID_ERROR)
        .when(expr("number < 0"), NEGATIVE_ID_ERROR)
        .otherwise(None if is_ready else NOT_READY_ERROR)
    )
    return (
        requests.withColumn("number", parse_integer("user_text"))
        .withColumn("error", error)
        .selectExpr("request_id", "IF(error IS NULL, number, NULL) AS user_id", "error")
        .distinct()
    )


def get_valid_users(validated_requests: DataFrame) -> DataFrame:
    """Return each distinct `user_id` that has a valid request."""
    return validated_requests.filter("user_id IS NOT NULL").select("user_id").distinct()
