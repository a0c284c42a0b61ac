"""Streaming job that responds to login requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators.joins import lookup
from reelkin.operators.logins import get_valid_users, validate_requests
from reelkin.plans.serving import ServingTables
from reelkin.settings import METHODS, TOP_N
from reelkin.sources import schemas
from reelkin.sources.scratch import materialize
from reelkin.sources.warehouse import Transaction
from reelkin.streaming.runner import Arrivals, start_stream


def start_login_answers(
    spark: SparkSession,
    warehouse_path: str,
    output_path: str,
    arrivals: Arrivals,
    top_n: int = TOP_N,
) -> StreamingQuery:
    """Append one row per request to `login_answers`, with an error message or both methods' recommended movie ids.

    Retries are deduplicated by `request_id`, however late they arrive. The model is pinned to the version published at
    stream start, and a small micro-batch reads only the buckets it needs.
    """
    tables = ServingTables.for_stream(spark, warehouse_path, prepare_now=True)
    model_ready = tables.is_ready()

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        requests = validate_requests(batch_df, model_ready)
        if txn.has("login_answers"):
            existing_responses = txn.read_keys(
                "login_answers", requests.select("request_id")
            )
            requests = requests.join(
                existing_responses.select("request_id"), "request_id", "left_anti"
            )
        requests = materialize(requests)
        users = materialize(get_valid_users(requests))
        recommendations = tables.for_users(users).recommender(top_n).top_movies(users)
        txn.append("login_answers", _build_responses(requests, recommendations))

    stream = arrivals.rows(spark, schemas.LOGIN_REQUESTS).select(
        "request_id", "user_text"
    )
    return start_stream("login_answers", stream, output_path, process_batch, arrivals)


def _build_responses(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    ids_expr = "sort_array(collect_list(struct(rank, movie_id)) FILTER (WHERE method = '{0}')).movie_id AS {0}_ids"
    ids_by_user = recommendations.groupBy("user_id").agg(
        *(expr(ids_expr.format(method)) for method in METHODS)
    )
    return lookup(requests, ids_by_user, "user_id", "left").selectExpr(
        "request_id",
        "user_id",
        "error",
        *(
            f"IF(error IS NULL, coalesce({method}_ids, array()), NULL) AS {method}_movie_ids"
            for method in METHODS
        ),
    )
