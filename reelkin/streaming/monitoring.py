"""Streaming jobs that evaluate the predictors on incoming holdout ratings, using the model published at stream start.

A small micro-batch reads only the buckets for its users, their neighbours and its movies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkin.operators import evaluate
from reelkin.operators.frames import sum_by_keys
from reelkin.operators.ratings import evaluator_mean
from reelkin.plans.serving import ServingTables
from reelkin.session import run_concurrently
from reelkin.sources import schemas
from reelkin.sources.scratch import materialize
from reelkin.sources.warehouse import Transaction, Warehouse
from reelkin.streaming.runner import Arrivals, start_stream

_SECONDS_PER_DAY = 86_400


def start_half_star_errors(
    spark: SparkSession, warehouse_path: str, output_path: str, arrivals: Arrivals
) -> StreamingQuery:
    """Maintain running error totals and means over all holdout ratings in the single-row `half_star_errors` table."""
    tables, global_mean = run_concurrently(
        spark,
        lambda: ServingTables.for_stream(spark, warehouse_path),
        lambda: materialize(
            evaluator_mean(Warehouse(spark, warehouse_path).read_or_empty("ratings"))
        ),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        sums = evaluate.half_star_error_sums(
            evaluate.half_star_rows(batch_df, *tables.for_pairs(batch_df), global_mean)
        )
        totals = _add_stored_totals(txn, "half_star_errors", sums)
        txn.replace("half_star_errors", evaluate.with_half_star_maes(totals))

    stream = arrivals.rows(spark, schemas.HOLDOUT_RATINGS)
    return start_stream(
        "half_star_errors", stream, output_path, process_batch, arrivals
    )


def start_daily_errors(
    spark: SparkSession, warehouse_path: str, output_path: str, arrivals: Arrivals
) -> StreamingQuery:
    """Maintain error metrics and fallback usage in `daily_errors`, per model and event-time `epoch_day`.

    A late rating updates the day it belongs to, however old that day is. Ratings without a timestamp are dropped.
    """
    tables = ServingTables.for_stream(spark, warehouse_path)
    group_keys = ("model", "epoch_day")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        dated_df = batch_df.filter("rated_at > 0").selectExpr(
            "*", f"rated_at div {_SECONDS_PER_DAY} AS epoch_day"
        )
        sums = evaluate.error_sums(
            evaluate.scored_rows(dated_df, *tables.for_pairs(dated_df)), *group_keys
        )
        totals = _add_stored_totals(txn, "daily_errors", sums, *group_keys)
        txn.replace("daily_errors", evaluate.with_error_means(totals))

    stream = arrivals.rows(spark, schemas.HOLDOUT_RATINGS)
    return start_stream("daily_errors", stream, output_path, process_batch, arrivals)


def _add_stored_totals(
    txn: Transaction, name: str, sums: DataFrame, *keys: str
) -> DataFrame:
    """Add a batch's sums to the running totals from earlier batches."""
    return (
        sum_by_keys(sums.union(txn.read(name).select(*sums.columns)), *keys)
        if txn.has(name)
        else sums
    )
