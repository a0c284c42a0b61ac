"""Command-line interface with one subcommand per job, plus `query` for predefined analyses."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkin.errors import ReelkinError
from reelkin.operators.frames import create_literal_df
from reelkin.operators.neighbors import filter_valid_vectors
from reelkin.operators.tuning import compare_search_settings
from reelkin.plans import (
    audit,
    dashboards,
    database,
    erasure,
    holdout,
    merge,
    model,
    rebuild,
    serving,
    user_lookup,
)
from reelkin.queries import (
    deliveries,
    evaluation,
    factors,
    neighbors,
    predictions,
    quality,
    ratings,
    recommendations,
    streams,
    users,
)
from reelkin.session import build_session
from reelkin.settings import (
    DEFAULT_FACTORS,
    MIN_OVERLAP,
    N_NEIGHBORS,
    N_SIMILAR_USERS,
    SEED,
    SIDES,
    TARGET_RECALL,
    TOP_N,
    TRAIN_FRACTION,
    FactorSettings,
    SearchSettings,
)
from reelkin.sources.warehouse import Warehouse
from reelkin.streaming.logins import start_login_answers
from reelkin.streaming.monitoring import start_daily_errors, start_half_star_errors
from reelkin.streaming.ratings import (
    start_current_ratings,
    start_model_refresh,
    start_rating_ingest,
)
from reelkin.streaming.runner import Arrivals

_MODULES = (
    deliveries,
    evaluation,
    factors,
    neighbors,
    predictions,
    quality,
    ratings,
    recommendations,
    streams,
    users,
)
QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _id_or_path(text: str) -> int | str:
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else text


# Shared argument definitions. Subcommands reference them as `name` (positional) or `--name` (optional).
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "warehouse": {"help": "folder of the published tables"},
    "experiment": {"help": "folder of a holdout experiment"},
    "output": {"help": "folder to publish the results in"},
    "movies": {"help": "movie CSV file, folder or pattern"},
    "ratings": {"help": "rating CSV file, folder or pattern"},
    "train": {"help": "training CSV files, if not the experiment's own"},
    "test": {"help": "test CSV files, if not the experiment's own"},
    "requests": {
        "type": _id_or_path,
        "help": "a user id, or a Parquet table of login requests",
    },
    "users": {
        "type": _id_or_path,
        "nargs": "+",
        "help": "two user ids, or a Parquet table of user_a and user_b",
    },
    "erased": {
        "type": _id_or_path,
        "nargs": "+",
        "help": "user ids, or a Parquet table with a column user_id",
    },
    "store": {"help": "folder of the precomputed login answers"},
    "user": {"help": "a user id, as typed"},
    "arrivals": {"help": "folder in which new files arrive"},
    "side": {"choices": SIDES},
    "table": {"help": "name of a table in the warehouse"},
    "keys": {
        "type": int,
        "nargs": "+",
        "help": "read only the rows of these ids, from their buckets",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of the analyses listed below",
    },
    "strict": {"action": "store_true", "help": "fail if any line is rejected"},
    "means": {"action": "store_true", "help": "maintain the users' means too"},
    "factors": {
        "type": int,
        "default": DEFAULT_FACTORS.n_factors,
        "help": "length of the vectors",
    },
    "penalty": {
        "type": float,
        "default": DEFAULT_FACTORS.penalty,
        "help": "weight of the regularisation",
    },
    "rounds": {
        "type": int,
        "default": DEFAULT_FACTORS.n_rounds,
        "help": "passes of alternating least squares",
    },
    "seed": {"type": int, "default": SEED},
    "neighbors": {
        "type": int,
        "default": N_NEIGHBORS,
        "help": "neighbours per movie or user",
    },
    "recall": {
        "type": float,
        "default": TARGET_RECALL,
        "help": "share of true neighbours to find; 1 is exact",
    },
    "cell-size": {"type": int, "help": "mean number of vectors per search cell"},
    "probes": {
        "type": int,
        "help": "cells to search per vector, instead of as many as the recall needs",
    },
    "min-growth": {
        "type": float,
        "default": 0.0,
        "help": "retrain once the ratings have grown by this share",
    },
    "sample": {"type": int, "help": "measure this many random ids instead of all"},
    "top-n": {"type": int, "default": TOP_N, "help": "length of a recommendation list"},
    "similar-users": {
        "type": int,
        "default": N_SIMILAR_USERS,
        "help": "similar users to show",
    },
    "min-overlap": {
        "type": int,
        "default": MIN_OVERLAP,
        "help": "shared movies that a correlation needs",
    },
    "shared": {"type": int, "help": "shared movies to list per pair, instead of all"},
    "train-share": {"type": float, "default": TRAIN_FRACTION},
    "interval": {"help": "keep running and look for files this often, e.g. '1 minute'"},
    "files-per-batch": {"type": int},
    "feed": {
        "help": "name of a further feed, which keeps its own record of the files that it has taken"
    },
    "save": {
        "help": "write the result to this new Parquet folder instead of printing its first rows"
    },
}
_FACTOR_OPTIONS = "--factors --penalty --rounds --seed"
_SEARCH_OPTIONS = "--neighbors --recall --cell-size --probes"
_STREAM_OPTIONS = "arrivals --interval --files-per-batch --feed"


def _build_factor_settings(args: argparse.Namespace) -> FactorSettings:
    return FactorSettings(args.factors, args.penalty, args.rounds, args.seed)


def _build_search_settings(args: argparse.Namespace) -> SearchSettings:
    return SearchSettings(args.neighbors, args.recall, args.cell_size, args.probes)


def _build_stream_source(args: argparse.Namespace) -> Arrivals:
    return Arrivals(args.arrivals, args.files_per_batch, args.interval, args.feed)


def _tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    vectors = filter_valid_vectors(
        Warehouse(spark, args.warehouse).read(f"{args.side}_vectors"), args.factors
    )
    cell_sizes = [args.cell_size] if args.cell_size else []
    return compare_search_settings(
        vectors, SearchSettings(args.neighbors, args.recall), cell_sizes, args.sample
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.users:
        case [int(user_a), int(user_b)]:
            pairs = (user_a, user_b)
        case [str(path)]:
            pairs = spark.read.parquet(path)
        case _:
            raise ValueError("give two user ids or one table of pairs")
    return dashboards.compare_users(
        spark, args.warehouse, pairs, args.min_overlap, args.shared
    )


def _table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    if args.keys:
        return warehouse.read_keys(
            args.table, create_literal_df(spark, list(zip(args.keys)), "id bigint")
        )
    return warehouse.read(args.table)


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.erased:
        case [str(path)]:
            user_ids_df = spark.read.parquet(path)
        case user_ids if all(isinstance(user_id, int) for user_id in user_ids):
            user_ids_df = create_literal_df(
                spark, list(zip(user_ids)), "user_id bigint"
            )
        case _:
            raise ValueError("give user ids or one table of them")
    return erasure.erase_users(
        spark, args.warehouse, user_ids_df, args.output, args.factors
    )


def _look_up(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | list[tuple[str, DataFrame]]:
    response = user_lookup.look_up_user(spark, args.store, args.user)
    if response.error:
        raise ValueError(response.error)
    return response.rows if args.save else list(response.panels().items())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the selected job as `run(spark, args)`."""
    parser = argparse.ArgumentParser(
        prog="reelkin", description="Neighbourhood movie recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str,
        help_text: str,
        arg_names: str,
        run: Callable[[SparkSession, argparse.Namespace], Any],
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name.lstrip("-")])
        subparser.set_defaults(run=run, save=None)

    add(
        "rebuild",
        "run everything from raw files to recommendations, resuming after a stop",
        f"warehouse movies ratings {_FACTOR_OPTIONS} {_SEARCH_OPTIONS} --top-n --strict",
        lambda spark, a: rebuild.rebuild(
            spark,
            a.warehouse,
            a.movies,
            a.ratings,
            _build_factor_settings(a),
            _build_search_settings(a),
            a.top_n,
            a.strict,
        ),
    )
    add(
        "load",
        "replace the movies, genres and ratings tables from CSV files",
        "warehouse --movies --ratings --strict",
        lambda spark, a: database.load_database(
            spark, a.warehouse, a.movies, a.ratings, a.strict
        ),
    )
    add(
        "check",
        "list the lines that a load would reject",
        "output --movies --ratings",
        lambda spark, a: database.check_deliveries(
            spark, a.output, a.movies, a.ratings
        ),
    )
    add(
        "build-neighbors",
        "learn vectors and replace both neighbour tables",
        f"warehouse --ratings {_FACTOR_OPTIONS} {_SEARCH_OPTIONS}",
        lambda spark, a: model.build_neighbors(
            spark,
            a.warehouse,
            a.ratings,
            _build_factor_settings(a),
            _build_search_settings(a),
        ),
    )
    add(
        "train",
        "learn vectors from the ratings table",
        f"warehouse {_FACTOR_OPTIONS}",
        lambda spark, a: model.train_vectors(
            spark, a.warehouse, _build_factor_settings(a)
        ),
    )
    add(
        "refit",
        "retrain, starting from the stored movie vectors",
        f"warehouse {_FACTOR_OPTIONS}",
        lambda spark, a: model.refit_vectors(
            spark, a.warehouse, _build_factor_settings(a)
        ),
    )
    add(
        "search",
        "replace one neighbour table from the stored vectors",
        f"warehouse side {_SEARCH_OPTIONS} --factors",
        lambda spark, a: model.search_neighbors(
            spark, a.warehouse, a.side, _build_search_settings(a), a.factors
        ),
    )
    add(
        "refresh-neighbors",
        "rescore stored pairs and add the missing lists",
        f"warehouse side {_SEARCH_OPTIONS} --factors",
        lambda spark, a: model.refresh_neighbors(
            spark, a.warehouse, a.side, _build_search_settings(a), a.factors
        ),
    )
    add(
        "tune",
        "measure recall against search cost, to choose --cell-size and --probes",
        "warehouse side --neighbors --recall --cell-size --factors --sample --save",
        _tune,
    )
    add(
        "audit",
        "check both neighbour tables",
        "warehouse --neighbors",
        lambda spark, a: audit.audit_neighbors(spark, a.warehouse, a.neighbors),
    )
    add(
        "split",
        "split rating files per user into training and test files",
        "ratings experiment --train-share --seed --strict",
        lambda spark, a: holdout.split_files(
            spark, a.ratings, a.experiment, a.train_share, a.seed, a.strict
        ),
    )
    add(
        "evaluate",
        "learn from an experiment's training files, or a fresh split of a warehouse, and report RMSE and MAE",
        f"experiment --warehouse --train-share {_FACTOR_OPTIONS} {_SEARCH_OPTIONS} --save",
        lambda spark, a: holdout.train_and_evaluate(
            spark,
            a.experiment,
            a.warehouse,
            a.train_share,
            a.seed,
            _build_factor_settings(a),
            _build_search_settings(a),
        ),
    )
    add(
        "evaluate-stars",
        "report the mean absolute error after rounding to half stars",
        "experiment --train --test --neighbors --save",
        lambda spark, a: holdout.evaluate_half_stars(
            spark, a.experiment, a.train, a.test, a.neighbors
        ),
    )
    add(
        "prepare",
        "publish the tables from which requests are answered by key",
        "warehouse",
        lambda spark, a: serving.prepare_serving(spark, a.warehouse),
    )
    add(
        "recommend",
        "publish both lists for every user",
        "warehouse --top-n --neighbors",
        lambda spark, a: serving.publish_recommendations(
            spark, a.warehouse, a.top_n, a.neighbors
        ),
    )
    add(
        "dashboards",
        "write the four panels of every requested user",
        "warehouse requests output --top-n --neighbors --similar-users --min-overlap",
        lambda spark, a: dashboards.serve_dashboards(
            spark,
            a.warehouse,
            a.requests,
            a.output,
            a.top_n,
            a.neighbors,
            a.similar_users,
            a.min_overlap,
        ),
    )
    add(
        "publish-lookup",
        "precompute every user's four panels into a store that is read by user id",
        "warehouse store --top-n --neighbors --similar-users --min-overlap",
        lambda spark, a: user_lookup.publish_user_lookup(
            spark,
            a.warehouse,
            a.store,
            a.top_n,
            a.neighbors,
            a.similar_users,
            a.min_overlap,
        ),
    )
    add(
        "lookup", "show one user's panels from the store", "store user --save", _look_up
    )
    add(
        "erase",
        "write the warehouse anew without some users",
        "warehouse output erased --factors",
        _erase,
    )
    add(
        "compare",
        "list the shared movies and the correlation of any two users",
        "warehouse users --min-overlap --shared --save",
        _compare,
    )
    add(
        "merge-movies",
        "upsert delivered movies into the catalogue",
        "warehouse movies",
        lambda spark, a: merge.merge_catalog(spark, a.warehouse, a.movies),
    )
    add(
        "merge-ratings",
        "add delivered ratings to the history and the current ratings",
        "warehouse ratings",
        lambda spark, a: merge.merge_ratings(spark, a.warehouse, a.ratings),
    )
    add(
        "merge-retrain",
        "merge delivered ratings and learn new vectors and neighbours",
        f"warehouse ratings {_FACTOR_OPTIONS} {_SEARCH_OPTIONS}",
        lambda spark, a: merge.merge_and_retrain(
            spark,
            a.warehouse,
            a.ratings,
            _build_factor_settings(a),
            _build_search_settings(a),
        ),
    )
    add(
        "refresh",
        "merge delivered ratings and replace the lists that depend on them",
        "warehouse ratings --top-n --neighbors",
        lambda spark, a: merge.refresh_recommendations(
            spark, a.warehouse, a.ratings, a.top_n, a.neighbors
        ),
    )
    add(
        "stream-ingest",
        "append arriving CSV files to the ratings table",
        f"warehouse {_STREAM_OPTIONS}",
        lambda spark, a: start_rating_ingest(
            spark, a.warehouse, _build_stream_source(a)
        ),
    )
    add(
        "stream-model",
        "ingest arriving CSV files and keep retraining vectors and neighbours",
        f"warehouse {_STREAM_OPTIONS} {_FACTOR_OPTIONS} {_SEARCH_OPTIONS} --min-growth",
        lambda spark, a: start_model_refresh(
            spark,
            a.warehouse,
            _build_stream_source(a),
            _build_factor_settings(a),
            _build_search_settings(a),
            a.min_growth,
        ),
    )
    add(
        "stream-ratings",
        "add arriving Parquet ratings to the history and the current ratings",
        f"warehouse {_STREAM_OPTIONS} --means",
        lambda spark, a: start_current_ratings(
            spark, a.warehouse, _build_stream_source(a), a.means
        ),
    )
    add(
        "stream-star-errors",
        "keep the half-star errors over arriving test ratings",
        f"warehouse output {_STREAM_OPTIONS}",
        lambda spark, a: start_half_star_errors(
            spark, a.warehouse, a.output, _build_stream_source(a)
        ),
    )
    add(
        "stream-daily-errors",
        "keep the errors per day over arriving test ratings",
        f"warehouse output {_STREAM_OPTIONS}",
        lambda spark, a: start_daily_errors(
            spark, a.warehouse, a.output, _build_stream_source(a)
        ),
    )
    add(
        "stream-logins",
        "answer arriving login requests",
        f"warehouse output {_STREAM_OPTIONS} --top-n",
        lambda spark, a: start_login_answers(
            spark, a.warehouse, a.output, _build_stream_source(a), a.top_n
        ),
    )
    add(
        "table",
        "show or export a published table, or some of its keys",
        "warehouse table --keys --save",
        _table,
    )
    add(
        "unused",
        "list the folders that the newest version no longer needs",
        "warehouse",
        lambda spark, a: "\n".join(Warehouse(spark, a.warehouse).unused_folders()),
    )
    add(
        "query",
        "run a ready-made analysis, which changes nothing",
        "name warehouse --save",
        lambda spark, a: QUERIES[a.name](spark, a.warehouse),
    )
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in sorted(QUERIES.items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    try:
        _output_result(
            args.run(SparkSession.getActiveSession() or build_session(), args),
            args.save,
        )
    except (ReelkinError, ValueError) as error:
        print(f"reelkin: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(result: Any, save_path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, list):
        for title, panel_df in result:
            print(title)
            _output_result(panel_df, None)
    elif isinstance(result, dict):
        print(
            ", ".join(
                f"{vectors.count()} {side} vectors" for side, vectors in result.items()
            )
        )
    else:
        print(result)
