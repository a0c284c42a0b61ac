"""Input tables shared by most queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.logins import get_valid_users, validate_requests
from reelkin.operators.neighbors import rank_neighbors, filter_valid_vectors
from reelkin.operators.passes import run_sequentially_if_large
from reelkin.operators.ratings import CurrentRatings
from reelkin.operators.search import find_nearest_neighbors
from reelkin.settings import EXACT_SEARCH, METHODS, N_NEIGHBORS, SIDE_BY_METHOD, USER
from reelkin.sources.scratch import materialize, materialize_job
from reelkin.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input that jobs read by path: an ingest batch, requests or streaming rows."""
    return f"{data_dir}/{name}.parquet"


class InputTables:
    """Reads tables from a data directory in the form the operators expect."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = Warehouse(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables.read(name)

    def current_ratings(self) -> CurrentRatings:
        """Load the `current_ratings` table if it exists, otherwise derive it from the rating history."""
        if self.tables.has("current_ratings"):
            return CurrentRatings.of(
                self["current_ratings"], self.tables.is_plain("current_ratings")
            )
        return CurrentRatings.from_history(self["ratings"])

    def stored_lists(self, *methods: str, k: int = N_NEIGHBORS) -> dict[str, DataFrame]:
        """Return the top `k` stored neighbors per ID for each given method (both by default)."""
        return {
            method: rank_neighbors(self[f"{SIDE_BY_METHOD[method]}_neighbors"], k)
            for method in methods or METHODS
        }

    def vectors(self, side: str) -> DataFrame:
        """Return the valid stored vectors for one side (movie or user)."""
        return filter_valid_vectors(self[f"{side}_vectors"])

    def fresh_lists(self) -> dict[str, DataFrame]:
        """Recompute and materialize ranked neighbors for both methods by exact search over the stored vectors."""

        def compute_neighbors(method: str) -> DataFrame:
            return rank_neighbors(
                materialize(
                    find_nearest_neighbors(
                        self.vectors(SIDE_BY_METHOD[method]), EXACT_SEARCH
                    )
                )
            )

        jobs = (
            partial(
                materialize_job, self.tables.spark, partial(compute_neighbors, method)
            )
            for method in METHODS
        )
        return dict(
            zip(
                METHODS,
                run_sequentially_if_large(self[f"{USER}_vectors"], *jobs),
                strict=True,
            )
        )

    def requested_users(self) -> DataFrame:
        """Return the distinct users with a valid login request."""
        return get_valid_users(validate_requests(self["login_requests"]))
