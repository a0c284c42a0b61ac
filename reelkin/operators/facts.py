"""Table-level statistics for top-N recommendations. Persisting them avoids table scans at request time."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.operators.ratings import CurrentRatings
from reelkin.session import run_concurrently, run_per_key
from reelkin.settings import ITEM_BASED

# Number of smallest movie ids to try as fillers before falling back to a deeper search for a user's list.
HEAD_SIZE = 256


@dataclass(frozen=True)
class TableFacts:
    """`head` holds the smallest of the `n_known` movie ids. `most_offers` bounds candidates per source, by method."""

    n_ratings: int
    global_mean: float
    n_known: int
    head: list[int]
    most_offers: dict[str, int]

    @classmethod
    def of(
        cls,
        ratings: CurrentRatings,
        known_movies: DataFrame,
        neighbors: Mapping[str, DataFrame],
        head_size: int = HEAD_SIZE,
    ) -> "TableFacts":
        """Compute statistics from the stored ratings, known movies and ranked neighbour lists."""
        spark = known_movies.sparkSession
        (n_ratings, global_mean), n_known, head, max_offers = run_concurrently(
            spark,
            ratings.overall.first,
            known_movies.count,
            lambda: collect_smallest_ids(known_movies, head_size),
            lambda: run_per_key(
                spark,
                neighbors,
                lambda method: most_offers(
                    method, neighbors[method], ratings.user_means
                ),
            ),
        )
        return cls(n_ratings, global_mean, n_known, head, max_offers)


def collect_smallest_ids(movies: DataFrame, n_ids: int = HEAD_SIZE) -> list[int]:
    return [
        row.movie_id
        for row in movies.select("movie_id").orderBy("movie_id").limit(n_ids).collect()
    ]


def estimate_offer_counts(
    method: str, neighbors: DataFrame, user_means: DataFrame
) -> DataFrame:
    """Return an upper bound (`n_offers`) on the number of candidate movies each `neighbor_id` contributes."""
    if method == ITEM_BASED:
        return neighbors.groupBy("neighbor_id").agg(expr("count(*) AS n_offers"))
    return user_means.selectExpr("user_id AS neighbor_id", "n_ratings AS n_offers")


def most_offers(method: str, neighbors: DataFrame, user_means: DataFrame) -> int:
    return (
        estimate_offer_counts(method, neighbors, user_means)
        .selectExpr("coalesce(max(n_offers), 0)")
        .first()[0]
    )
