"""Range-partitions the known movie ids into tiers of growing size, so the n smallest can be read without a full scan.

Filling a recommendation list with fallback candidates requires the smallest ids, about as many as the user has rated
and scored movies. The tiers containing them hold fewer than `TIER_GROWTH_FACTOR` times that many ids. A new movie is
assigned to the tier whose range contains its id, and known movies are never removed, so the tier boundaries stay valid
without renumbering.
"""

from bisect import bisect_left
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelkin.operators.ranking import rank_within_groups

FIRST_TIER_SIZE = 1024
TIER_GROWTH_FACTOR = 4


class Tiers(NamedTuple):
    """Tier boundaries over the known movie ids.

    `fences[t]` is the inclusive upper bound of tier t, and at least `reaches[t]` ids are less than or equal to it.
    The last tier is unbounded.
    """

    fences: list[int]
    reaches: list[int]

    @classmethod
    def of(cls, known_movies: DataFrame) -> "Tiers":
        """Compute the tiers from materialized, distinct `movie_id` values. Collects one id per tier to the driver."""
        n_known = known_movies.count()
        sizes = (FIRST_TIER_SIZE * TIER_GROWTH_FACTOR**tier for tier in count())
        boundary_ranks = list(takewhile(lambda size: size < n_known, sizes))
        if not boundary_ranks:
            return cls([], [])
        boundaries = rank_within_groups(
            known_movies.select("movie_id"), [], ["movie_id"]
        ).filter(col("rank").isin(boundary_ranks))
        return cls(sorted(row.movie_id for row in boundaries.collect()), boundary_ranks)

    def placed(self, movies: DataFrame) -> DataFrame:
        """Return the `tier` of each `movie_id`."""
        tier_expr = " + ".join(
            ["0L", *(f"int(movie_id > {upper_bound}L)" for upper_bound in self.fences)]
        )
        return movies.selectExpr(f"{tier_expr} AS tier", "movie_id")

    def holding(self, n_ids: int) -> range:
        """Return the tiers that together contain the `n_ids` smallest ids."""
        return range(bisect_left(self.reaches, n_ids) + 1)
