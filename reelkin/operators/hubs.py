"""Exact top-N lists for users who depend on hubs, using a threshold algorithm (Fagin, Lotem and Naor, 2001).

A hub is a neighbour who has rated very many movies, or a rated movie that appears in very many neighbour lists. Joining
all its *offers* (contributions to movie scores) to all its *followers* (the users who depend on it) would produce a
huge cross product. Instead the offers are sorted once (`offer_trees`), and each follower gets *sorted access* to their
most promising blocks. Each movie found there is scored exactly by *random access* to all of the follower's hubs. The
current N-th entry of the list is the threshold that a block's upper bound must beat for the block to be expanded.

A movie's score is a weighted mean over the follower's trees, so in at least one tree its upper bound is no less than
that score. No movie that belongs in a list is therefore pruned, regardless of the signs of the similarities.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelkin.operators.joins import lookup, ensure_parallelism
from reelkin.operators.offer_trees import OfferTrees
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import RATING_KEY
from reelkin.settings import ITEM_BASED
from reelkin.sources.scratch import materialize

HUB_SIZE = 10_000
# With fewer followers than this, sorting a hub's offers costs more than joining them directly.
MIN_FOLLOWERS = 4
# Looking up one movie in a hub costs about as much as joining this many of its offers directly.
OFFERS_PER_QUESTION = 8
# At each level, this many of a tree's most promising blocks are scored to raise the threshold.
BLOCKS_PER_LEVEL = 4

LINK_KEY = ["user_id", "neighbor_id"]
SCORE_ORDER = "score DESC, movie_id"


def compute_source_loads(
    method: str, current_ratings: DataFrame, neighbor_lists: DataFrame
) -> DataFrame:
    """Return the offer count, follower count, their product `n_terms` and an `is_hub` flag for each `source_id`."""
    key = "movie_id" if method == ITEM_BASED else "user_id"
    rating_counts = current_ratings.groupBy(col(key).alias("source_id")).agg(
        expr("count(*) AS n_rated")
    )
    link_counts = (
        neighbor_lists.filter("similarity != 0")
        .groupBy(expr("neighbor_id AS source_id"))
        .count()
    )
    offers_col, followers_col = (
        ("count", "n_rated") if method == ITEM_BASED else ("n_rated", "count")
    )
    return rating_counts.join(link_counts, "source_id").selectExpr(
        "source_id",
        f"{offers_col} AS n_offers",
        f"{followers_col} AS n_followers",
        "double(n_rated) * count AS n_terms",
        f"{offers_col} > {HUB_SIZE} AND {followers_col} >= {MIN_FOLLOWERS} AS is_hub",
    )


def select_followed_hubs(
    sources: DataFrame,
    offer_counts: DataFrame,
    target_users: DataFrame,
    top_n: int,
    hub_size: int,
) -> DataFrame:
    """Return the `sources` that are hubs, for the users for whom lookups are cheaper than joining all hub offers.

    The `reach` smallest movie ids include `top_n` that are neither rated by the user nor offered by any of their
    sources. `largest_hub` is the user's hub with the most offers.
    """
    sized = materialize(lookup(sources, offer_counts, "neighbor_id"))
    followed = sized.filter(f"n_offers > {hub_size}").groupBy("neighbor_id").count()
    sized = lookup(sized, followed, "neighbor_id", "left").selectExpr(
        "*", f"nvl(count, 0) >= {MIN_FOLLOWERS} is_hub"
    )
    user_totals = sized.groupBy("user_id").agg(
        expr("avg(IF(is_hub, n_offers, NULL)) AS mean_hub"),
        expr("sum(IF(is_hub, 0, n_offers)) AS n_other_offers"),
        expr("sum(n_offers) AS n_all_offers"),
        expr(
            "max_by(neighbor_id, struct(n_offers, neighbor_id)) FILTER (WHERE is_hub) AS largest_hub"
        ),
    )
    followers = (
        user_totals.join(
            target_users.selectExpr("user_id", "nvl(n_ratings, 0) AS n_rated"),
            "user_id",
        )
        .filter(
            f"mean_hub > {hub_size} + {OFFERS_PER_QUESTION} * (n_other_offers + n_rated)"
        )
        .selectExpr(
            "user_id", "largest_hub", f"n_all_offers + n_rated + {top_n} AS reach"
        )
    )
    return sized.filter("is_hub").select(*sources.columns).join(followers, "user_id")


def lookup_hub_offers(
    method: str, candidates: DataFrame, hub_links: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the offers from the user's hubs for each (user, movie) pair in `candidates`.

    Each pair is joined to the neighbour list (the movie's or the user's) first, since that keeps the fan-out small.
    """
    if method == ITEM_BASED:
        return lookup(lookup(candidates, offers, "movie_id"), hub_links, LINK_KEY)
    return lookup(
        lookup(candidates, hub_links, "user_id"), offers, ["neighbor_id", "movie_id"]
    )


def complete_lists_by_threshold(
    trees: OfferTrees,
    seen: DataFrame,
    entries: DataFrame,
    score_pairs: Callable[[DataFrame], DataFrame],
    top_n: int,
) -> DataFrame:
    """Complete the top-N `entries` computed from the `seen` pairs, which are already rated or have other evidence.

    `score_pairs` takes distinct candidates (`user_id`, `movie_id`, `is_offered`) and returns each user's best entries.
    At each level, the movies in the best few blocks are scored, and blocks that cannot beat the new threshold are
    pruned. Finally, the remaining leaves are scored.
    """

    def score_blocks(blocks: DataFrame) -> None:
        nonlocal entries, seen
        candidates = (
            ensure_parallelism(blocks)
            .selectExpr("*", "inline(movies)")
            .filter(_beats_threshold("movie_id"))
        )
        deduplicated = candidates.groupBy(*RATING_KEY).agg(
            expr("any(is_offered) AS is_offered")
        )
        new_pairs = materialize(deduplicated.join(seen, RATING_KEY, "left_anti"))
        merged_entries = entries.unionByName(score_pairs(new_pairs)).drop("rank")
        entries = materialize(top_k(merged_entries, ["user_id"], SCORE_ORDER, top_n))
        seen = seen.union(new_pairs.select(*RATING_KEY))

    def with_thresholds(blocks: DataFrame) -> DataFrame:
        thresholds = entries.filter(f"rank = {top_n}").selectExpr(
            "user_id", "struct(score, movie_id) AS threshold"
        )
        return lookup(blocks.drop("threshold"), thresholds, "user_id", "left")

    entries = materialize(entries)
    frontier = materialize(with_thresholds(trees.roots))
    for depth in range(trees.height):
        blocks = materialize(
            trees.children(ensure_parallelism(frontier), depth).filter(
                _beats_threshold("first_id")
            )
        )
        score_blocks(
            top_k(
                blocks, ["user_id", "tree"], "promise DESC, first_id", BLOCKS_PER_LEVEL
            )
        )
        frontier = materialize(
            with_thresholds(blocks).filter(_beats_threshold("first_id"))
        )
    score_blocks(frontier)
    return entries


def _beats_threshold(movie_id: str) -> str:
    wins_tiebreak = f"bound = threshold.score AND {movie_id} < threshold.movie_id"
    return f"threshold IS NULL OR bound > threshold.score OR {wins_tiebreak}"
