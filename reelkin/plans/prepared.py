"""Build the prepared tables that serve requests by key lookup, and keep them in sync with new ratings and movies.

The tables are `current_ratings`, `user_means`, the ranked `<side>_lists`, `known_movies` (every recommendable movie
with its title), `movie_tiers` (the same ids, bucketed by id range) and `movie_offers` (the known movies' neighbor
lists, keyed by neighbor). `TableFacts` and `Tiers` are stored as warehouse metadata. Rating and catalog changes are
applied incrementally by key; new neighbor tables or a full reload invalidate the prepared data.
"""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame

from reelkin.operators.catalog import known_movie_ids
from reelkin.operators.facts import HEAD_SIZE, TableFacts, collect_smallest_ids
from reelkin.operators.frames import create_literal_df
from reelkin.operators.neighbors import rank_neighbors
from reelkin.operators.passes import run_sequentially_if_large
from reelkin.operators.ratings import (
    RATING_KEY,
    CurrentRatings,
    get_latest_ratings,
    user_means,
)
from reelkin.operators.tiers import Tiers
from reelkin.session import run_concurrently, estimate_size_bytes
from reelkin.settings import ITEM_BASED, METHODS, SIDE_BY_METHOD, USER_BASED
from reelkin.sources.scratch import materialize
from reelkin.sources.warehouse import Snapshot, Transaction

_FACTS, _TIERS = "serving.facts", "serving.tiers"


def read_current_ratings(snapshot: Snapshot) -> DataFrame:
    """Read the `current_ratings` table, or derive the same rows from the rating history if it does not exist."""
    if snapshot.has("current_ratings"):
        return snapshot.read("current_ratings")
    return get_latest_ratings(snapshot.read_or_empty("ratings")).drop("n_writes")


def read_table_facts(snapshot: Snapshot) -> TableFacts | None:
    """Return the stored table statistics, or None if the warehouse has not been prepared."""
    stored_facts = snapshot.mark(_FACTS)
    return stored_facts and TableFacts(**stored_facts)


def read_smallest_movie_ids(snapshot: Snapshot, n_ids: int) -> DataFrame:
    """Read `movie_id` from enough of a prepared warehouse's lowest tiers to cover the `n_ids` smallest ids."""
    tier_keys = create_literal_df(
        snapshot.spark,
        list(zip(Tiers(*snapshot.mark(_TIERS)).holding(n_ids))),
        "tier bigint",
    )
    return snapshot.read_keys("movie_tiers", tier_keys).select("movie_id")


def write_current_ratings(changes: Transaction) -> DataFrame:
    """Compact `current_ratings` into a single layer, building it from the history if missing, and return it."""
    if changes.is_plain("current_ratings"):
        return changes.read("current_ratings")
    current_df = read_current_ratings(changes)
    return changes.replace(
        "current_ratings", current_df, estimate_size_bytes(current_df), divisible=True
    )


def write_prepared_tables(changes: Transaction) -> None:
    """Write all prepared tables and their statistics. A missing or corrupt neighbor table is treated as empty."""

    def write_neighbor_lists(method: str) -> DataFrame:
        target_table, source_table = (
            f"{SIDE_BY_METHOD[method]}_{suffix}" for suffix in ("lists", "neighbors")
        )

        def rank_and_write(neighbors_df: DataFrame) -> DataFrame:
            return changes.replace(
                target_table,
                rank_neighbors(neighbors_df),
                estimate_size_bytes(neighbors_df),
            )

        return (
            changes.read(target_table)
            if changes.has(target_table)
            else changes.read_if_intact(source_table, rank_and_write)
        )

    def write_movies() -> DataFrame:
        titles_df = known_movie_ids(movies_df, current_df).join(
            movies_df.select("movie_id", "title"), "movie_id", "left"
        )
        known_df = changes.replace("known_movies", titles_df)
        offers_df = neighbor_lists[ITEM_BASED].join(
            known_df.selectExpr("movie_id AS id"), "id", "left_semi"
        )
        run_concurrently(
            spark,
            lambda: changes.replace(
                "movie_offers",
                offers_df,
                estimate_size_bytes(neighbor_lists[ITEM_BASED]),
            ),
            lambda: write_tiers(known_df.select("movie_id")),
        )
        return known_df

    def write_tiers(movie_ids: DataFrame) -> None:
        tiers = Tiers.of(movie_ids)
        changes.replace(
            "movie_tiers", tiers.placed(movie_ids), estimate_size_bytes(movie_ids)
        )
        changes.set_mark(_TIERS, list(tiers))

    spark = changes.spark
    movies_df = changes.read_or_empty("movies")
    writers = [
        partial(write_current_ratings, changes),
        *(partial(write_neighbor_lists, method) for method in METHODS),
    ]
    current_df, *ranked_dfs = run_sequentially_if_large(
        read_current_ratings(changes), *writers
    )
    neighbor_lists = dict(zip(METHODS, ranked_dfs, strict=True))
    known_df, means_df = run_sequentially_if_large(
        current_df,
        write_movies,
        lambda: changes.replace("user_means", user_means(current_df)),
    )
    facts = TableFacts.of(
        replace(CurrentRatings.of(current_df), user_means=means_df),
        known_df,
        neighbor_lists,
    )
    changes.set_mark(_FACTS, asdict(facts))


def drop_prepared_tables(changes: Transaction, *stale_tables: str) -> None:
    """Drop `stale_tables` along with the derived movie tables and statistics."""
    changes.forget(*stale_tables, "known_movies", "movie_tiers", "movie_offers")
    changes.set_mark(_FACTS, None)


def upsert_current_ratings(changes: Transaction, history_df: DataFrame) -> DataFrame:
    """Upsert new history rows into `current_ratings` and update any other prepared tables that exist.

    For each user-movie pair, the highest `row_no` wins regardless of arrival order. Returns the upserted rows.
    """
    upserted_df = changes.upsert(
        "current_ratings",
        get_latest_ratings(history_df).drop("n_writes"),
        RATING_KEY,
        newest_by="row_no",
    )
    if not changes.has("user_means"):
        return upserted_df
    user_ids = upserted_df.select("user_id")
    facts = read_table_facts(changes)
    totals_before = facts and _rating_totals(changes.read_keys("user_means", user_ids))
    means_df = changes.upsert(
        "user_means",
        user_means(changes.read_keys("current_ratings", user_ids)),
        ["user_id"],
    )
    if facts:
        (n_before, sum_before, _), (n_after, sum_after, max_user_ratings) = (
            totals_before,
            _rating_totals(means_df),
        )
        n_ratings = facts.n_ratings + n_after - n_before
        mean_delta = (
            sum_after - sum_before - (n_after - n_before) * facts.global_mean
        ) / max(1, n_ratings)
        max_offers = {
            **facts.most_offers,
            USER_BASED: max(max_user_ratings, facts.most_offers[USER_BASED]),
        }
        facts = replace(
            facts,
            n_ratings=n_ratings,
            global_mean=facts.global_mean + mean_delta,
            most_offers=max_offers,
        )
        changes.set_mark(_FACTS, asdict(facts))
        new_ids = _register_new_movies(changes, upserted_df)
        if not new_ids.isEmpty():
            changes.upsert(
                "known_movies",
                new_ids.selectExpr("movie_id", "string(NULL) AS title"),
                ["movie_id"],
            )
    return upserted_df


def upsert_known_movies(changes: Transaction, movies_df: DataFrame) -> None:
    """Upsert new and changed catalog rows into the prepared tables, if they exist."""
    if read_table_facts(changes):
        _register_new_movies(changes, movies_df)
        changes.upsert(
            "known_movies", movies_df.select("movie_id", "title"), ["movie_id"]
        )


def _rating_totals(means_df: DataFrame) -> tuple[int, float, int]:
    """Return the count and sum of these users' ratings, and the maximum rating count of any one user."""
    agg_exprs = ("sum(n_ratings)", "sum(n_ratings * mean_rating)", "max(n_ratings)")
    return means_df.selectExpr(*(f"coalesce({expr}, 0)" for expr in agg_exprs)).first()


def _register_new_movies(changes: Transaction, df: DataFrame) -> DataFrame:
    """Add previously unseen `movie_id` values to the statistics, `movie_tiers` and `movie_offers`, and return them."""
    movie_ids = df.select("movie_id").distinct()
    new_ids = materialize(
        movie_ids.join(
            changes.read_keys("known_movies", movie_ids), "movie_id", "left_anti"
        )
    )
    if n_new := new_ids.count():
        facts = read_table_facts(changes)
        smallest_ids = sorted([*facts.head, *collect_smallest_ids(new_ids)])[:HEAD_SIZE]
        changes.set_mark(
            _FACTS,
            asdict(replace(facts, n_known=facts.n_known + n_new, head=smallest_ids)),
        )
        run_concurrently(
            changes.spark,
            lambda: changes.append(
                "movie_offers", changes.read_keys("movie_lists", new_ids)
            ),
            lambda: changes.append(
                "movie_tiers", Tiers(*changes.mark(_TIERS)).placed(new_ids)
            ),
        )
    return new_ids
