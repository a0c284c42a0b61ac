"""Top-N recommendations over all movies that a user has not rated, without cross joining users and movies.

A candidate is scored either from neighbour evidence or, if there is none, with the user's fallback score. All of a
user's fallback candidates tie, and ties go to the smaller id, so only the smallest unscored ids can be recommended.
Those few are added as fallback candidates (`FILLER`) and ranked together with the scored candidates.

Evidence is a sparse matrix product with about fifty terms per rating. To keep its single shuffle small, candidates are
packed into batches: one row with an array of candidates. Most users get one batch per source (a rated movie or a
similar user). For users with very many terms, movies are hashed into buckets of bounded size (the `shelf` column) and
no batch spans two buckets, so neither array size nor the work per user and bucket grows with user activity or movie
popularity. Large sets of users are processed in multiple passes. For users whose evidence comes mostly from hubs
(sources with a high fan-out), only the few candidates that can affect the result are evaluated (see `hubs`).
"""

import math
from collections.abc import Callable, Iterable, Mapping
from copy import copy
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from reelkin.functions.stars import round_to_half_star, ranking_score
from reelkin.operators import hubs
from reelkin.operators.catalog import known_movie_ids, with_titles
from reelkin.operators.contenders import (
    EVIDENCE,
    FILLER,
    GROUP_KEY,
    RATED,
    rank_candidates,
)
from reelkin.operators.facts import HEAD_SIZE, TableFacts, estimate_offer_counts
from reelkin.operators.frames import union_with_label, union_all
from reelkin.operators.joins import lookup, salted_join, ensure_parallelism
from reelkin.operators.offer_trees import OfferTrees
from reelkin.operators.passes import (
    fits_one_pass,
    run_in_passes,
    run_sequentially_if_large,
)
from reelkin.operators.predict import (
    prefilter_for_users,
    join_neighbor_ratings,
    serving_fallback,
)
from reelkin.operators.ranking import rank_within_groups, top_k
from reelkin.operators.ratings import RATING_KEY, CurrentRatings
from reelkin.session import (
    run_concurrently,
    estimate_size_bytes,
    run_per_key,
    choose_task_count,
)
from reelkin.settings import ITEM_BASED, N_NEIGHBORS, TOP_N
from reelkin.sources.scratch import materialize, materialize_job

RECOMMENDATION_KEY = ["user_id", "method"]

SHELF_SIZE = 100_000
# Up to this value of ratings times buckets, the target users have too few batches to be worth counting first.
SMALL_AUDIENCE = 1_000_000

_RATINGS_PER_TASK = 25_000
_BYTES_PER_TERM = 16
_BYTES_PER_BUNDLE = 64


class _Evidence(NamedTuple):
    """Inputs for building candidate batches.

    Each user's `sources` join to each source's candidates (`offers`) on `neighbor_id`. `rated` is already batched.
    """

    sources: DataFrame
    all_sources: DataFrame
    offers: DataFrame
    rated: DataFrame


class Recommender:
    """Prepares the ratings once, then computes recommendations for any number of user sets.

    `neighbor_lists` maps each requested method (`item`, `user`) to its ranked neighbour lists. The three size
    parameters affect the query plan but never the result.

    Passing precomputed `stats` skips preparation. `movies` must then contain every known movie, only known movies may
    have item neighbour lists, and the ratings and lists may be limited to the rows relevant to the target users.
    `read_smallest` then avoids scanning the movies: given n, it returns all known ids up to at least the n-th smallest.
    """

    def __init__(
        self,
        ratings: CurrentRatings,
        movies: DataFrame,
        neighbor_lists: Mapping[str, DataFrame],
        top_n: int = TOP_N,
        shelf_size: int = SHELF_SIZE,
        head_size: int = HEAD_SIZE,
        hub_size: int | None = None,
        stats: TableFacts | None = None,
        read_smallest: Callable[[int], DataFrame] | None = None,
    ):
        self.ratings = ratings
        self.movies = movies
        self.lists = neighbor_lists
        self.top_n = top_n
        self._known = movies.select("movie_id")
        self._lists_are_of_known = stats is not None
        self._facts = stats or self._prepare(head_size)
        self._read_smallest = read_smallest
        self._head = self._facts.head
        self._hub_size = hub_size or hubs.HUB_SIZE
        self._shelf_size, self._n_shelves = shelf_size, max(
            1, math.ceil(self._facts.n_known / shelf_size)
        )

    def top_movies(
        self, users: DataFrame | Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return `user_id`, `method`, `rank`, `movie_id`, `score` and `used_fallback` for each recommendation.

        `users` holds distinct ids, with or without ratings, and may differ by method. It defaults to all users
        with ratings.
        """
        users_by_method = self._audiences(users)
        hub_links = self._followed_hubs(users_by_method)
        recs = (
            self._lists_around_hubs(users_by_method, hub_links)
            if hub_links
            else self._plain_lists(users_by_method)
        )
        return recs.select(
            *RECOMMENDATION_KEY, "rank", "movie_id", "score", "used_fallback"
        )

    def titled_top_movies(
        self, users: DataFrame | Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return `top_movies` with the columns added by `with_display_columns`."""
        return with_display_columns(self.top_movies(users), self.movies)

    def _prepare(self, head_size: int) -> TableFacts:
        spark, ratings, neighbor_lists = (
            self.movies.sparkSession,
            self.ratings,
            self.lists,
        )
        if not ratings.is_stored:
            # The neighbour lists are read several times, so rank them once while the ratings are being materialized.
            ranking_jobs = (partial(materialize, df) for df in neighbor_lists.values())
            ratings, *ranked_lists = run_sequentially_if_large(
                ratings.rows, ratings.stored, *ranking_jobs
            )
            self.lists = dict(zip(neighbor_lists, ranked_lists, strict=True))
        user_means, self._known = run_concurrently(
            spark,
            lambda: materialize(ratings.user_means),
            lambda: materialize(known_movie_ids(self.movies, ratings.rows)),
        )
        self.ratings = replace(ratings, user_means=user_means)
        return TableFacts.of(self.ratings, self._known, self.lists, head_size)

    def _has_hubs(self, method: str) -> bool:
        return self._facts.most_offers[method] > self._hub_size

    def _audiences(
        self, users: DataFrame | Mapping[str, DataFrame] | None
    ) -> dict[str, DataFrame]:
        """Return the target users per method, with `n_ratings` and `mean_rating` (both null for cold-start users)."""
        user_means = self.ratings.user_means
        if users is None:
            return dict.fromkeys(self.lists, user_means)
        if isinstance(users, DataFrame):
            return dict.fromkeys(
                self.lists, materialize(users.join(user_means, "user_id", "left"))
            )
        all_users = materialize(
            union_with_label(users, "method").join(user_means, "user_id", "left")
        )
        return {method: _filter_by_method(all_users, method) for method in users}

    def _followed_hubs(
        self, users_by_method: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return the materialized result of `hubs.select_followed_hubs` for each method where it is not empty."""

        def find_hub_links(method: str) -> DataFrame:
            offer_counts = estimate_offer_counts(
                method, self.lists[method], self.ratings.user_means
            )
            hub_ids = materialize(
                offer_counts.filter(f"n_offers > {self._hub_size}").select(
                    "neighbor_id"
                )
            )
            # Only users with at least one high fan-out source need their sources evaluated.
            user_ids = (
                lookup(self._links(method), hub_ids, "neighbor_id", "left_semi")
                .select("user_id")
                .distinct()
            )
            users = materialize(
                users_by_method[method].join(user_ids, "user_id", "left_semi")
            )
            sources = self._evidence(method, users).sources
            return hubs.select_followed_hubs(
                sources, offer_counts, users, self.top_n, self._hub_size
            )

        spark = self.movies.sparkSession
        methods = filter(self._has_hubs, users_by_method)
        hub_links = run_per_key(
            spark,
            methods,
            lambda method: materialize_job(spark, partial(find_hub_links, method)),
        )
        return {method: df for method, df in hub_links.items() if not df.isEmpty()}

    def _lists_around_hubs(
        self, users_by_method: dict[str, DataFrame], hub_links: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Compute recommendations separately for each method's hub users and for all other users, then union them.

        Each search is a chain of dependent jobs that would leave cores idle, so the searches run concurrently.
        """
        spark = self.movies.sparkSession

        def exclude_hub_users(method: str) -> DataFrame:
            return materialize(
                users_by_method[method].join(hub_links[method], "user_id", "left_anti")
            )

        def rank_non_hub() -> DataFrame:
            return self._plain_lists(
                users_by_method | run_per_key(spark, hub_links, exclude_hub_users)
            )

        def rank_hub(method: str) -> DataFrame:
            return self._hub_lists(
                method, users_by_method[method], hub_links[method]
            ).withColumn("method", lit(method))

        return union_all(
            run_concurrently(
                spark,
                rank_non_hub,
                *(partial(rank_hub, method) for method in hub_links),
            )
        )

    def _plain_lists(self, users_by_method: Mapping[str, DataFrame]) -> DataFrame:
        def run_fast_path() -> DataFrame:
            return union_with_label(
                {
                    name: self._quick_lists(name, users)
                    for name, users in users_by_method.items()
                },
                "method",
            )

        spark = self.movies.sparkSession
        fast_path_recs = materialize_job(spark, run_fast_path)
        complete_keys = fast_path_recs.filter(f"rank = {self.top_n}").select(
            *RECOMMENDATION_KEY
        )
        pending_users = materialize(
            union_with_label(users_by_method, "method").join(
                complete_keys, RECOMMENDATION_KEY, "left_anti"
            )
        )
        if not self._head or pending_users.isEmpty():
            return fast_path_recs
        slow_path_recs = materialize_job(
            spark, partial(self._deep_lists, users_by_method, pending_users)
        )
        # There are usually few pending users, in which case the anti join does not need to shuffle the complete lists.
        complete_recs = lookup(
            fast_path_recs,
            pending_users.select(*RECOMMENDATION_KEY),
            RECOMMENDATION_KEY,
            "left_anti",
            like=pending_users,
        )
        return materialize(complete_recs.unionByName(slow_path_recs))

    def _quick_lists(self, method: str, users: DataFrame) -> DataFrame:
        """Fast path: compute `_certain_entries` for any number of users."""
        if self._n_ratings(users) * self._n_shelves <= SMALL_AUDIENCE:
            return self._certain_entries(
                method, users, self._bundles(method, self._evidence(method, users))
            )
        rank_by_load = partial(
            self._entries_by_load, method, users, Recommender._entries_in_passes
        )
        return materialize_job(users.sparkSession, rank_by_load)

    def _entries_by_load(
        self, method: str, users: DataFrame, rank_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        """Group users by the number of buckets they need and apply `rank_fn` to each group.

        Bucketing splits every batch into many small rows, so it is used only for users whose terms exceed one bucket.
        `rank_fn` receives a recommender with the group's bucket count, the method, the users and their term count.
        """
        n_terms_expr = f"coalesce(n_offers, 0) + coalesce(n_ratings, 0) + {self._n_fillers()} AS n_terms"
        loads = users.join(self._offers_per_user(method), "user_id", "left").selectExpr(
            *users.columns, n_terms_expr
        )
        loads = materialize(
            loads.selectExpr(
                "*", f"IF(n_terms > {self._shelf_size}, {self._n_shelves}, 1) n_shelves"
            )
        )
        term_counts = dict(loads.groupBy("n_shelves").sum("n_terms").collect()) or {
            1: 0
        }

        def rank_group(n_buckets: int) -> DataFrame:
            group_users = materialize(
                loads.filter(f"n_shelves = {n_buckets}").select(*users.columns)
            )
            return rank_fn(
                self._with_shelves(n_buckets),
                method,
                group_users,
                term_counts[n_buckets],
            )

        return union_all(
            run_per_key(users.sparkSession, term_counts, rank_group).values()
        )

    def _offers_per_user(self, method: str) -> DataFrame:
        """Return an upper bound on the number of evidence terms for each user with sources."""
        offer_counts = materialize(
            estimate_offer_counts(method, self.lists[method], self.ratings.user_means)
        )
        links_with_counts = lookup(self._links(method), offer_counts, "neighbor_id")
        return links_with_counts.groupBy("user_id").agg(
            expr("sum(n_offers) AS n_offers")
        )

    def _links(self, method: str) -> DataFrame:
        """Return all user-source pairs, including sources that contribute no candidates."""
        if method == ITEM_BASED:
            return self.ratings.rows.select(*RATING_KEY).toDF(*hubs.LINK_KEY)
        return self.lists[method].select("id", "neighbor_id").toDF(*hubs.LINK_KEY)

    def _with_shelves(self, n_buckets: int) -> "Recommender":
        recommender = copy(self)
        recommender._n_shelves = n_buckets
        return recommender

    def _entries_in_passes(
        self, method: str, users: DataFrame, n_terms: int
    ) -> DataFrame:
        """Pack the candidates once, then compute `_certain_entries` for one subset of the users per pass.

        Each pass selects only its own users' ratings and sources, so a full copy is never written to disk.
        """
        ratings, links, offers = self._tables(method, users)

        def pack_relevant_offers() -> DataFrame:
            sources = (
                ratings.rows.withColumnRenamed("movie_id", "neighbor_id")
                if method == ITEM_BASED
                else links
            )
            neighbors = (
                lookup(sources, users.select("user_id"), "user_id")
                .select("neighbor_id")
                .distinct()
            )
            if method != ITEM_BASED:
                neighbors = neighbors.join(_centers(ratings), "neighbor_id")
            neighbors = materialize(neighbors)
            relevant_offers = lookup(
                offers, neighbors.select("neighbor_id"), "neighbor_id", "left_semi"
            )
            return self._packed(materialize(relevant_offers)).join(
                neighbors, "neighbor_id"
            )

        packed_offers = materialize_job(users.sparkSession, pack_relevant_offers)
        offers_proxy = packed_offers.selectExpr("neighbor_id", "explode(movie_ids)")

        def run_pass(
            pass_users: DataFrame,
            pass_ratings: DataFrame,
            pass_links: DataFrame | None = None,
        ) -> DataFrame:
            pass_users = materialize(pass_users)
            user_means = pass_users.select("user_id", "mean_rating")
            user_ratings = lookup(pass_ratings, user_means, "user_id")
            if method == ITEM_BASED:
                user_ratings = materialize(user_ratings)
                sources = sources_proxy = user_ratings.withColumnRenamed(
                    "movie_id", "neighbor_id"
                )
            else:
                sources = pass_links.join(user_means, "user_id")
                sources_proxy = pass_links
            candidates = salted_join(
                sources, packed_offers, "neighbor_id", sources_proxy, offers_proxy
            )
            return self._certain_entries(
                method,
                pass_users,
                _union_bundles(candidates, self._rated(user_ratings)),
            )

        inputs = (
            [users, ratings.rows]
            if method == ITEM_BASED
            else [users, ratings.rows, links]
        )
        return run_in_passes(run_pass, inputs, "user_id", n_terms * _BYTES_PER_TERM)

    def _n_fillers(self) -> str:
        # Cold-start users have a null count and get the whole head: evidence around a mean of 0 rarely beats a fallback.
        return f"int(least(n_ratings + {3 * self.top_n}, {len(self._head)}))"

    def _certain_entries(
        self, method: str, users: DataFrame, batches: DataFrame
    ) -> DataFrame:
        """Return the recommendations that are final after trying only the smallest ids as fallback candidates.

        Any untried fallback candidate has the fallback score and a larger id than the tried ones, so it cannot outrank
        a higher score or a tried movie with the same score. A list that reaches `top_n` entries is complete.
        """
        head_expr = f"CAST(array({', '.join(f'{movie_id}L' for movie_id in self._head)}) AS array<bigint>)"
        ids_expr = f"slice({head_expr}, 1, {self._n_fillers()}) AS movie_ids"
        fallback_batches = users.selectExpr(
            "user_id", "mean_rating", "0 AS shelf", f"{FILLER} AS kind", ids_expr
        )
        scored = self._score(method, users, union_all([batches, fallback_batches]))
        return self._best(
            scored.filter(f"score > fallback OR (score = fallback AND kind = {FILLER})")
        )

    def _deep_lists(
        self, methods: Iterable[str], pending_users: DataFrame
    ) -> DataFrame:
        """Slow path: compute `_whole_lists` for any number of users.

        If the movies with the smallest ids are popular, nearly all users can take this path.
        """
        # In the worst case, bucketing produces one batch per term and another for its fallback candidate.
        if fits_one_pass(
            self._n_ratings(pending_users) * N_NEIGHBORS * 2 * _BYTES_PER_BUNDLE
        ):
            return self._whole_lists(methods, pending_users)

        def rank_by_load(method: str) -> DataFrame:
            return self._entries_by_load(
                method,
                _filter_by_method(pending_users, method),
                Recommender._whole_lists_in_passes,
            )

        pending_methods = [
            method
            for method in methods
            if not _filter_by_method(pending_users, method).isEmpty()
        ]
        return union_all(
            materialize_job(pending_users.sparkSession, partial(rank_by_load, method))
            for method in pending_methods
        )

    def _whole_lists_in_passes(
        self, method: str, users: DataFrame, n_terms: int
    ) -> DataFrame:
        def run_pass(pass_users: DataFrame) -> DataFrame:
            return self._whole_lists(
                [method], materialize(pass_users.withColumn("method", lit(method)))
            )

        # Each term requires one additional fallback candidate.
        return run_in_passes(
            run_pass, [users], "user_id", 2 * n_terms * _BYTES_PER_TERM
        )

    def _whole_lists(
        self, methods: Iterable[str], pending_users: DataFrame
    ) -> DataFrame:
        """Compute complete recommendation lists, labelled by `method`.

        Each user gets `top_n` more fallback candidates than they have rated and scored movies.
        """
        users_by_method = {
            method: _filter_by_method(pending_users, method) for method in methods
        }

        def materialize_batches(method: str) -> DataFrame:
            return materialize(
                self._bundles(method, self._evidence(method, users_by_method[method]))
            )

        batches = run_per_key(
            pending_users.sparkSession, users_by_method, materialize_batches
        )
        movie_counts = (
            union_with_label(batches, "method")
            .groupBy(*RECOMMENDATION_KEY)
            .agg(expr("sum(size(movie_ids)) AS n_taken"))
        )
        limit_expr = f"least(coalesce(n_taken, 0) + {self.top_n}, {self._facts.n_known}) AS reach"
        limits = materialize(
            pending_users.join(movie_counts, RECOMMENDATION_KEY, "left").selectExpr(
                *RECOMMENDATION_KEY, "mean_rating", limit_expr
            )
        )
        pages = self._filler_pages(self._smallest_known(limits))
        user_pages = limits.selectExpr(
            "* EXCEPT (reach)",
            f"explode(sequence(0, (reach - 1) div {len(self._head)})) page",
        )

        def rank_for_method(method: str) -> DataFrame:
            fallback_batches = (
                lookup(_filter_by_method(user_pages, method), pages, "page")
                .withColumn("kind", lit(FILLER))
                .drop("page")
            )
            return self._best(
                self._score(
                    method,
                    users_by_method[method],
                    union_all([batches[method], fallback_batches]),
                )
            )

        return union_with_label(
            {method: rank_for_method(method) for method in users_by_method}, "method"
        )

    def _hub_lists(
        self, method: str, users: DataFrame, hub_links: DataFrame
    ) -> DataFrame:
        """Compute complete recommendation lists for hub users.

        Uses all non-hub evidence, but only those hub and fallback candidates that can affect the result.
        """
        users = materialize(users.join(hub_links, "user_id", "left_semi"))
        evidence = self._evidence(method, users)
        non_hub_sources = evidence.sources.join(hub_links, hubs.LINK_KEY, "left_anti")
        hub_ids = hub_links.select("neighbor_id").distinct()
        hub_offers = materialize(
            lookup(evidence.offers, hub_ids, "neighbor_id", "left_semi")
        )
        links_with_fallback = hub_links.withColumn("fallback", self._fallback(method))
        non_hub_batches, trees = run_concurrently(
            users.sparkSession,
            lambda: materialize(
                self._bundles(method, evidence._replace(sources=non_hub_sources))
            ),
            lambda: OfferTrees(
                method,
                links_with_fallback,
                hub_offers,
                self._smallest_known(hub_links),
                self.top_n,
            ),
        )
        batch_cols = {"shelf": self._shelf(), "movie_ids": array("movie_id")}
        hub_sources = hub_links.drop("reach", "largest_hub")

        def lookup_hub_evidence(candidates: DataFrame) -> DataFrame:
            matched = hubs.lookup_hub_offers(
                method, candidates.select(*RATING_KEY), hub_sources, hub_offers
            )
            return matched.withColumns(
                {**batch_cols, "amounts": array("amount"), "kind": lit(EVIDENCE)}
            )

        def rank_batches(*batches: DataFrame) -> DataFrame:
            return self._best(
                self._score(method, users, union_all(batches).drop("movie_id"))
            )

        def rank_pairs(candidates: DataFrame) -> DataFrame:
            fallback_candidates = lookup(
                candidates.filter("NOT is_offered"),
                users.select("user_id", "mean_rating"),
                "user_id",
            )
            return rank_batches(
                lookup_hub_evidence(candidates),
                fallback_candidates.withColumns({**batch_cols, "kind": lit(FILLER)}),
            )

        seen_pairs = materialize(
            non_hub_batches.selectExpr(
                "user_id", "explode(movie_ids) AS movie_id"
            ).distinct()
        )
        return hubs.complete_lists_by_threshold(
            trees,
            seen_pairs,
            rank_batches(non_hub_batches, lookup_hub_evidence(seen_pairs)),
            rank_pairs,
            self.top_n,
        )

    def _smallest_known(self, users: DataFrame) -> DataFrame:
        """Return at least the n smallest known movie ids, where n is the maximum `reach` in `users`."""
        if self._read_smallest is None:
            return self._known
        return self._read_smallest(users.selectExpr("max(reach)").first()[0])

    def _filler_pages(self, known_movies: DataFrame) -> DataFrame:
        """Split the movies into numbered pages in id order."""
        ranked = rank_within_groups(known_movies, [], ["movie_id"])
        paged = ranked.groupBy(
            expr(f"(rank - 1) div {len(self._head)} AS page"), self._shelf()
        )
        return materialize(paged.agg(expr("collect_list(movie_id) AS movie_ids")))

    def _shelf(self) -> Column:
        """Return the hash bucket of `movie_id`.

        The smallest ids all go to bucket 0, so that a user's fallback candidates fit in one batch.
        """
        max_head_id = max(self._head, default=0)
        return expr(
            f"IF(movie_id <= {max_head_id}L, 0, int(pmod(xxhash64(movie_id), {self._n_shelves}))) AS shelf"
        )

    def _bundles(self, method: str, evidence: _Evidence) -> DataFrame:
        """Build each user's batches of rated movies and of candidates with neighbour evidence."""
        sources, all_sources, offers, rated = evidence
        if self._has_hubs(method):
            # Measuring skew over all sources would replicate a hub's candidates for users outside the target set.
            sources = all_sources = materialize(sources)
            offers = materialize(
                lookup(
                    offers,
                    sources.select("neighbor_id").distinct(),
                    "neighbor_id",
                    "left_semi",
                )
            )
        return _union_bundles(
            salted_join(
                sources, self._packed(offers), "neighbor_id", all_sources, offers
            ),
            rated,
        )

    def _tables(
        self, method: str, users: DataFrame
    ) -> tuple[CurrentRatings, DataFrame, DataFrame]:
        """Return the ratings, neighbour links and per-source candidates, prefiltered if there are few target users."""
        ratings, neighbor_lists = prefilter_for_users(
            users, self.ratings, {method: self.lists[method]}
        )
        links = (
            neighbor_lists[method]
            .filter("similarity != 0")
            .select("id", "neighbor_id", "similarity")
        )
        if method != ITEM_BASED:
            # Each of the user's neighbours contributes evidence for the movies that they have rated.
            offers = ratings.rows.selectExpr(
                "movie_id", "user_id AS neighbor_id", "rating AS amount"
            )
            return ratings, links.withColumnRenamed("id", "user_id"), offers
        # Each rated movie contributes evidence for the known movies that have it as a neighbour.
        if ratings is not self.ratings:
            rated_movies = ratings.rows.selectExpr("movie_id AS neighbor_id").distinct()
            links = materialize(lookup(links, rated_movies, "neighbor_id", "left_semi"))
        offers = links.selectExpr(
            "id AS movie_id", "neighbor_id", "similarity AS amount"
        )
        return (
            ratings,
            links,
            (
                offers
                if self._lists_are_of_known
                else offers.join(self._known, "movie_id", "left_semi")
            ),
        )

    def _evidence(self, method: str, users: DataFrame) -> _Evidence:
        ratings, links, offers = self._tables(method, users)
        users = users.select("user_id", "mean_rating")
        user_ratings = lookup(ratings.rows, users, "user_id")
        if method == ITEM_BASED:
            all_sources = ratings.rows.selectExpr("movie_id AS neighbor_id")
            return _Evidence(
                user_ratings.withColumnRenamed("movie_id", "neighbor_id"),
                all_sources,
                offers,
                self._rated(user_ratings),
            )
        sources = lookup(
            links.join(users, "user_id"), _centers(ratings), "neighbor_id", like=links
        )
        return _Evidence(sources, links, offers, self._rated(user_ratings))

    def _rated(self, user_ratings: DataFrame) -> DataFrame:
        return user_ratings.select(
            "user_id",
            "mean_rating",
            self._shelf(),
            expr("array(movie_id) AS movie_ids"),
        )

    def _packed(self, offers: DataFrame) -> DataFrame:
        """Pack candidates into one row per `neighbor_id` and bucket, as parallel arrays `movie_ids` and `amounts`."""
        return (
            offers.select("*", self._shelf())
            # Repartition first, because collect_list gains nothing from partial aggregation before the shuffle.
            .repartition("neighbor_id", "shelf")
            .groupBy("neighbor_id", "shelf")
            # Sorting makes equal amounts adjacent, so they compress very well in the shuffle.
            .agg(expr("sort_array(collect_list(struct(amount, movie_id))) AS entries"))
            .selectExpr(
                "neighbor_id",
                "shelf",
                "entries.movie_id AS movie_ids",
                "entries.amount AS amounts",
            )
        )

    def _n_ratings(self, users: DataFrame) -> float:
        """Estimate the number of ratings of the target users.

        Their share of all users sets a lower bound, because even cold-start users may have neighbours. That share
        alone is not enough: users who request recommendations tend to be far more active than average.
        """
        fraction = min(
            1,
            estimate_size_bytes(users)
            / max(1, estimate_size_bytes(self.ratings.user_means)),
        )
        if fraction == 1 or self._facts.n_ratings <= _RATINGS_PER_TASK:
            return fraction * self._facts.n_ratings
        return max(
            fraction * self._facts.n_ratings,
            users.selectExpr("coalesce(sum(n_ratings), 0)").first()[0],
        )

    def _fallback(self, method: str) -> Column:
        return serving_fallback(method, lit(self._facts.global_mean))

    def _score(self, method: str, users: DataFrame, batches: DataFrame) -> DataFrame:
        """Return the top unrated movies per user and bucket, with their `score` and the user's `fallback` score."""
        # Derive the partition count from the ratings, because the shuffle size would underestimate the work.
        n_tasks = choose_task_count(
            users.sparkSession, self._n_ratings(users) / _RATINGS_PER_TASK
        )
        partitioned = batches.repartition(n_tasks, *GROUP_KEY).withColumn(
            "fallback", self._fallback(method)
        )
        return (
            rank_candidates(method, partitioned, self.top_n)
            .withColumn("score", ranking_score(coalesce("estimate", "fallback")))
            .withColumn("fallback", ranking_score(col("fallback")))
        )

    def _best(self, scored: DataFrame) -> DataFrame:
        """Return each user's top-N rows. With a single bucket they are already ranked, so no shuffle is needed."""
        recs = scored.selectExpr(
            "user_id", "movie_id", "score", "estimate IS NULL AS used_fallback", "rank"
        )
        if self._n_shelves == 1:
            return recs
        return top_k(recs.drop("rank"), ["user_id"], hubs.SCORE_ORDER, self.top_n)


def _centers(ratings: CurrentRatings) -> DataFrame:
    return ratings.user_means.selectExpr(
        "user_id AS neighbor_id", "mean_rating AS center"
    )


def _union_bundles(candidates: DataFrame, rated: DataFrame) -> DataFrame:
    return union_all(
        [
            candidates.withColumn("kind", lit(EVIDENCE)),
            rated.withColumn("kind", lit(RATED)),
        ]
    )


def with_display_columns(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the `title` (null if unknown) and a `display_score` rounded to half stars to each recommendation."""
    return with_titles(recs, movies).withColumn(
        "display_score", round_to_half_star(col("score"))
    )


def _filter_by_method(df: DataFrame, method: str) -> DataFrame:
    return df.filter(f"method = '{method}'").drop("method")


def explain_item_based(
    recs: DataFrame, ratings: CurrentRatings, movie_lists: DataFrame
) -> DataFrame:
    """Return the user's ratings behind each item-based recommendation, with the `contribution` of each to its score."""
    scored = ensure_parallelism(
        recs.filter("NOT used_fallback").select(*RATING_KEY, "rank")
    )
    terms = join_neighbor_ratings(
        scored, ratings, {ITEM_BASED: movie_lists.filter("similarity != 0")}
    )
    return terms.selectExpr(
        "user_id",
        "rank",
        "movie_id",
        "neighbor_id AS rated_movie_id",
        "similarity",
        "rating",
        "similarity * rating / sum(abs(similarity)) OVER (PARTITION BY user_id, rank) AS contribution",
    )


def compute_movie_exposure(recs: DataFrame) -> DataFrame:
    """Compute the mean rank and the total, first-place and fallback recommendation counts per method and movie."""
    return recs.groupBy("method", "movie_id").agg(
        expr("count(*) AS n_users"),
        expr("count_if(rank = 1) AS n_first"),
        expr("count_if(used_fallback) AS n_fallback"),
        expr("avg(rank) AS mean_rank"),
    )
