"""Cosine nearest-neighbour search, either exact (`exact_search`) or to a target recall (`probing_search`)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.functions.vectors import norm
from reelkin.operators.exact_search import ExactSearch
from reelkin.operators.frames import union_all
from reelkin.operators.joins import lookup
from reelkin.operators.probing_search import ProbingSearch
from reelkin.operators.ranking import top_k
from reelkin.operators.tiles import (
    TILE_MEMBERS,
    find_best_matches,
    scaled_split_size,
    explode_ranked_matches,
)
from reelkin.session import run_concurrently
from reelkin.settings import APPROXIMATE_SEARCH, SearchSettings
from reelkin.sources.scratch import materialize

# Maximum number of additional neighbours per query in one search. Any remainder is fetched by subsequent searches.
EXTRA_NEIGHBORS_PER_SEARCH = 1024

_DIGEST_COLUMNS = ["high", "low"]


def find_nearest_neighbors(
    vectors: DataFrame,
    settings: SearchSettings = APPROXIMATE_SEARCH,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Return `id`, `rank`, `neighbor_id` and `similarity` for the most similar other ids, breaking ties by smaller id.

    `vectors` must have a unique `id` and finite `features` of equal length. `owners` is the subset of those rows to
    use as queries, and defaults to all of them. Similarities are exact cosines even when the search is approximate.
    """
    candidates = cap_duplicate_vectors(vectors, settings)
    if not settings.exact:
        search = ProbingSearch(candidates.select("id", "features"), settings)
        matches = search.matches(
            _select_id_and_features(vectors if owners is None else owners)
        )
    elif owners is None:
        matches = _exact_search_all(vectors, candidates, settings)
    else:
        matches = _exact_search_subset(
            materialize(_select_id_and_features(owners)),
            candidates,
            settings.n_neighbors,
        )
    return explode_ranked_matches(matches, "id", "neighbor_id", "similarity")


def find_additional_neighbors(
    vectors: DataFrame, existing_neighbors: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return `id`, `neighbor_id` and `similarity` for each id's `n_wanted` nearest ids not in `existing_neighbors`.

    The search is exact and breaks ties by smaller id. An id gets fewer neighbours if the candidates run out, and none
    if it has no vector. Exclusion lists are partitioned by the region of the excluded id, so they can be of any length.
    """
    candidates = materialize(_select_id_and_features(vectors))
    n_candidates = candidates.count()
    n_regions = max(
        1, math.ceil(n_candidates / scaled_split_size(n_candidates, TILE_MEMBERS))
    )
    region_template = f"int(pmod(xxhash64('region', {{}}), {n_regions})) AS region"
    candidates = candidates.selectExpr(region_template.format("id"), "*")
    region_sizes = dict.fromkeys(range(n_regions), math.ceil(n_candidates / n_regions))
    excluded = existing_neighbors.select("id", "neighbor_id").union(
        requests.select("id", "id")
    )
    excluded = lookup(
        lookup(excluded, requests, "id", "left_semi"),
        candidates.selectExpr("id AS neighbor_id"),
        "neighbor_id",
    )
    results = []
    while True:
        queries = materialize(requests.join(candidates.drop("region"), "id"))
        n_queries, max_requested = queries.selectExpr(
            "count(*)", "coalesce(max(n_wanted), 1)"
        ).first()
        k = min(max_requested, EXTRA_NEIGHBORS_PER_SEARCH)
        probe_counts = dict.fromkeys(range(n_regions), n_queries)
        excluded_by_region = union_all([excluded, *results]).groupBy(
            "id", expr(region_template.format("neighbor_id"))
        )
        probes = (
            queries.selectExpr("*", f"explode(sequence(0, {n_regions - 1})) AS region")
            .join(
                excluded_by_region.agg(expr("collect_set(neighbor_id) AS banned")),
                ["id", "region"],
                "left",
            )
            .selectExpr(
                "region",
                "id",
                "features",
                "double('-inf') AS floor",
                "coalesce(banned, array()) AS banned",
            )
        )
        matches = find_best_matches(
            probes, probe_counts, candidates, region_sizes, k, cosine=True
        )
        ranked = explode_ranked_matches(
            matches, "id", "neighbor_id", "similarity"
        ).join(queries.drop("features"), "id")
        results.append(materialize(ranked.filter("rank <= n_wanted")))
        if max_requested == k:
            return union_all(results).select("id", "neighbor_id", "similarity")
        requests = (
            results[-1]
            .filter(f"rank = {k} AND n_wanted > {k}")
            .selectExpr("id", f"n_wanted - {k} AS n_wanted")
        )


def cap_duplicate_vectors(vectors: DataFrame, settings: SearchSettings) -> DataFrame:
    """Keep the k + 1 smallest ids of each group of duplicate vectors, with their `rank` in the group.

    The other ids always lose the tie-break, so they can never be neighbours. Dropping them avoids comparing a large
    group of duplicates with itself. An approximate search also treats vectors with the same direction as duplicates,
    unless their norm is small enough to affect the cosine.
    """
    return materialize(
        top_k(
            _with_digest(vectors, settings.exact),
            _DIGEST_COLUMNS,
            "id",
            settings.n_neighbors + 1,
        )
    )


def _select_id_and_features(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(id) AS id", "features")


def _with_digest(vectors: DataFrame, exact: bool) -> DataFrame:
    direction_expr = "IF(length < 0.01, features, transform(features, x -> float(rint(x / length * 1e6))))"
    with_norm = _select_id_and_features(vectors).withColumn("length", norm("features"))
    with_dedup_key = with_norm.withColumn(
        "shape", expr("features" if exact else direction_expr)
    )
    # Sorting by a 128-bit digest is many times faster than sorting by the arrays themselves.
    return with_dedup_key.selectExpr(
        "id", "features", "xxhash64(0, shape) AS high", "xxhash64(1, shape) AS low"
    )


def _exact_search_all(
    vectors: DataFrame, candidates: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return the exact matches for all vectors.

    A dropped duplicate reuses the matches of the last retained one, which also has k duplicates with smaller ids.
    """
    last_retained = candidates.filter(f"rank > {settings.n_neighbors}").select(
        *_DIGEST_COLUMNS, "id"
    )
    matches, no_duplicates_dropped = run_concurrently(
        vectors.sparkSession,
        lambda: ExactSearch(candidates.select("id", "features"), settings).matches(),
        last_retained.isEmpty,
    )
    if no_duplicates_dropped:
        return matches
    matches = materialize(matches)
    # Materializing `last_retained` tells the planner how small it is, so the join does not shuffle all the matches.
    shared_matches = materialize(
        matches.join(materialize(last_retained), "id").withColumnRenamed(
            "id", "last_id"
        )
    )
    duplicate_matches = lookup(
        _with_digest(vectors, exact=True).drop("features"),
        shared_matches,
        _DIGEST_COLUMNS,
    ).filter("id > last_id")
    return matches.union(duplicate_matches.select("id", "matches"))


def _exact_search_subset(owners: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    n_queries, n_candidates = run_concurrently(
        owners.sparkSession, owners.count, candidates.count
    )
    probes = owners.selectExpr(
        "0 AS region", "*", "double('-inf') AS floor", "array(id) AS banned"
    )
    candidates = candidates.selectExpr("0 AS region", "id", "features")
    return find_best_matches(
        probes, {0: n_queries}, candidates, {0: n_candidates}, k, cosine=True
    )
