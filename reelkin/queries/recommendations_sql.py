"""DuckDB SQL equivalents of the `recommendations` queries."""

from reelkin.operators.hubs import HUB_SIZE, MIN_FOLLOWERS
from reelkin.operators.logins import (
    MISSING_ID_ERROR,
    NEGATIVE_ID_ERROR,
    NON_INTEGER_ID_ERROR,
    NOT_READY_ERROR,
)
from reelkin.queries.inputs_sql import (
    CURRENT_RATINGS_CTE,
    EXACT_LINKS_CTE,
    IS_USABLE,
    LINKS_CTE,
    MERGED_RATINGS_CTE,
    REQUESTED_USERS_CTE,
    HOLDOUT_CTE,
    agreement_cte,
    parse_integer_sql,
    lists,
    recommendations_cte,
    build_query,
)
from reelkin.queries.ratings_sql import RATED_LISTS

_ALL_USERS_CTES = (
    f"{CURRENT_RATINGS_CTE}, {LINKS_CTE}, {lists()}, {recommendations_cte()}"
)
_SELECT_SINGLE_METHOD = (
    "SELECT user_id, rank, movie_id, title, score, display_score FROM recommended"
)
_SELECT_BOTH_METHODS = (
    "SELECT user_id, method, rank, movie_id, title, score FROM recommended"
)
_IS_READY = f"(EXISTS (FROM movies) AND EXISTS (FROM ratings WHERE {IS_USABLE}))"

ITEM_RECOMMENDATIONS = build_query(
    _ALL_USERS_CTES, select=f"{_SELECT_SINGLE_METHOD} WHERE method = 'item'"
)

USER_RECOMMENDATIONS = build_query(
    _ALL_USERS_CTES, select=f"{_SELECT_SINGLE_METHOD} WHERE method = 'user'"
)

COLD_START_RECOMMENDATIONS = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    lists(),
    REQUESTED_USERS_CTE,
    "newcomers AS (SELECT * FROM requested ANTI JOIN means USING (user_id))",
    recommendations_cte("newcomers"),
    select=_SELECT_BOTH_METHODS,
)

FRESH_RECOMMENDATIONS = build_query(
    CURRENT_RATINGS_CTE,
    EXACT_LINKS_CTE,
    lists("exact_links"),
    REQUESTED_USERS_CTE,
    recommendations_cte("requested"),
    select=_SELECT_BOTH_METHODS,
)

REFRESHED_RECOMMENDATIONS = build_query(
    MERGED_RATINGS_CTE,
    LINKS_CTE,
    lists(),
    "touched AS (SELECT user_id FROM latest WHERE action <> 'kept')",
    recommendations_cte(),
    select="""
SELECT user_id, method, rank, movie_id, score FROM recommended
WHERE user_id IN (FROM touched)
   OR method = 'user' AND user_id IN (SELECT id FROM lists WHERE side = 'user' AND neighbor_id IN (FROM touched))""",
)

ITEM_EXPLANATIONS = build_query(
    _ALL_USERS_CTES,
    select="""
SELECT e.user_id, e.rank, e.movie_id, r.movie_id AS rated_movie_id, similarity, rating,
       similarity * rating / sum(abs(similarity)) OVER (PARTITION BY e.user_id, e.rank) AS contribution
FROM recommended e JOIN lists l ON l.side = 'movie' AND l.id = e.movie_id
JOIN latest r ON r.user_id = e.user_id AND r.movie_id = l.neighbor_id
WHERE method = 'item' AND similarity <> 0""",
)

EXPOSURE = build_query(
    _ALL_USERS_CTES,
    select="""
SELECT method, movie_id, count(*) AS n_users, count(*) FILTER (rank = 1) AS n_first,
       count(*) FILTER (used_fallback) AS n_fallback, avg(rank) AS mean_rank
FROM recommended GROUP BY ALL""",
)

SOURCE_LOADS = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    lists(),
    """
terms AS (
    SELECT 'item' AS method, neighbor_id AS source_id, id AS offered, user_id AS follower
    FROM lists JOIN latest ON side = 'movie' AND movie_id = neighbor_id WHERE similarity <> 0
    UNION ALL
    SELECT 'user', neighbor_id, movie_id, id
    FROM lists JOIN latest ON side = 'user' AND user_id = neighbor_id WHERE similarity <> 0)""",
    select=f"""
SELECT method, source_id, count(DISTINCT offered) AS n_offers, count(DISTINCT follower) AS n_followers,
       count(*)::DOUBLE AS n_terms, n_offers > {HUB_SIZE} AND n_followers >= {MIN_FOLLOWERS} AS is_hub
FROM terms GROUP BY method, source_id""",
)

HIT_RATES = build_query(
    _ALL_USERS_CTES,
    HOLDOUT_CTE,
    """
liked AS (
    SELECT user_id, movie_id FROM tested SEMI JOIN means USING (user_id) WHERE rating >= 4
    EXCEPT SELECT user_id, movie_id FROM latest),
counted AS (
    SELECT method, count(DISTINCT user_id) AS n_users, count(user_id) AS n_liked, count(rank) AS n_hits,
           count(DISTINCT user_id) FILTER (rank IS NOT NULL) AS n_users_hit
    FROM (VALUES ('item'), ('user')) methods(method) LEFT JOIN liked ON true
    LEFT JOIN recommended USING (method, user_id, movie_id) GROUP BY method)""",
    select="""
SELECT method, n_users, n_liked, n_hits, n_users_hit / nullif(n_users, 0) AS hit_rate,
       n_hits / nullif(10 * n_users, 0) AS precision_at_10, n_hits / nullif(n_liked, 0) AS recall_at_10
FROM counted""",
)

VALIDATED_REQUESTS = f"""
SELECT DISTINCT request_id, CASE WHEN error IS NULL THEN number END AS user_id, error
FROM (SELECT request_id, {parse_integer_sql("user_text")} AS number,
             CASE WHEN user_text IS NULL THEN '{MISSING_ID_ERROR}' WHEN number IS NULL THEN '{NON_INTEGER_ID_ERROR}'
                  WHEN number < 0 THEN '{NEGATIVE_ID_ERROR}' WHEN NOT {_IS_READY} THEN '{NOT_READY_ERROR}' END AS error
      FROM login_requests)"""

SERVING_REPORT = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    select=f"""
SELECT (SELECT count(*) FROM movies) AS n_movies, (SELECT count(*) FROM latest) AS n_ratings,
       (SELECT count(*) FROM means) AS n_users,
       (SELECT count(*) FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM latest)) AS n_known_movies,
       (SELECT count(DISTINCT id) FROM links WHERE side = 'movie') AS n_movie_lists,
       (SELECT count(DISTINCT id) FROM links WHERE side = 'user') AS n_user_lists,
       (FROM overall) AS global_mean, {_IS_READY} AS ready""",
)

DASHBOARDS = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    lists(),
    REQUESTED_USERS_CTE,
    recommendations_cte("requested"),
    "closest AS (SELECT * FROM lists WHERE rank <= 10)",
    agreement_cte("closest"),
    select=f"""
SELECT * FROM (
    SELECT user_id, 'rated' AS panel, rank, movie_id AS entry_id, title, rating AS score FROM ({RATED_LISTS})
    UNION ALL BY NAME
    SELECT user_id, method AS panel, rank, movie_id AS entry_id, title, score, display_score FROM recommended
    UNION ALL BY NAME
    SELECT user_id, 'similar' AS panel, rank, neighbor_id AS entry_id, similarity AS score, overlap, pearson,
           list_transform(shared, lambda movie: movie.movie_id) AS shared_movie_ids
    FROM agreement)
WHERE user_id IN (FROM requested) AND {_IS_READY}""",
)
