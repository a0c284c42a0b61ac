"""DuckDB SQL equivalents of the final output tables of the `streams` queries."""

from reelkin.queries.inputs_sql import (
    CURRENT_RATINGS_CTE,
    ERRORS_CTE,
    IS_USABLE,
    LINKS_CTE,
    PARSED_RATINGS_CTE,
    PREDICTIONS_CTE,
    REQUESTED_USERS_CTE,
    RMSE_AND_MAE,
    HALF_STAR_CTE,
    lists,
    recommendations_cte,
    build_query,
)
from reelkin.queries.recommendations_sql import VALIDATED_REQUESTS

INGEST_REPORT = build_query(
    PARSED_RATINGS_CTE,
    select=f"""
SELECT file_name, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (accepted AND rated_at IS NULL) AS n_without_time,
       count(*) FILTER (NOT accepted AND harmless) AS n_skipped,
       count(*) FILTER (NOT accepted AND NOT harmless) AS n_rejected
FROM (SELECT *, ({IS_USABLE}) IS TRUE AS accepted, raw_line = '' OR line_no = 1 AS harmless FROM parsed_ratings)
GROUP BY file_name""",
)

CURRENT_RATINGS = build_query(
    CURRENT_RATINGS_CTE,
    select="SELECT user_id, movie_id, row_no, rating, rated_at FROM latest",
)

USER_MEANS = build_query(
    CURRENT_RATINGS_CTE,
    select="SELECT user_id, n_ratings, round(mean_rating, 9) AS mean_rating FROM means",
)

HALF_STAR_ERRORS = build_query(
    HALF_STAR_CTE,
    select="""
SELECT count(*) AS n_test, coalesce(sum(abs(item_stars - rating)), 0) AS item_error_sum,
       coalesce(sum(abs(user_stars - rating)), 0) AS user_error_sum,
       avg(abs(item_stars - rating)) AS item_mae, avg(abs(user_stars - rating)) AS user_mae
FROM tested JOIN starred USING (user_id, movie_id)""",
)

DAILY_ERRORS = build_query(
    PREDICTIONS_CTE,
    ERRORS_CTE,
    select=f"""
SELECT model, rated_at // 86400 AS epoch_day, count(*) AS n_test, count(*) FILTER (used_fallback) AS n_fallback,
       {RMSE_AND_MAE}
FROM errors WHERE rated_at > 0 AND model <> 'baseline' GROUP BY ALL""",
)

LOGIN_RESPONSES = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    lists(),
    REQUESTED_USERS_CTE,
    recommendations_cte("requested"),
    select=f"""
SELECT request_id, user_id, error,
       CASE WHEN error IS NULL THEN coalesce(item_ids, []) END AS item_movie_ids,
       CASE WHEN error IS NULL THEN coalesce(user_ids, []) END AS user_movie_ids
FROM ({VALIDATED_REQUESTS})
LEFT JOIN (SELECT user_id, list(movie_id ORDER BY rank) FILTER (method = 'item') AS item_ids,
                  list(movie_id ORDER BY rank) FILTER (method = 'user') AS user_ids
           FROM recommended GROUP BY user_id) USING (user_id)""",
)

RATING_HISTORY = build_query(
    CURRENT_RATINGS_CTE,
    select="SELECT *, row_no IN (SELECT row_no FROM latest) AS is_current FROM ratings",
)
