"""DuckDB SQL reference implementations of the `evaluation` queries."""

from reelkin.queries.inputs_sql import (
    CURRENT_RATINGS_CTE,
    ERRORS_CTE,
    EXACT_LINKS_CTE,
    GENRES_CTE,
    IS_USABLE,
    LINKS_CTE,
    PREDICTIONS_CTE,
    RMSE_AND_MAE,
    HALF_STAR_CTE,
    HOLDOUT_CTE,
    clamp_sql,
    half_stars_sql,
    lists,
    predictions_cte,
    build_query,
)


def _accuracy_and_coverage_sql(label_columns: str, *neighbor_ctes: str) -> str:
    select = f"""
SELECT {label_columns}, count(error) AS n_test, count(error) FILTER (used_fallback) AS n_fallback, {RMSE_AND_MAE}
FROM (VALUES ('item'), ('user')) models(model) LEFT JOIN errors USING (model) GROUP BY model"""
    return f"({build_query(CURRENT_RATINGS_CTE, HOLDOUT_CTE, *neighbor_ctes, predictions_cte(), ERRORS_CTE, select=select)})"


MODEL_ERRORS = build_query(
    PREDICTIONS_CTE,
    ERRORS_CTE,
    select=f"""
SELECT *, coalesce(printf('RMSE=%.4f, MAE=%.4f', rmse, mae), 'n/a') AS report
FROM (SELECT model, count(error) AS n_test, {RMSE_AND_MAE}
      FROM (VALUES ('baseline'), ('item'), ('user')) models(model) LEFT JOIN errors USING (model) GROUP BY model)""",
)

ERRORS_BY_ACTIVITY = build_query(
    PREDICTIONS_CTE,
    ERRORS_CTE,
    select=f"""
SELECT model, list_max(list_filter([0, 1, 10, 100, 1000], lambda n: n <= coalesce(n_ratings, 0))) AS min_ratings,
       count(*) AS n_test, count(DISTINCT user_id) AS n_users, {RMSE_AND_MAE}
FROM errors LEFT JOIN means USING (user_id) GROUP BY 1, 2""",
)

ERRORS_BY_GENRE = build_query(
    PREDICTIONS_CTE,
    ERRORS_CTE,
    GENRES_CTE,
    select=f"""
SELECT model, coalesce(genre, '') AS genre, count(*) AS n_test, {RMSE_AND_MAE}
FROM errors LEFT JOIN movie_genres USING (movie_id) GROUP BY 1, 2""",
)

STAR_CONFUSION = build_query(
    HALF_STAR_CTE,
    select=f"""
SELECT model, printf('%.1f', {half_stars_sql("rating")}) AS given_stars, printf('%.1f', stars) AS predicted_stars,
       count(*) AS n_test
FROM (SELECT rating, unnest(['item', 'user']) AS model, unnest([item_stars, user_stars]) AS stars
      FROM tested JOIN starred USING (user_id, movie_id))
GROUP BY ALL""",
)

FALLBACK_COUNTS = build_query(
    CURRENT_RATINGS_CTE,
    HOLDOUT_CTE,
    LINKS_CTE,
    "lists AS (SELECT * FROM links)",
    predictions_cte(),
    """
marked AS (
    SELECT model, n_support,
           CASE WHEN model = 'item' THEN movie_id IN (SELECT id FROM links WHERE side = 'movie')
                ELSE user_id IN (SELECT id FROM links WHERE side = 'user') END AS has_list
    FROM tested JOIN predictions USING (user_id, movie_id))""",
    select="""
SELECT model, count(n_support) AS n_test, count(*) FILTER (n_support = 0) AS n_fallback,
       count(*) FILTER (NOT has_list) AS n_no_list
FROM (VALUES ('item'), ('user')) models(model) LEFT JOIN marked USING (model) GROUP BY model""",
)

ERRORS_BY_NEIGHBOR_COUNT = " UNION ALL ".join(
    _accuracy_and_coverage_sql(f"model, {k} AS k", LINKS_CTE, lists(k=k))
    for k in (5, 10, 20, 50)
)

ERRORS_BY_NEIGHBOR_SOURCE = " UNION ALL ".join(
    [
        _accuracy_and_coverage_sql("'stored' AS source, model", LINKS_CTE, lists()),
        _accuracy_and_coverage_sql(
            "'fresh' AS source, model", EXACT_LINKS_CTE, lists("exact_links")
        ),
    ]
)

REPLAYED_DAILY_ERRORS = build_query(
    LINKS_CTE,
    lists(),
    f"""
dated AS (SELECT *, rated_at // 86400 AS day FROM ratings WHERE {IS_USABLE} AND rated_at > 0),
known AS MATERIALIZED (
    SELECT today.day, user_id, movie_id, arg_max(rating, row_no) AS rating
    FROM (SELECT DISTINCT day FROM dated) today JOIN dated ON dated.day < today.day GROUP BY ALL),
means AS MATERIALIZED (SELECT day, user_id, avg(rating) AS mean_rating FROM known GROUP BY ALL),
asked AS MATERIALIZED (
    SELECT row_no, day, 'item' AS model, similarity, user_id, neighbor_id AS movie_id
    FROM dated JOIN lists ON side = 'movie' AND id = movie_id
    UNION ALL
    SELECT row_no, day, 'user', similarity, neighbor_id, movie_id
    FROM dated JOIN lists ON side = 'user' AND id = user_id),
shifts AS (
    SELECT row_no, model, sum(similarity * (rating - CASE WHEN model = 'user' THEN mean_rating ELSE 0 END))
                          / nullif(sum(abs(similarity)), 0) AS shift
    FROM asked JOIN known USING (day, user_id, movie_id) JOIN means USING (day, user_id) GROUP BY ALL),
errors AS (
    SELECT *, CASE model
        WHEN 'item' THEN {clamp_sql("coalesce(shift, mean_rating, 3)")}
        WHEN 'user' THEN {clamp_sql("coalesce(coalesce(mean_rating, 0) + shift, nullif(mean_rating, 0), global_mean, 3)")}
        ELSE coalesce(global_mean, 3) END - rating AS error
    FROM (SELECT *, unnest(['baseline', 'item', 'user']) AS model FROM dated)
    LEFT JOIN shifts USING (row_no, model) LEFT JOIN means USING (day, user_id)
    LEFT JOIN (SELECT day, avg(rating) AS global_mean FROM known GROUP BY day) USING (day))""",
    select="""
SELECT model, day AS epoch_day, count(*) AS n_test, count(*) FILTER (mean_rating IS NULL) AS n_cold,
       count(*) FILTER (shift IS NULL AND model <> 'baseline') AS n_fallback,
       round(sqrt(avg(error * error)), 9) AS rmse, round(avg(abs(error)), 9) AS mae
FROM errors GROUP BY ALL""",
)
