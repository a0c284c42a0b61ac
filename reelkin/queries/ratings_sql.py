"""DuckDB SQL equivalents of the `ratings` queries."""

from reelkin.queries.inputs_sql import (
    CURRENT_RATINGS_CTE,
    GENRES_CTE,
    IS_USABLE,
    build_query,
)

CURRENT_RATINGS = f"""
SELECT user_id, movie_id, row_no, rating, rated_at, count(*) OVER pair AS n_writes
FROM ratings WHERE {IS_USABLE}
WINDOW pair AS (PARTITION BY user_id, movie_id) QUALIFY row_no = max(row_no) OVER pair"""

USER_MEANS = build_query(CURRENT_RATINGS_CTE, select="SELECT * FROM means")

GLOBAL_MEANS = build_query(
    CURRENT_RATINGS_CTE,
    select=f"""
SELECT 'serving' AS variant, count(*) AS n_ratings, coalesce(avg(rating), 3) AS global_mean FROM latest
UNION ALL SELECT 'evaluator', count(*), coalesce(avg(rating), 3.5) FROM ratings WHERE {IS_USABLE}""",
)

MOVIE_GENRES = build_query(GENRES_CTE, select="SELECT * FROM genre_pieces")

MOVIE_UNIVERSE = build_query(
    CURRENT_RATINGS_CTE,
    select="""
SELECT movie_id, count(m.movie_id) > 0 AS in_catalog, any_value(title) AS title,
       count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM movies m FULL JOIN latest USING (movie_id) GROUP BY movie_id""",
)

GENRE_SUMMARY = build_query(
    CURRENT_RATINGS_CTE,
    GENRES_CTE,
    select="""
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM movie_genres LEFT JOIN latest USING (movie_id) GROUP BY genre""",
)

RATED_LISTS = build_query(
    CURRENT_RATINGS_CTE,
    select="""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS rank,
       movie_id, coalesce(title, '') AS title, rating
FROM latest LEFT JOIN movies USING (movie_id)""",
)
