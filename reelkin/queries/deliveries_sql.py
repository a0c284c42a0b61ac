"""DuckDB SQL reference implementations of the `deliveries` queries."""

from reelkin.queries.inputs_sql import (
    IS_USABLE,
    MERGED_RATINGS_CTE,
    PARSED_MOVIES_CTE,
    PARSED_RATINGS_CTE,
    build_query,
)

QUARANTINED_LINES = build_query(
    PARSED_MOVIES_CTE,
    PARSED_RATINGS_CTE,
    select="""
SELECT * FROM (
    SELECT 'movies' AS source, line_id, file_name, line_no, raw_line,
           CASE WHEN raw_line = '' THEN 'blank' WHEN len(cells) < 3 THEN 'too_few_cells'
                WHEN movie_id IS NULL THEN 'bad_id'
                WHEN line_id NOT IN (SELECT line_id FROM delivered_movies) THEN 'duplicate_id' END AS reason
    FROM parsed_movies
    UNION ALL
    SELECT 'ratings', line_id, file_name, line_no, raw_line,
           CASE WHEN raw_line = '' THEN 'blank' WHEN len(cells) < 4 THEN 'too_few_cells'
                WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                WHEN rating IS NULL THEN 'bad_rating' WHEN rated_at IS NULL THEN 'bad_timestamp' END
    FROM parsed_ratings WHERE line_no <> 1)
WHERE reason IS NOT NULL""",
)

DUPLICATE_MOVIE_IDS = build_query(
    PARSED_MOVIES_CTE,
    select="""
SELECT movie_id, count(*) AS n_lines, count(DISTINCT (title, genres)) AS n_versions,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM well_formed_movies GROUP BY movie_id HAVING count(*) > 1""",
)

USER_MEANS_FROM_FILES = build_query(
    PARSED_RATINGS_CTE,
    f"accepted AS (SELECT * FROM parsed_ratings WHERE {IS_USABLE})",
    select="""
SELECT user_id, sum(n)::BIGINT AS n_lines, count(*) AS n_movies, avg(last_rating) AS mean_rating,
       (SELECT avg(rating) FROM accepted) AS global_mean
FROM (SELECT user_id, movie_id, count(*) AS n, arg_max(rating, line_id) AS last_rating FROM accepted GROUP BY ALL)
GROUP BY user_id""",
)

MERGED_RATINGS = build_query(MERGED_RATINGS_CTE, select="SELECT * FROM latest")

MERGED_CATALOG = build_query(
    PARSED_MOVIES_CTE,
    select="""
SELECT d.movie_id, d.title, d.genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN m.title = d.title AND m.genres = d.genres THEN 'kept' ELSE 'updated' END AS action
FROM delivered_movies d LEFT JOIN movies m ON m.movie_id = d.movie_id
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN delivered_movies USING (movie_id)""",
)
