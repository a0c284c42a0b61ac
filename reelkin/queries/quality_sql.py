"""DuckDB SQL equivalents of the `quality` queries."""

from reelkin.operators.quality import KNOWN_GENRES
from reelkin.queries.inputs_sql import (
    GENRES_CTE,
    IS_USABLE,
    LINKS_CTE,
    VECTORS_CTE,
    build_query,
)

_SIDES_RELATION = "(VALUES ('movie'), ('user')) sides(side)"

ORPHAN_MOVIES = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL GROUP BY movie_id"""

INVALID_RATINGS = """
SELECT * FROM (
    SELECT row_no, user_id, movie_id, CASE WHEN isfinite(r.rating) THEN r.rating END AS rating,
           CASE WHEN user_id IS NULL THEN 'missing_user' WHEN movie_id IS NULL THEN 'missing_movie'
                WHEN r.rating IS NULL OR NOT isfinite(r.rating) THEN 'missing_rating'
                WHEN r.rating < 0.5 OR r.rating > 5 THEN 'out_of_range'
                WHEN r.rating % 0.5 <> 0 THEN 'off_step' END AS reason
    FROM ratings r)
WHERE reason IS NOT NULL"""

UNKNOWN_GENRES = build_query(
    GENRES_CTE,
    select=f"""
SELECT genre, count(*) AS n_pieces, count(DISTINCT movie_id) AS n_movies
FROM genre_pieces WHERE genre NOT IN ({", ".join(f"$${genre}$$" for genre in KNOWN_GENRES)}) GROUP BY genre""",
)

NEIGHBOR_AUDIT = build_query(
    LINKS_CTE,
    """
counted AS (
    SELECT *, count(*) OVER (PARTITION BY side, id) AS n_owned,
           count(*) OVER (PARTITION BY side, neighbor_id) AS n_listed,
           EXISTS (FROM all_links b WHERE b.side = a.side AND b.id = a.neighbor_id AND b.neighbor_id = a.id) AS returned
    FROM all_links a)""",
    select=f"""
SELECT side, count(id) AS n_rows, count(DISTINCT id) AS n_ids,
       count(id) FILTER (similarity IS NULL OR isnan(similarity) OR abs(similarity) > 1) AS n_bad_similarity,
       count(id) FILTER (similarity < 0) AS n_negative, count(id) FILTER (id = neighbor_id) AS n_self,
       count(DISTINCT id) FILTER (n_owned < 50) AS n_short_lists,
       count(DISTINCT id) FILTER (n_owned > 50) AS n_long_lists,
       count(id) FILTER (returned AND id <> neighbor_id) AS n_mutual, coalesce(max(n_listed), 0) AS max_listed
FROM {_SIDES_RELATION} LEFT JOIN counted USING (side) GROUP BY side""",
)

VECTOR_PROFILE = build_query(
    VECTORS_CTE,
    select=f"""
SELECT side, count(id) AS n_vectors, min(len(a.features))::INT AS min_dim, max(len(a.features))::INT AS max_dim,
       count(id) FILTER (NOT is_valid) AS n_invalid, count(id) FILTER (norm = 0) AS n_zero,
       min(norm) AS min_norm, avg(norm) AS mean_norm, max(norm) AS max_norm
FROM {_SIDES_RELATION} LEFT JOIN all_vectors a USING (side) LEFT JOIN vectors USING (side, id) GROUP BY side""",
)

HOLDOUT_AUDIT = build_query(
    f"trained AS (SELECT * FROM ratings WHERE {IS_USABLE})",
    """
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM trained) AS has_user,
           movie_id IN (SELECT movie_id FROM trained) AS has_movie,
           EXISTS (FROM trained t WHERE t.user_id = h.user_id AND t.movie_id = h.movie_id) AS has_pair
    FROM holdout_ratings h)""",
    select=f"""
SELECT CASE WHEN ({IS_USABLE}) IS NOT TRUE THEN 'unusable' WHEN has_pair THEN 'leaked'
            WHEN NOT has_user AND NOT has_movie THEN 'cold_both'
            WHEN NOT has_user THEN 'cold_user' WHEN NOT has_movie THEN 'cold_movie' ELSE 'warm' END AS category,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM marked GROUP BY category""",
)

COVERAGE_GAPS = build_query(
    LINKS_CTE,
    VECTORS_CTE,
    f"""
rated AS (
    SELECT side, id, count(*) AS n
    FROM (SELECT unnest(['movie', 'user']) AS side, unnest([movie_id, user_id]) AS id FROM ratings WHERE {IS_USABLE})
    GROUP BY ALL)""",
    select="""
SELECT side, id, coalesce(n, 0) AS n_ratings, norm IS NOT NULL AS has_vector, listed IS NOT NULL AS has_list
FROM rated FULL JOIN vectors USING (side, id)
FULL JOIN (SELECT DISTINCT side, id, true AS listed FROM links) USING (side, id)
WHERE n IS NULL OR norm IS NULL OR listed IS NULL""",
)

TABLE_SIZES = """
SELECT 'ratings' AS table_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies FROM ratings
UNION ALL SELECT 'holdout_ratings', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM holdout_ratings
UNION ALL SELECT 'movies', count(*), 0, count(DISTINCT movie_id) FROM movies
UNION ALL SELECT 'movie_vectors', count(*), 0, count(DISTINCT id) FROM movie_vectors
UNION ALL SELECT 'movie_neighbors', count(*), 0, count(DISTINCT id) FROM movie_neighbors
UNION ALL SELECT 'user_vectors', count(*), count(DISTINCT id), 0 FROM user_vectors
UNION ALL SELECT 'user_neighbors', count(*), count(DISTINCT id), 0 FROM user_neighbors"""

RULE_VIOLATIONS = build_query(
    GENRES_CTE,
    select=f"""
SELECT 'movies_are_unique' AS rule, count(*) - count(DISTINCT movie_id) AS n_violations FROM movies
UNION ALL SELECT 'genres_name_a_movie', count(*) FROM genre_pieces ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'genres_are_documented', coalesce(sum(n_pieces), 0)::BIGINT FROM ({UNKNOWN_GENRES})
UNION ALL SELECT 'ratings_name_a_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'ratings_are_valid', count(*) FROM ({INVALID_RATINGS})
UNION ALL SELECT 'movie_neighbors_are_unique', count(*) - count(DISTINCT (id, neighbor_id)) FROM movie_neighbors
UNION ALL SELECT 'user_neighbors_are_unique', count(*) - count(DISTINCT (id, neighbor_id)) FROM user_neighbors""",
)
