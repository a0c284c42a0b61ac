"""DuckDB SQL equivalents of the `users` queries."""

from reelkin.queries.inputs_sql import (
    COSINE_EXPR,
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    REQUESTED_USERS_CTE,
    VECTORS_CTE,
    agreement_cte,
    clamp_sql,
    lists,
    recommendations_cte,
    build_query,
)

USER_RESPONSES = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    lists(),
    """
known AS (
    SELECT * FROM (SELECT user_id FROM means UNION SELECT id FROM links WHERE side = 'user') WHERE user_id >= 0)""",
    recommendations_cte("known"),
    "closest AS (SELECT * FROM lists WHERE rank <= 10)",
    agreement_cte("closest"),
    f"""
for_strangers AS (
    SELECT -1 AS user_id, method, row_number() OVER (PARTITION BY method ORDER BY movie_id) AS rank, movie_id, title,
           round({clamp_sql("CASE method WHEN 'item' THEN 3 ELSE (FROM overall) END")}, 9) AS score
    FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM latest) LEFT JOIN movies USING (movie_id),
         (VALUES ('item'), ('user')) methods(method)
    QUALIFY rank <= 10),
both_lists AS (
    SELECT user_id, list(entry ORDER BY rank) FILTER (method = 'item') AS items,
           list(entry ORDER BY rank) FILTER (method = 'user') AS users
    FROM (SELECT *, struct_pack(movie_id, title, score) AS entry
          FROM (FROM recommended UNION ALL BY NAME FROM for_strangers))
    GROUP BY user_id),
alike AS (
    SELECT user_id, list(struct_pack(neighbor_id, overlap, pearson) ORDER BY rank) AS entries
    FROM agreement GROUP BY user_id)""",
    select="""
SELECT user_id, coalesce(n_ratings, 0) AS n_rated, coalesce(items, []) AS item_recommendations,
       coalesce(users, []) AS user_recommendations, coalesce(entries, []) AS similar_users
FROM known LEFT JOIN means USING (user_id) LEFT JOIN alike USING (user_id) FULL JOIN both_lists USING (user_id)
WHERE EXISTS (FROM movies) AND EXISTS (FROM latest)""",
)

REMAINING_USERS = build_query(
    CURRENT_RATINGS_CTE,
    REQUESTED_USERS_CTE,
    VECTORS_CTE,
    f"""
own_links AS (
    SELECT *, neighbor_id IN (FROM requested) AS is_lost FROM user_neighbors WHERE id NOT IN (FROM requested)),
losses AS (SELECT id, count(*) AS n_lost FROM own_links WHERE is_lost GROUP BY id),
left_over AS (FROM vectors WHERE side = 'user' AND id NOT IN (FROM requested)),
repaired AS (
    SELECT id, neighbor_id, similarity FROM own_links WHERE NOT is_lost
    UNION ALL
    SELECT id, neighbor_id, similarity
    FROM (SELECT a.id, b.id AS neighbor_id, {COSINE_EXPR} AS similarity FROM left_over a JOIN left_over b ON a.id <> b.id)
    JOIN losses USING (id) ANTI JOIN own_links USING (id, neighbor_id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY similarity DESC, neighbor_id) <= n_lost),
remaining AS (
    SELECT user_id FROM ratings UNION SELECT user_id FROM holdout_ratings UNION SELECT id FROM user_vectors
    UNION SELECT id FROM user_neighbors EXCEPT FROM requested)""",
    select="""
SELECT user_id, (SELECT count(*) FROM ratings r WHERE r.user_id = u.user_id) AS n_rows,
       (SELECT count(*) FROM holdout_ratings h WHERE h.user_id = u.user_id) AS n_test_rows,
       user_id IN (SELECT id FROM user_vectors) AS has_vector,
       coalesce((SELECT n_lost FROM losses WHERE id = user_id), 0) AS n_lost,
       coalesce((SELECT list(struct_pack(neighbor_id, similarity) ORDER BY neighbor_id)
                 FROM repaired WHERE id = user_id), []) AS neighbors,
       (SELECT coalesce(avg(rating), 3) FROM latest ANTI JOIN requested USING (user_id)) AS global_mean
FROM remaining u WHERE user_id IS NOT NULL""",
)
