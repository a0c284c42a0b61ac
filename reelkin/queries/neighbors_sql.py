"""DuckDB SQL equivalents of the `neighbors` queries."""

from reelkin.queries.inputs_sql import (
    COSINE_EXPR,
    CURRENT_RATINGS_CTE,
    EXACT_LINKS_CTE,
    LINKS_CTE,
    agreement_cte,
    lists,
    build_query,
)

EXACT_MOVIE_NEIGHBORS = build_query(
    EXACT_LINKS_CTE,
    select="SELECT id, rank, neighbor_id, similarity FROM exact_links WHERE side = 'movie'",
)

EXACT_USER_NEIGHBORS = build_query(
    EXACT_LINKS_CTE,
    select="SELECT id, rank, neighbor_id, similarity FROM exact_links WHERE side = 'user'",
)

REFRESHED_MOVIE_NEIGHBORS = build_query(
    EXACT_LINKS_CTE,
    f"""
rescored AS (
    SELECT n.id, n.neighbor_id, {COSINE_EXPR} AS similarity
    FROM movie_neighbors n JOIN vectors a ON a.side = 'movie' AND a.id = n.id
    JOIN vectors b ON b.side = 'movie' AND b.id = n.neighbor_id)""",
    select="""
SELECT *, 'updated' AS action FROM rescored
UNION ALL SELECT *, 'kept' FROM movie_neighbors ANTI JOIN rescored USING (id, neighbor_id)
UNION ALL SELECT id, neighbor_id, similarity, 'inserted'
FROM exact_links ANTI JOIN movie_neighbors USING (id) WHERE side = 'movie'""",
)

RANKED_LISTS = build_query(LINKS_CTE, lists(), select="SELECT * FROM lists")

STORED_RECALL = build_query(
    LINKS_CTE,
    lists(),
    EXACT_LINKS_CTE,
    select="""
SELECT side, id, count(true_rank)::INT AS n_true, count(stored_rank)::INT AS n_stored,
       count(true_rank + stored_rank)::INT AS n_common,
       count(true_rank + stored_rank) / nullif(count(true_rank), 0) AS recall
FROM vectors LEFT JOIN (SELECT side, id, e.rank AS true_rank, l.rank AS stored_rank
                        FROM exact_links e FULL JOIN lists l USING (side, id, neighbor_id)) USING (side, id)
GROUP BY side, id""",
)

SIMILAR_USERS = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    lists(k=10),
    agreement_cte("lists"),
    select="SELECT * FROM agreement",
)

NEIGHBOR_PEARSON = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    agreement_cte("links"),
    select="SELECT * EXCLUDE (shared) FROM agreement",
)

TOP_SHARED_MOVIES = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    lists(k=10),
    agreement_cte("lists"),
    select="SELECT * FROM shared WHERE rank <= 5",
)

ALL_SHARED_MOVIES = build_query(
    CURRENT_RATINGS_CTE,
    LINKS_CTE,
    lists(k=10),
    agreement_cte("lists"),
    select="SELECT * FROM shared",
)
