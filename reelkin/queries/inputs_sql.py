"""Shared CTEs and SQL expressions for building the DuckDB queries."""


def build_query(*ctes: str, select: str) -> str:
    return f"WITH {','.join(ctes)}\n{select}"


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def parse_number_sql(expr: str) -> str:
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def clamp_sql(expr: str) -> str:
    return f"least(5, greatest(0.5, {expr}))::DOUBLE"


def half_stars_sql(expr: str) -> str:
    return clamp_sql(f"round_even(2 * {expr}, 0) / 2")


def _cells(table: str) -> str:
    quoted_pattern = '(?s)^"((?:[^"]|"")*)"?(.*)$'
    return f"""
    SELECT *, list_transform(
        regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda c: CASE WHEN starts_with(c, '"')
                       THEN replace(regexp_extract(c, '{quoted_pattern}', 1), '""', '"') || regexp_extract(c, '{quoted_pattern}', 2)
                       ELSE c END) AS cells
    FROM {table}"""


IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"

PARSED_RATINGS_CTE = f"""
parsed_ratings AS (
    SELECT *, {parse_integer_sql("cells[1]")} AS user_id, {parse_integer_sql("cells[2]")} AS movie_id,
           {parse_number_sql("cells[3]")} AS rating, {parse_integer_sql("cells[4]")} AS rated_at
    FROM ({_cells("rating_lines")}))"""

PARSED_MOVIES_CTE = f"""
parsed_movies AS (
    SELECT *, {parse_integer_sql("cells[1]")} AS movie_id, cells[2] AS title, cells[3] AS genres
    FROM ({_cells("movie_lines")}) WHERE line_no <> 1),
well_formed_movies AS (SELECT * FROM parsed_movies WHERE len(cells) >= 3 AND movie_id IS NOT NULL),
delivered_movies AS (
    SELECT * FROM well_formed_movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id) = 1)"""

_STORED_RATINGS_CTE = f"""
stored_ratings AS (
    SELECT * FROM ratings WHERE {IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY row_no DESC) = 1)"""

_MEANS_CTE = """
means AS (SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM latest GROUP BY user_id),
overall AS (SELECT coalesce(avg(rating), 3) AS global_mean FROM latest)"""

# Defines `latest` (current ratings), `means` (per-user means) and `overall` (global mean).
CURRENT_RATINGS_CTE = (
    f"{_STORED_RATINGS_CTE}, latest AS (SELECT * FROM stored_ratings), {_MEANS_CTE}"
)

# Defines the same three CTEs after upserting the incoming ratings batch.
MERGED_RATINGS_CTE = f"""{_STORED_RATINGS_CTE}, {PARSED_RATINGS_CTE},
delivered AS (
    SELECT * FROM parsed_ratings WHERE {IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY line_id DESC) = 1),
latest AS (
    SELECT user_id, movie_id, coalesce(d.rating, s.rating) AS rating,
           CASE WHEN d.line_id IS NULL THEN s.rated_at ELSE d.rated_at END AS rated_at,
           CASE WHEN d.line_id IS NULL THEN 'kept' WHEN s.row_no IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM stored_ratings s FULL JOIN delivered d USING (user_id, movie_id)), {_MEANS_CTE}"""

HOLDOUT_CTE = f"""
tested AS (SELECT * FROM holdout_ratings WHERE {IS_USABLE}),
test_pairs AS (
    SELECT DISTINCT user_id, movie_id FROM holdout_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""

GENRES_CTE = """
genre_pieces AS (SELECT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS genre FROM movies),
movie_genres AS (SELECT DISTINCT * FROM genre_pieces)"""

REQUESTED_USERS_CTE = f"""
requested AS (
    SELECT DISTINCT user_id FROM (SELECT {parse_integer_sql("user_text")} AS user_id FROM login_requests) WHERE user_id >= 0)"""

LINKS_CTE = """
all_links AS (SELECT 'movie' AS side, * FROM movie_neighbors UNION ALL SELECT 'user', * FROM user_neighbors),
links AS (SELECT * FROM all_links WHERE isfinite(similarity))"""

VECTORS_CTE = """
all_vectors AS (
    SELECT side, id, features::DOUBLE[] AS features,
           len(features) = 40 AND len(list_filter(features, lambda x: isfinite(x))) = 40 AS is_valid
    FROM (SELECT 'movie' AS side, * FROM movie_vectors UNION ALL SELECT 'user', * FROM user_vectors)),
vectors AS (
    SELECT side, id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm
    FROM all_vectors WHERE is_valid)"""

COSINE_EXPR = (
    "round(list_dot_product(a.features, b.features) / (a.norm * b.norm + 1e-12), 9)"
)

EXACT_LINKS_CTE = f"""{VECTORS_CTE},
exact_links AS (
    SELECT *, row_number() OVER (PARTITION BY side, id ORDER BY similarity DESC, neighbor_id)::INT AS rank
    FROM (SELECT side, a.id, b.id AS neighbor_id, {COSINE_EXPR} AS similarity
          FROM vectors a JOIN vectors b USING (side) WHERE a.id <> b.id)
    QUALIFY rank <= 50)"""


def lists(links_table: str = "links", k: int = 50) -> str:
    """Build the `lists` CTE: the top `k` neighbors per ID, ranked by absolute similarity."""
    return f"""
lists AS (
    SELECT * FROM (
        SELECT side, id, row_number() OVER (
                   PARTITION BY side, id ORDER BY abs(similarity) DESC, similarity DESC, neighbor_id)::INT AS rank,
               neighbor_id, similarity
        FROM {links_table})
    WHERE rank <= {k})"""


def predictions_cte(pairs_table: str = "test_pairs") -> str:
    """Build the `predictions` CTE from `lists` and the current ratings: one row per user-movie pair and model."""
    return f"""
evidence AS (
    SELECT 'item' AS model, p.user_id, p.movie_id, l.similarity, r.rating AS amount
    FROM {pairs_table} p JOIN lists l ON l.side = 'movie' AND l.id = p.movie_id
    JOIN latest r ON r.user_id = p.user_id AND r.movie_id = l.neighbor_id
    UNION ALL
    SELECT 'user', p.user_id, p.movie_id, l.similarity, r.rating - m.mean_rating
    FROM {pairs_table} p JOIN lists l ON l.side = 'user' AND l.id = p.user_id
    JOIN latest r ON r.user_id = l.neighbor_id AND r.movie_id = p.movie_id
    JOIN means m ON m.user_id = l.neighbor_id),
estimates AS (
    SELECT model, user_id, movie_id, mean_rating, coalesce(n_support, 0)::INT AS n_support,
           shift + CASE WHEN model = 'user' THEN coalesce(mean_rating, 0) ELSE 0 END AS estimate
    FROM (SELECT *, unnest(['item', 'user']) AS model FROM {pairs_table})
    LEFT JOIN means USING (user_id)
    LEFT JOIN (SELECT model, user_id, movie_id, count(*) AS n_support,
                      sum(similarity * amount) / nullif(sum(abs(similarity)), 0) AS shift
               FROM evidence GROUP BY ALL) USING (model, user_id, movie_id)),
predictions AS (
    SELECT *, estimate IS NULL AS used_fallback, {clamp_sql("coalesce(estimate, fallback)")} AS prediction
    FROM (SELECT *, CASE WHEN model = 'item' THEN coalesce(mean_rating, 3)
                         ELSE coalesce(nullif(mean_rating, 0), (FROM overall)) END AS fallback
          FROM estimates))"""


PREDICTIONS_CTE = (
    f"{CURRENT_RATINGS_CTE}, {HOLDOUT_CTE}, {LINKS_CTE}, {lists()}, {predictions_cte()}"
)

_EVALUATOR_MEAN_SUBQUERY = (
    f"(SELECT coalesce(avg(rating), 3.5) FROM ratings WHERE {IS_USABLE})"
)

HALF_STAR_CTE = f"""{PREDICTIONS_CTE},
starred AS (
    SELECT *, {half_stars_sql(f"coalesce(item_raw, {_EVALUATOR_MEAN_SUBQUERY})")} AS item_stars,
           {half_stars_sql(f"coalesce(user_raw, {_EVALUATOR_MEAN_SUBQUERY})")} AS user_stars
    FROM (SELECT user_id, movie_id,
                 max(round(coalesce(estimate, mean_rating), 9)) FILTER (model = 'item') AS item_raw,
                 max(round(coalesce(estimate, mean_rating), 9)) FILTER (model = 'user') AS user_raw
          FROM estimates GROUP BY ALL))"""

# Defines `errors`: one row per test row and model, including the baseline.
ERRORS_CTE = """
errors AS (
    SELECT model, user_id, movie_id, rated_at, used_fallback, prediction - rating AS error
    FROM tested JOIN predictions USING (user_id, movie_id)
    UNION ALL
    SELECT 'baseline', user_id, movie_id, rated_at, false, (FROM overall) - rating FROM tested)"""

RMSE_AND_MAE = "sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae"


def agreement_cte(links_table: str) -> str:
    """Build the `shared` (co-rated movies) and `agreement` (overlap, Pearson correlation) CTEs per user pair."""
    return f"""
offered AS MATERIALIZED (
    SELECT user_id, neighbor_id, movie_id, rating FROM {links_table} JOIN latest ON user_id = id WHERE side = 'user'),
shared AS (
    SELECT a.user_id, a.neighbor_id,
           row_number() OVER (PARTITION BY a.user_id, a.neighbor_id
               ORDER BY (a.rating + b.rating) / 2 DESC, abs(a.rating - b.rating), a.movie_id)::INT AS rank,
           a.movie_id, coalesce(m.title, '') AS title, a.rating AS rating_a, b.rating AS rating_b
    FROM offered a JOIN latest b ON b.user_id = a.neighbor_id AND b.movie_id = a.movie_id
    LEFT JOIN movies m ON m.movie_id = a.movie_id),
agreement AS (
    SELECT l.id AS user_id, l.* EXCLUDE (side, id), coalesce(overlap, 0) AS overlap, pearson,
           coalesce(shared_list, []) AS shared
    FROM {links_table} l LEFT JOIN (
        SELECT user_id AS id, neighbor_id, count(*) AS overlap,
               CASE WHEN count(DISTINCT rating_a) > 1 AND count(DISTINCT rating_b) > 1
                    THEN round(corr(rating_a, rating_b), 9) END AS pearson,
               list(struct_pack(movie_id, title, rating_a, rating_b) ORDER BY rank) AS shared_list
        FROM shared GROUP BY user_id, neighbor_id) USING (id, neighbor_id)
    WHERE l.side = 'user')"""


def recommendations_cte(users_table: str = "means") -> str:
    """Build the `recommended` CTE: the top 10 movies per user and method, scoring every unrated movie."""
    return f"""
candidates AS (
    SELECT user_id, movie_id FROM {users_table}, (SELECT movie_id FROM movies UNION SELECT movie_id FROM latest)
    EXCEPT SELECT user_id, movie_id FROM latest), {predictions_cte("candidates")},
recommended AS (
    SELECT user_id, model AS method,
           row_number() OVER (PARTITION BY user_id, model ORDER BY round(prediction, 9) DESC, movie_id)::INT AS rank,
           movie_id, title, round(prediction, 9) AS score,
           round_even(2 * round(prediction, 9), 0) / 2 AS display_score, used_fallback
    FROM predictions LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10)"""
