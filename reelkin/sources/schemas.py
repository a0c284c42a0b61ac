"""Explicit schemas for the input tables. Schemas are never inferred."""

RATINGS = (
    "row_no bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint"
)
HOLDOUT_RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES = "movie_id bigint, title string, genres string"
TEXT = "raw_line string"
LINES = "line_id bigint, file_name string, line_no bigint, raw_line string"
LOGIN_REQUESTS = "request_id bigint, requested_at timestamp_ntz, user_text string"
NEIGHBORS = "id bigint, neighbor_id bigint, similarity double"
VECTORS = "id bigint, features array<float>"

INPUT_TABLES = {
    "ratings": RATINGS,
    "holdout_ratings": HOLDOUT_RATINGS,
    "movies": MOVIES,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "login_requests": LOGIN_REQUESTS,
    "movie_neighbors": NEIGHBORS,
    "user_neighbors": NEIGHBORS,
    "movie_vectors": VECTORS,
    "user_vectors": VECTORS,
}

# Lookup key of each table that is read by key. These tables are always hash-bucketed on that key.
LOOKUP_KEYS = {
    "movie_neighbors": "id",
    "user_neighbors": "id",
    "movie_lists": "id",
    "user_lists": "id",
    "movie_offers": "neighbor_id",
    "known_movies": "movie_id",
    "movie_tiers": "tier",
    "current_ratings": "user_id",
    "user_means": "user_id",
    "recommendations": "user_id",
    "user_answers": "user_id",
    "login_answers": "request_id",
}

# Mappings from table column names to CSV header names.
RATING_FILE_HEADER = {
    "user_id": "userId",
    "movie_id": "movieId",
    "rating": "rating",
    "rated_at": "timestamp",
}
MOVIE_FILE_HEADER = {"movie_id": "movieId", "title": "title", "genres": "genres"}
