"""Brute-force reference implementations used to verify the distributed numerical operators."""

import math
from collections import defaultdict

import numpy as np


def get_training_rows(ratings) -> list[tuple]:
    """Return (user, movie, rating) for each valid row of a ratings table."""
    rows = (row[1:4] for row in ratings)
    return [row for row in rows if None not in row and math.isfinite(row[2])]


def filter_valid_vectors(rows, n_factors: int = 40) -> dict[int, np.ndarray]:
    vectors = {key: np.array(features, float) for key, features in rows}
    return {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == n_factors and np.isfinite(vector).all()
    }


def compute_cosine_matrix(
    vectors: dict[int, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and their cosine similarity matrix, with negative infinity on the diagonal."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[key] for key in ids], float)
    norms = np.linalg.norm(matrix, axis=1)
    scores = np.round(matrix @ matrix.T / (np.outer(norms, norms) + 1e-12), 9)
    np.fill_diagonal(scores, -np.inf)
    return ids, scores


def neighbors(vectors: dict[int, np.ndarray], k: int) -> list[tuple]:
    """Return the exact top-k neighbours as (id, rank, neighbour, similarity) by comparing all pairs."""
    ids, scores = compute_cosine_matrix(vectors)
    top_k_indices = np.argsort(-scores, axis=1, kind="stable")[
        :, : min(k, len(ids) - 1)
    ]
    return [
        (int(ids[row]), rank, int(ids[column]), float(scores[row, column]))
        for row, columns in enumerate(top_k_indices)
        for rank, column in enumerate(columns, 1)
    ]


def validate_and_compute_recall(
    actual, vectors: dict[int, np.ndarray], k: int
) -> float:
    """Assert that neighbour lists are complete, sorted and correctly scored, and return recall@k, allowing for ties."""
    ids, scores = compute_cosine_matrix(vectors)
    k = min(k, len(ids) - 1)
    query_ids, ranks, neighbor_ids, similarities = (
        np.array(column).reshape(len(ids), k) for column in zip(*sorted(actual))
    )
    assert (query_ids == ids[:, None]).all() and (ranks == np.arange(1, k + 1)).all()
    expected_scores = np.take_along_axis(
        scores, np.searchsorted(ids, neighbor_ids), axis=1
    )
    assert np.abs(expected_scores - similarities).max() < 2e-9
    diffs = np.diff(similarities, axis=1)
    assert (
        (diffs < 0) | ((diffs == 0) & (neighbor_ids[:, 1:] > neighbor_ids[:, :-1]))
    ).all()
    return (expected_scores >= np.sort(scores, axis=1)[:, [-k]] - 1e-5).mean()


def solve_als_half_step(
    rows, fixed_factors: dict[int, np.ndarray], penalty: float = 0.1
) -> dict[int, np.ndarray]:
    """Solve for each id's factors from (id, other_id, rating) rows, holding the other side's factors fixed."""
    equations_by_id = defaultdict(list)
    for key, other_id, rating in rows:
        equations_by_id[key].append([*fixed_factors[other_id], rating])
    factors = {}
    for key, equations in equations_by_id.items():
        n_factors = len(equations[0]) - 1
        augmented = np.vstack(
            [
                equations,
                math.sqrt(penalty * len(equations)) * np.eye(n_factors, n_factors + 1),
            ]
        )
        factors[key] = np.linalg.lstsq(augmented[:, :-1], augmented[:, -1])[0]
    return factors


def fit_als(
    rows, users: dict[int, np.ndarray], penalty: float = 0.1, n_rounds: int = 10
) -> tuple[dict, dict]:
    """Return user and movie factors after `n_rounds` of ALS, starting from `users` and solving for movies first."""
    for _ in range(n_rounds):
        movies = solve_als_half_step(
            [(movie, user, rating) for user, movie, rating in rows], users, penalty
        )
        users = solve_als_half_step(rows, movies, penalty)
    return users, movies


def refit_als(rows, initial_movies: dict[int, np.ndarray], n_rounds: int):
    """Yield the user factors, movie factors, loss and RMSE after each round of warm-started ALS."""
    movies = {movie: initial_movies.get(movie, np.zeros(40)) for _, movie, _ in rows}
    for _ in range(n_rounds):
        users = solve_als_half_step(rows, movies)
        movies = solve_als_half_step(
            [(movie, user, rating) for user, movie, rating in rows], users
        )
        rmse = compute_rmse(rows, users, movies)
        l2_term = np.mean(
            [
                users[user] @ users[user] + movies[movie] @ movies[movie]
                for user, movie, _ in rows
            ]
        )
        yield users, movies, float(rmse**2 + 0.1 * l2_term), rmse


def compute_rmse(
    rows, users: dict[int, np.ndarray], movies: dict[int, np.ndarray]
) -> float:
    return math.sqrt(
        np.mean(
            [
                (rating - users[user] @ movies[movie]) ** 2
                for user, movie, rating in rows
            ]
        )
    )
