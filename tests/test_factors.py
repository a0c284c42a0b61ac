import numpy as np
import pytest
from reelkin.settings import FactorSettings
from tests import brute_force
from tests.support import read_rows


@pytest.fixture(scope="module")
def rows(odd_dir):
    return brute_force.get_training_rows(read_rows(odd_dir, "ratings"))


@pytest.fixture(scope="module")
def stored(odd_dir):
    return brute_force.filter_valid_vectors(read_rows(odd_dir, "movie_vectors"))


def compute_top_unrated_movies(rating_rows, user_vectors, movie_vectors, top_n):
    rated_pairs = {row[:2] for row in rating_rows}
    return [
        (user_id, rank, movie_id, -negated_score)
        for user_id, user_vector in user_vectors.items()
        for rank, (negated_score, movie_id) in enumerate(
            sorted(
                (-float(user_vector @ movie_vectors[movie_id]), movie_id)
                for movie_id in movie_vectors
                if (user_id, movie_id) not in rated_pairs
            )[:top_n],
            1,
        )
    ]


def test_factor_settings_reject_zero_penalty():
    with pytest.raises(ValueError):
        FactorSettings(penalty=0)
