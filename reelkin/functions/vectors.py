"""Column expressions for latent factor vectors. Dot products and norms are computed in double precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from reelkin.functions.matrices import from_matrix, normalize_rows
from reelkin.functions.stars import DECIMALS
from reelkin.settings import N_FACTORS

# Added to the denominator so that cosine similarity with a zero vector is 0.
COSINE_EPSILON = 1e-12


def is_valid_vector(vector_col: str, n_factors: int = N_FACTORS) -> Column:
    """Check that the array contains exactly `n_factors` values, all finite. Never returns null."""
    all_finite = f"forall({vector_col}, x -> abs(x) < double('inf'))"
    return expr(f"coalesce(size({vector_col}) = {n_factors} AND {all_finite}, false)")


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two equal-length arrays."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, x) -> sum + x)"
    )


def norm(vector_col: str) -> Column:
    """Compute the L2 norm."""
    return expr(f"sqrt(aggregate({vector_col}, 0D, (sum, x) -> sum + double(x) * x))")


def cosine(left: str, right: str, left_norm: str, right_norm: str) -> Column:
    """Compute cosine similarity from two vectors and their norms, rounded as stored in the neighbour tables."""
    return F.round(
        dot(left, right) / (col(left_norm) * col(right_norm) + COSINE_EPSILON), DECIMALS
    )


def random_unit_vector(key_col: str, n_factors: int, seed: int) -> Column:
    """Generate a uniformly random unit vector that is deterministic for a given `key_col` value and seed."""

    @arrow_udf("array<float>")
    def unit_vector_udf(hashes: pa.Array) -> pa.Array:
        radius, angle = np.split(
            _draw_uniform(hashes.to_numpy().view(np.uint64), 2 * n_factors), 2, axis=1
        )
        gaussian = np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
        return from_matrix(normalize_rows(gaussian).astype(np.float32))

    return unit_vector_udf(expr(f"xxhash64({seed}L, {key_col})"))


def _draw_uniform(seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Draw `n_draws` uniform values in (0, 1) per seed using SplitMix64, which vectorizes across seeds."""
    bits = (
        seeds[:, None] + np.arange(1, n_draws + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52
