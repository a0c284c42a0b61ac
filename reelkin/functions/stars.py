"""Clamping, rounding and formatting for the half-star rating scale."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    rint,
    when,
)

from reelkin.settings import MAX_STARS, MIN_STARS

# Compare computed values at this precision so that floating-point summation order cannot affect tie-breaking.
DECIMALS = 9


def is_finite(column: str) -> Column:
    """Check that the value is finite, propagating nulls. Uses a range filter to allow Parquet predicate pushdown."""
    return expr(f"{column} > double('-inf') AND {column} < double('inf')")


def clamp_rating(value: Column) -> Column:
    """Clamp the value to [`MIN_STARS`, `MAX_STARS`], preserving nulls."""
    return when(
        value.isNotNull(), least(greatest(value, lit(MIN_STARS)), lit(MAX_STARS))
    )


def round_to_half_star(value: Column) -> Column:
    """Round to the nearest multiple of 0.5. Ties round to the whole star, so 2.25 becomes 2 and 2.75 becomes 3."""
    return rint(value * 2) / 2


def to_half_star_rating(value: Column) -> Column:
    """Round to the nearest half star and clamp to the rating scale."""
    return clamp_rating(round_to_half_star(value))


def ranking_score(value: Column) -> Column:
    """Clamp the value to the rating scale and round it to `DECIMALS` places.

    This runs for every candidate movie, so it avoids the BigDecimal overhead of Spark's `round`.
    """
    scale = 10.0**DECIMALS
    return floor(clamp_rating(value) * scale + 0.5) / scale


def scaled_ranking_scores(values: np.ndarray) -> np.ndarray:
    """Compute `ranking_score` on executors as integers scaled by `10**DECIMALS`. NaN ranks highest, as in Spark."""
    return np.floor(
        np.fmin(np.maximum(values, MIN_STARS), MAX_STARS) * 10.0**DECIMALS + 0.5
    ).astype(np.int64)


def format_rating(value: Column) -> Column:
    """Format a rating with one decimal place, e.g. `4.0`."""
    return format_string("%.1f", value)
