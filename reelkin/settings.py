"""Default settings and constants shared by all jobs."""

from dataclasses import dataclass

# Entity types. Movie ids and user ids are separate namespaces.
MOVIE = "movie"
USER = "user"
SIDES = (MOVIE, USER)

# Prediction methods, and the entity type whose neighbour lists each method uses.
BASELINE = "baseline"
ITEM_BASED = "item"
USER_BASED = "user"
METHODS = (ITEM_BASED, USER_BASED)
SIDE_BY_METHOD = {ITEM_BASED: MOVIE, USER_BASED: USER}

# Rating bounds, and the fallback ratings used by serving and the half-star evaluator when there is no data.
MIN_STARS = 0.5
MAX_STARS = 5.0
SERVING_DEFAULT_STARS = 3.0
EVALUATOR_DEFAULT_STARS = 3.5

# Lengths of the stored and displayed lists.
N_NEIGHBORS = 50
TOP_N = 10
N_SIMILAR_USERS = 10
N_TOP_SHARED = 5

# Minimum number of co-rated movies required to compute a correlation between two users.
MIN_OVERLAP = 2

N_FACTORS = 40
TRAIN_FRACTION = 0.8
SEED = 42

# Fraction of the true nearest neighbours that approximate search aims to find.
TARGET_RECALL = 0.98


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for alternating least squares (ALS) training."""

    n_factors: int = N_FACTORS
    penalty: float = 0.1
    n_rounds: int = 10
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_factors < 1 or self.n_rounds < 1 or self.penalty <= 0:
            raise ValueError(
                f"factors, rounds and penalty must all be positive: {self}"
            )


@dataclass(frozen=True)
class SearchSettings:
    """Settings for nearest-neighbour search by cosine similarity.

    A `recall` of 1 selects exact search. `cell_size` is the mean number of vectors per index cell, and `n_probes`
    is the number of cells that approximate search probes per vector. If omitted, they are derived from the
    number of vectors and the target recall.
    """

    n_neighbors: int = N_NEIGHBORS
    recall: float = TARGET_RECALL
    cell_size: int | None = None
    n_probes: int | None = None

    def __post_init__(self) -> None:
        if self.n_neighbors < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                f"need at least one neighbour and a recall in (0, 1]: {self}"
            )

    @property
    def exact(self) -> bool:
        return self.recall == 1


DEFAULT_FACTORS = FactorSettings()
APPROXIMATE_SEARCH = SearchSettings()
EXACT_SEARCH = SearchSettings(recall=1.0)
