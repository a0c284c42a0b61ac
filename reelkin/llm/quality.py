"""A quality classifier that ranks documents with a Bradley-Terry model and rejects the lowest quantile.

A document's strength is a weighted sum of its text statistics, and the odds that it is preferred to another document
are the exponential of their difference in strength. The weights are fitted on preference pairs. Since the model only
ranks documents, the decision threshold is set at a quantile of the strengths of the whole corpus.
"""

import logging
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from reelkin.functions.matrices import from_matrix, to_matrix
from reelkin.llm.batches import select_id_and_text, map_texts, apply_text_kernel
from reelkin.llm.labels import sample_labelled_docs
from reelkin.llm.text_statistics import compute_text_statistics
from reelkin.settings import SEED
from reelkin.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_ROWS_PER_LABEL = 10_000
N_PAIRS = 60_000
PASS_SCORE = 0.3

_L2_PENALTY = 1e-6
_NEWTON_STEPS = 25
# Strengths are quantized and clipped so that their histogram stays small for any corpus and gives exact quantiles.
_STRENGTH_STEP, _MAX_STRENGTH = 1 / 64, 256


class QualityModel(NamedTuple):
    """Feature weights and calibration statistics of a fitted quality model.

    `parting` is the strength threshold that best separates the labelled rows. `bad_below` and `good_below` are the
    fractions of bad and good rows below it.
    """

    weights: np.ndarray | None
    parting: float = 0.0
    bad_below: float = 1.0
    good_below: float = 0.0

    def strengths(self, texts: pa.Array) -> np.ndarray:
        raw_strengths = (
            np.zeros(len(texts))
            if self.weights is None
            else _extract_features(texts) @ self.weights
        )
        return np.clip(
            np.round(raw_strengths / _STRENGTH_STEP) * _STRENGTH_STEP,
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows_per_label: int = MAX_ROWS_PER_LABEL
) -> QualityModel:
    """Fit the model on `N_PAIRS` preference pairs, each preferring a document with `label` 1 to one with label 0.

    Pairs are drawn from a sample of up to `max_rows_per_label` documents per label. The features are collected to the
    driver, but the texts are not. If either label is missing, there are no pairs and all documents get equal strength.
    """
    sample_df = sample_labelled_docs(docs, labels, max_rows_per_label).rows
    features_df = map_texts(
        sample_df,
        "text",
        lambda texts: [from_matrix(_extract_features(texts))],
        "features array<double>",
    )
    table = features_df.toArrow().sort_by("doc_id")
    is_good = table["label"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        logger.warning(
            "the quality labels are not of both kinds, so every document will pass"
        )
        return QualityModel(None)
    features = to_matrix(table["features"])
    rng = np.random.default_rng(SEED)
    weights = fit_preferences(
        rng.choice(features[is_good], N_PAIRS) - rng.choice(features[~is_good], N_PAIRS)
    )
    strengths = features @ weights
    threshold = _find_best_threshold(strengths, is_good)
    return QualityModel(
        weights,
        threshold,
        np.mean(strengths[~is_good] < threshold),
        np.mean(strengths[is_good] < threshold),
    )


def fit_preferences(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights that minimize logistic loss, using Newton's method. Each row is winner minus loser features."""
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = 0.5 - 0.5 * np.tanh(feature_diffs @ weights / 2)
        gradient = _L2_PENALTY * weights - feature_diffs.T @ error_probs / len(
            error_probs
        )
        hessian = (
            (feature_diffs.T * (error_probs * (1 - error_probs)))
            @ feature_diffs
            / len(error_probs)
        )
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def score_quality(
    docs: DataFrame, model: QualityModel, reject_fraction: float | None = None
) -> DataFrame:
    """Return `doc_id`, `strength`, a `score` in [0, 1] and `predicted` (1 if `score >= PASS_SCORE`) for every row.

    The score increases with strength and equals `PASS_SCORE` at the `reject_fraction` quantile of all rows, which
    defaults to the estimated fraction of bad rows. Rows with equal strength, such as duplicates, pass or fail together,
    whichever is closer to the target fraction. Null text is scored as empty text, whose statistics are all zero.
    Texts are never truncated. Other columns are dropped, and an empty input returns no rows.
    """
    strengths_df = materialize(_predict_strengths(docs, model))
    threshold = _find_quantile_threshold(strengths_df, model, reject_fraction)
    score = 1 / (1 + exp(threshold - col("strength") + math.log(1 / PASS_SCORE - 1)))
    return strengths_df.select(
        "*", score.alias("score"), (score >= PASS_SCORE).cast("int").alias("predicted")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that pass `score_quality`, preserving all input columns regardless of their names.

    Rows are materialized with their strengths before the threshold is computed, so no text is scored twice or shuffled.
    """
    temp_columns = [f"column_{i}" for i in range(len(docs.columns))]
    scored_df = materialize(
        docs.select("*", apply_text_kernel(model.strengths, "double")).toDF(
            *temp_columns, "strength"
        )
    )
    threshold = _find_quantile_threshold(scored_df, model, reject_fraction)
    return (
        scored_df.filter(col("strength") >= threshold)
        .drop("strength")
        .toDF(*docs.columns)
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the text statistics and their square roots, so the model can weight small and large values differently."""
    stats = compute_text_statistics(texts)
    return np.hstack([np.sqrt(stats), stats])


def _predict_strengths(docs: DataFrame, model: QualityModel) -> DataFrame:
    return map_texts(
        select_id_and_text(docs),
        "text",
        lambda texts: [model.strengths(texts)],
        "strength double",
    )


def _find_best_threshold(strengths: np.ndarray, is_good: np.ndarray) -> float:
    values, inverse_indices = np.unique(strengths, return_inverse=True)
    error_deltas = np.cumsum(np.bincount(inverse_indices, np.where(is_good, 1, -1)))
    return _candidate_thresholds(values)[np.append(0, error_deltas).argmin()]


def _find_quantile_threshold(
    strengths_df: DataFrame, model: QualityModel, reject_fraction: float | None
) -> float:
    """Return the threshold, midway between observed strengths, that comes closest to rejecting `reject_fraction`."""
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError(
            f"the share to reject must be from 0 to 1, not {reject_fraction}"
        )
    values, counts = np.array(
        sorted(strengths_df.groupBy("strength").count().collect()) or [(0.0, 1)]
    ).T
    if reject_fraction is None:
        # Both bad and good rows fall below the model's threshold, so use the adjusted count estimate (Forman, 2008).
        fraction_below = counts[values < model.parting].sum() / counts.sum()
        rate_gap = model.bad_below - model.good_below
        reject_fraction = (
            (fraction_below - model.good_below) / rate_gap if rate_gap > 0 else 0.0
        )
    cumulative_fractions = np.append(0, np.cumsum(counts)) / counts.sum()
    return _candidate_thresholds(values)[
        np.abs(cumulative_fractions - reject_fraction).argmin()
    ]


def _candidate_thresholds(values: np.ndarray) -> list[float]:
    """Return the midpoints of the ascending values, plus one threshold below the first and one above the last."""
    return [
        float(values[0] - 1),
        *((values[1:] + values[:-1]) / 2).tolist(),
        float(values[-1] + 1),
    ]
