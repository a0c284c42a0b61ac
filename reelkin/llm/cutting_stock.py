"""The cutting-stock LP relaxation of bin packing (Gilmore and Gomory, 1961), which allows fractional bin counts."""

import numpy as np

_TOLERANCE = 1e-7
_COLUMNS_PER_PRICING = 32


def solve_lp_relaxation(
    counts: np.ndarray, max_steps: int
) -> list[tuple[dict[int, int], float]]:
    """Return (pattern, fractional bin count) pairs that exactly cover `counts`. A pattern maps length to copies.

    Uses column generation: each of at most `max_steps` simplex pivots adds a pattern with negative reduced cost.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    basis = np.diag(capacity // lengths)
    basis_inverse = np.diag(1 / basis.diagonal())
    n_bins, duals, candidates = (
        basis_inverse @ counts[lengths],
        basis_inverse.sum(axis=0),
        [],
    )
    for _ in range(max_steps):
        candidates = [
            pattern for pattern in candidates if duals @ pattern > 1 + _TOLERANCE
        ]
        candidates = candidates or _find_improving_patterns(lengths, duals, capacity)
        if not candidates:
            break
        entering = candidates.pop()
        support = np.flatnonzero(entering)
        direction = basis_inverse[:, support] @ entering[support]
        positive_rows = np.flatnonzero(direction > _TOLERANCE)
        nonzero_rows = np.flatnonzero(direction)
        leaving = positive_rows[
            (n_bins[positive_rows] / direction[positive_rows]).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step_size = n_bins[leaving] / direction[leaving]
        duals -= (duals @ entering - 1) * pivot_row
        basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        n_bins = np.maximum(n_bins - step_size * direction, 0)
        basis_inverse[leaving], n_bins[leaving], basis[leaving] = (
            pivot_row,
            step_size,
            entering,
        )
    return [
        (
            dict(
                zip(
                    lengths[pattern > 0].tolist(),
                    pattern[pattern > 0].tolist(),
                    strict=True,
                )
            ),
            bin_count,
        )
        for pattern, bin_count in zip(basis, n_bins.tolist(), strict=True)
    ]


def _find_improving_patterns(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Solve the knapsack pricing problem and return patterns with negative reduced cost, best last.

    For each of the top `_COLUMNS_PER_PRICING` lengths, only the best pattern containing it is considered.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for free_space, n_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    ):
        if n_fitting:
            values = duals[:n_fitting] + best_value[free_space - lengths[:n_fitting]]
            best_value[free_space], last_item[free_space] = (
                max(values.max(), 0),
                values.argmax(),
            )
    values = duals + best_value[capacity - lengths]
    patterns = []
    for item in np.argsort(values)[-_COLUMNS_PER_PRICING:]:
        if values[item] > 1 + _TOLERANCE:
            items = [item]
            free_space = capacity - lengths[item]
            while best_value[free_space] > 0:
                items.append(last_item[free_space])
                free_space -= lengths[items[-1]]
            patterns.append(np.bincount(items, minlength=len(lengths)))
    return patterns
