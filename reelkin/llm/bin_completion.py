"""Bin packing by bin completion (Korf, 2003), on a histogram of item lengths.

The search fills one bin at a time, starting with the largest remaining item and branching on its undominated
completions. Best-fit decreasing supplies the incumbents, and a branch is pruned as soon as its waste rules out a
better solution. Items of equal length are interchangeable, so a pattern can be applied to many bins at once, and the
cost of the search depends on the capacity but not on the number of items.

Depth-first search rarely backtracks to its earliest decisions. If the result is well above the lower bound, the search
is rerun on the items that remain after fixing the patterns from the rounded-down cutting-stock LP relaxation.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from reelkin.llm.cutting_stock import solve_lp_relaxation

MAX_STEPS = 6000
# Skip the second search if the packing is within this relative gap of the lower bound.
OPTIMALITY_GAP = 0.004

_LEVELS_PER_INCUMBENT = 16

# The (length, number of copies) pairs in one bin.
BinContents = tuple[tuple[int, int], ...]


class Pattern(NamedTuple):
    filling: BinContents
    n_bins: int


def bins_used(patterns: list[Pattern]) -> int:
    return sum(pattern.n_bins for pattern in patterns)


def pack_lengths(
    counts: Mapping[int, int], capacity: int, max_steps: int = MAX_STEPS
) -> list[Pattern]:
    """Pack `counts[length]` items of each length, never using more bins than best-fit decreasing.

    The result is optimal unless the search is cut off after evaluating `max_steps` bin completions.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    remaining = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    initial_packing = _BranchAndBound(remaining.copy(), max_steps).run()
    if bins_used(initial_packing) <= (1 + OPTIMALITY_GAP) * lower_bound(remaining):
        return initial_packing
    lp_patterns = []
    for contents, lp_bins in solve_lp_relaxation(remaining, max_steps):
        if n_bins := min(
            int(lp_bins),
            *(int(remaining[length]) // copies for length, copies in contents.items()),
        ):
            lp_patterns.append(
                Pattern(tuple(sorted(contents.items(), reverse=True)), n_bins)
            )
            remaining[list(contents)] -= n_bins * np.array(list(contents.values()))
    return min(
        initial_packing,
        lp_patterns + _BranchAndBound(remaining, max_steps).run(),
        key=bins_used,
    )


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Place each item, longest first, in the fullest bin it fits. `counts` is indexed by length, 0 to capacity."""
    capacity = len(counts) - 1
    bins_by_space: list[tuple[int, BinContents, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(bins_by_space, (length,))
            free_space, contents, n_bins = (
                bins_by_space.pop(idx)
                if idx < len(bins_by_space)
                else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // copies)
            if contents and n_filled < n_bins:
                insort(bins_by_space, (free_space, contents, n_bins - n_filled))
            insort(
                bins_by_space,
                (free_space - copies * length, (*contents, (length, copies)), n_filled),
            )
            remaining -= copies * n_filled
    return [Pattern(contents, n_bins) for _, contents, n_bins in bins_by_space]


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count: total item length plus the unavoidable waste next to long items."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    residuals = lengths[: (capacity + 1) // 2]
    waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return int(-(-(counts @ lengths + waste) // capacity))


class _BranchAndBound:
    """Depth-first branch and bound. `_counts` holds the items not yet packed by the patterns in `_path`."""

    def __init__(self, counts: np.ndarray, max_steps: int):
        self._counts = counts
        self._capacity = len(counts) - 1
        self._steps_left = max_steps
        self._path: list[Pattern] = []
        self._incumbent = best_fit_decreasing(counts)
        self._bins_to_beat = bins_used(self._incumbent)

    def run(self) -> list[Pattern]:
        open_nodes = [self._branches()]
        while open_nodes and self._steps_left > 0:
            should_prune = lower_bound(self._counts) >= self._bins_to_beat
            pattern = None if should_prune else next(open_nodes[-1], None)
            if pattern is None:
                open_nodes.pop()
                if self._path:
                    self._apply(self._path.pop(), -1)
                continue
            self._path.append(pattern)
            self._apply(pattern, 1)
            if len(self._path) % _LEVELS_PER_INCUMBENT == 0 or not self._counts.any():
                self._finish_by_best_fit()
            open_nodes.append(self._branches())
        return self._incumbent

    def _apply(self, pattern: Pattern, sign: int) -> None:
        self._bins_to_beat -= sign * pattern.n_bins
        for length, copies in pattern.filling:
            self._counts[length] -= sign * copies * pattern.n_bins

    def _finish_by_best_fit(self) -> None:
        greedy_patterns = best_fit_decreasing(self._counts)
        if bins_used(greedy_patterns) < self._bins_to_beat:
            self._incumbent, self._bins_to_beat = (
                self._path + greedy_patterns,
                bins_used(greedy_patterns),
            )

    def _spare_room(self) -> int:
        """Return the maximum total waste the remaining bins can have while still improving on the incumbent."""
        return (self._bins_to_beat - 1) * self._capacity - int(
            self._counts @ np.arange(self._capacity + 1)
        )

    def _branches(self) -> Iterator[Pattern]:
        """Yield each pattern for as many bins as possible, then for a single bin to keep the search complete."""
        single_bin_patterns = []
        for contents, waste in self._undominated_fillings():
            n_bins = min(
                int(self._counts[length]) // copies for length, copies in contents
            )
            n_bins = (
                min(n_bins, max(1, self._spare_room() // waste)) if waste else n_bins
            )
            yield Pattern(contents, n_bins)
            if n_bins > 1:
                single_bin_patterns.append(Pattern(contents, 1))
        yield from single_bin_patterns

    def _undominated_fillings(self) -> Iterator[tuple[BinContents, int]]:
        """Yield (contents, waste) for each undominated bin containing the largest item, least waste first."""
        other_counts = self._counts.copy()
        largest = int(np.flatnonzero(other_counts)[-1])
        other_counts[largest] -= 1
        free_space = self._capacity - largest
        candidates = _CandidateItems(other_counts[: free_space + 1])
        for waste in range(free_space + 1):
            for completion in candidates.subsets(free_space - waste):
                self._steps_left -= 1
                if self._steps_left < 0 or waste > self._spare_room():
                    return
                if not candidates.dominates(completion, waste):
                    contents = completion | {largest: completion.get(largest, 0) + 1}
                    yield tuple(sorted(contents.items(), reverse=True)), waste
                    if completion == {free_space: 1}:
                        return


class _CandidateItems:
    """The items that could complete a bin. Subset sums are stored as integer bitsets."""

    def __init__(self, counts: np.ndarray):
        free_space = len(counts) - 1
        self._counts = {
            length: count for length, count in enumerate(counts.tolist()) if count
        }
        self._lengths = sorted(self._counts, reverse=True)
        # Entry i holds the subset sums reachable with the first i lengths.
        self._reachable = [1]
        for length in self._lengths:
            sums = self._reachable[-1]
            for _ in range(min(self._counts[length], free_space // length)):
                sums |= sums << length
            self._reachable.append(sums & ((2 << free_space) - 1))

    def subsets(
        self, total: int, n_lengths: int | None = None
    ) -> Iterator[dict[int, int]]:
        """Yield every subset summing to `total`. Subsets without short items come first, as those fit anywhere."""
        if total == 0:
            yield {}
        elif self._reachable[-1] >> total & 1:
            for idx, shortest in enumerate(self._lengths[:n_lengths]):
                for copies in range(
                    1, min(self._counts[shortest], total // shortest) + 1
                ):
                    remainder = total - copies * shortest
                    if self._reachable[idx] >> remainder & 1:
                        yield from (
                            subset | {shortest: copies}
                            for subset in self.subsets(remainder, idx)
                        )

    def dominates(self, completion: dict[int, int], waste: int) -> bool:
        """Return whether an excluded item fits in the waste, or can replace one shorter item or several items."""
        sums, multi_item_sums = 1, 0
        for length, copies in completion.items():
            for _ in range(copies):
                multi_item_sums |= (sums - 1) << length
                sums |= sums << length
        excluded = sum(
            1 << length
            for length, count in self._counts.items()
            if count > completion.get(length, 0)
        )
        return bool(multi_item_sums & excluded) or any(
            sums << gain & excluded for gain in range(1, waste + 1)
        )
