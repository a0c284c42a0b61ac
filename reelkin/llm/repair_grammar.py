"""Minimum-cost conversation repair, using a CYK parser over a weighted grammar in Chomsky normal form.

Each row is encoded as one symbol: its role's initial (s, u, a, or o for any other role), uppercased if the row is
truncated, or `INVALID_SYMBOL`. Each derivation is a repair. A nonterminal describes a span after editing: either empty,
or a valid sequence of alternating turns identified by its first and last role. A chart cell holds the minimum
(cost, edit script) for each nonterminal. Since insertions have a positive cost, equal-cost scripts for the same span
are never prefixes of each other, so a span's minimum script is the concatenation of those of its two subspans.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import batched, product

INVALID_SYMBOL = "x"
VALID_TRANSITIONS = ("su", "ua", "au")
EPSILON = ""
NONTERMINALS = (EPSILON, "ss", "su", "sa", "uu", "ua", "au", "aa")
# A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
ACCEPTING_SYMBOLS = (EPSILON, "sa", "ua")
BINARY_RULES = [
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left, right in product(NONTERMINALS, repeat=2)
    if EPSILON in (left, right) or left[-1] + right[0] in VALID_TRANSITIONS
]

# Every split point is evaluated for spans of up to this many rows.
WINDOW = 12

_MAX_CACHED_CELLS = 2**15

Cell = dict[str, tuple[int, str]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; `truncation` is added for each truncated row not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncation: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"no cost may be negative, and an insertion must cost something: {self}"
            )


class Chart:
    """A CYK chart that caches cells by their span's symbols, so conversations with similar structure reuse them."""

    def __init__(self, costs: EditCosts, window: int = WINDOW):
        self._costs, self._window = costs, window
        self._cells: dict[str, Cell] = {}
        self._insertions: Cell = {role * 2: (costs.insert, "I") for role in "ua"}
        self._close(self._insertions)

    def parse(self, symbols: str) -> Cell:
        """Return the chart cell for a non-empty span of rows."""
        windows = (
            symbols[i : i + self._window] for i in range(0, len(symbols), self._window)
        )
        return merge_cells(
            [self._cells.get(window) or self._fill(window) for window in windows]
        )

    def _fill(self, symbols: str) -> Cell:
        cells = self._cells
        if len(cells) > _MAX_CACHED_CELLS:
            cells.clear()
        for length in range(1, len(symbols) + 1):
            for span in {
                symbols[i : i + length] for i in range(len(symbols) - length + 1)
            }:
                if span not in cells:
                    cells[span] = self._of_row(span) if length == 1 else {}
                    for split in range(1, length):
                        _apply_rules(
                            cells[span], cells[span[:split]], cells[span[split:]]
                        )
        return cells[symbols]

    def _of_row(self, symbol: str) -> Cell:
        """Build a single row's cell from the terminal rules.

        Longer spans need no separate insertion closure, because they start and end with cells that are already closed.
        """
        costs, role_initial = self._costs, symbol.lower()
        cell = {EPSILON: (costs.delete, "D")}
        if symbol != INVALID_SYMBOL:
            penalty = costs.truncation * symbol.isupper()
            cell |= {role * 2: (costs.rerole + penalty, "R") for role in "ua"}
            if role_initial * 2 in NONTERMINALS:
                cell[role_initial * 2] = (penalty, "K")
        self._close(cell)
        return cell

    def _close(self, cell: Cell) -> None:
        """Compute the insertion closure in place: insert turns before and after the span until no entry improves."""
        while _apply_rules(cell, self._insertions, cell) | _apply_rules(
            cell, cell, self._insertions
        ):
            pass


def merge_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans pairwise until one cell covers them all.

    Any derivation can be split between any two rows, so evaluating one split point of a long span is equivalent to
    evaluating all of them. This keeps the runtime linear in the number of rows.
    """
    while len(cells) > 1:
        merged = []
        for left, *right in batched(cells, 2):
            merged.append({} if right else left)
            if right:
                _apply_rules(merged[-1], left, *right)
        cells = merged
    return cells[0]


def get_min_cost_repair(cell: Cell) -> tuple[int, str]:
    """Return the cost and edit script of the minimum-cost repair of a full conversation."""
    return min(
        cell[nonterminal] for nonterminal in ACCEPTING_SYMBOLS if nonterminal in cell
    )


def _apply_rules(cell: Cell, left: Cell, right: Cell) -> bool:
    """Update `cell` with any better derivations from two adjacent spans, and return whether it changed."""
    has_changed = False
    for head, left_symbol, right_symbol in BINARY_RULES:
        if left_symbol in left and right_symbol in right:
            (left_cost, left_edits), (right_cost, right_edits) = (
                left[left_symbol],
                right[right_symbol],
            )
            candidate = (left_cost + right_cost, left_edits + right_edits)
            if head not in cell or candidate < cell[head]:
                cell[head], has_changed = candidate, True
    return has_changed
