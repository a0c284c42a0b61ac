"""Bottom-up trie construction for one run of paths: from the deepest level to the root, drop the last turn and regroup.

A run is a contiguous range of the globally sorted paths. Only nodes on a run's first or last path can have members in
another run. These *border* nodes hold partial aggregates and are merged with those of adjacent runs in a later pass;
all other nodes are final.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.functions.matrices import list_sizes
from reelkin.llm.arrays import mark_run_starts
from reelkin.llm.batches import Columns

DIGEST_BYTES = 16
AGGREGATE_COLUMNS = [
    "conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]
NODE_SCHEMA = """run long, depth long, key binary, parent_key binary, n_tokens long, border int,
    conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"""

_ON_FIRST_PATH, _ON_LAST_PATH = 1, 2


class _Path(NamedTuple):
    """A sequence of turns, stored as its hash, the size of its last turn, and its parent path (`stripped`)."""

    key: bytes | None
    n_tokens: int = 0
    stripped: "_Path | None" = None


@dataclass
class _Node:
    path: _Path
    border: int = 0
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str | None = None

    def absorb(self, other: "_Node") -> None:
        self.border |= other.border
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ends_sha256 = self.ends_sha256 or other.ends_sha256

    def finish(self) -> None:
        """Add the node's own contribution to its aggregates, once all its members have been merged."""
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * self.path.n_tokens

    def stripped(self) -> "_Node":
        """Return this node's contribution to its parent. A border node defers its aggregates until they are final."""
        if self.border:
            return _Node(self.path.stripped, self.border)
        return _Node(
            self.path.stripped,
            0,
            self.conv_id,
            self.n_convs,
            1,
            self.n_leaves,
            self.saved_tokens,
        )


def peel_paths(entries: pa.RecordBatch, turns_per_run: int) -> Iterator[Columns]:
    """Split sorted entries into runs and yield the `NODE_SCHEMA` rows of each run.

    Entries have `place`, `anchor`, `path` (concatenated turn digests), the turn `sizes` and the `AGGREGATE_COLUMNS`.
    """
    run_ids = np.cumsum(list_sizes(entries["sizes"]) + 1) // turns_per_run
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(run_ids)), len(entries)]
    ):
        input_nodes = []
        for prefix_digest, digests, sizes, *aggregates in _iter_rows(
            entries[start:end], "anchor", "path", "sizes", *AGGREGATE_COLUMNS
        ):
            path = _Path(prefix_digest)
            for i, size in enumerate(sizes):
                hash_input = (
                    path.key + digests[i * DIGEST_BYTES : (i + 1) * DIGEST_BYTES]
                )
                path = _Path(
                    hashlib.blake2b(hash_input, digest_size=DIGEST_BYTES).digest(),
                    size,
                    path,
                )
            input_nodes.append((len(sizes), _Node(path, 0, *aggregates)))
        input_nodes[0][1].border |= _ON_FIRST_PATH
        input_nodes[-1][1].border |= _ON_LAST_PATH
        yield _build_trie_nodes(input_nodes, entries["place"][start].as_py())


def peel_borders(nodes: pa.RecordBatch, is_everything: bool) -> Columns:
    """Merge the border nodes of consecutive runs into a single run and return its `NODE_SCHEMA` rows."""
    run_ids = nodes["run"].to_pylist()
    input_nodes = []
    first_run, last_run = min(run_ids), max(run_ids)
    for run_id, depth, key, parent_key, n_tokens, border, *aggregates in _iter_rows(
        nodes,
        "run",
        "depth",
        "key",
        "parent_key",
        "n_tokens",
        "border",
        *AGGREGATE_COLUMNS
    ):
        border_mask = (
            0
            if is_everything
            else _ON_FIRST_PATH * (run_id == first_run)
            | _ON_LAST_PATH * (run_id == last_run)
        )
        input_nodes.append(
            (
                depth,
                _Node(
                    _Path(key, n_tokens, _Path(parent_key)),
                    border & border_mask,
                    *aggregates
                ),
            )
        )
    return _build_trie_nodes(input_nodes, first_run)


def _build_trie_nodes(input_nodes: Iterable[tuple[int, _Node]], run_id: int) -> Columns:
    nodes_by_depth = defaultdict(list)
    for depth, node in input_nodes:
        nodes_by_depth[depth].append(node)
    carried_nodes, rows = [], []
    for depth in range(max(nodes_by_depth), -1, -1):
        nodes: dict[bytes, _Node] = {}
        for node in nodes_by_depth.pop(depth, []) + carried_nodes:
            if nodes.setdefault(node.path.key, node) is not node:
                nodes[node.path.key].absorb(node)
        for key, node in nodes.items():
            if not node.border:
                node.finish()
            parent_key = node.path.stripped.key if depth else None
            aggregates = (
                node.conv_id,
                node.n_convs,
                node.n_children,
                node.n_leaves,
                node.saved_tokens,
                node.ends_sha256,
            )
            rows.append(
                (
                    run_id,
                    depth,
                    key,
                    parent_key,
                    node.path.n_tokens,
                    node.border,
                    *aggregates,
                )
            )
        carried_nodes = [node.stripped() for node in nodes.values()]
    return list(map(list, zip(*rows, strict=True)))


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns), strict=True)
