"""Shingle set similarity: filter the pairs in a tile by bitmap signature, then verify by exact intersection.

Each shingle flips one hashed bit of its set's signature (Sandes, Teodoro and Melo, 2020). Every bit that differs
between two signatures implies a shingle in only one of the sets, so the overlap is at most
(|A| + |B| - Hamming distance) / 2.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelkin.llm.arrays import unflatten_bytes, sizes_to_offsets
from reelkin.llm.batches import Columns
from reelkin.llm.shingles import ShingleSets

BITS_PER_SHINGLE = 4
MIN_BITS, MAX_BITS = 64, 2**14

CANDIDATE_SCHEMA = "cell long, left_id long, right_id long, has_more boolean"
EDGE_SCHEMA = "left_doc long, right_doc long, similarity double"


def is_similar(overlap: np.ndarray, size_sums: np.ndarray, percent: int) -> np.ndarray:
    """Return whether the Jaccard similarity is at least `percent` percent, using exact integer arithmetic."""
    return 100 * overlap >= percent * (size_sums - overlap)


def compute_signatures(sets: ShingleSets) -> pa.Array:
    """Return each set's bitmap signature. Widths are powers of two, so a bitmap can be folded to a smaller one."""
    target_bits = np.clip(BITS_PER_SHINGLE * sets.sizes(), MIN_BITS, MAX_BITS)
    widths = 2 ** np.ceil(np.log2(target_bits)).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    set_idx = sets.owners()
    bits = np.zeros(offsets[-1], np.uint8)
    np.bitwise_xor.at(
        bits, offsets[set_idx] + (sets.hashes & (widths[set_idx] - 1)), np.uint8(1)
    )
    return unflatten_bytes(np.packbits(bits), offsets // 8)


def propose_pairs(tile: pa.RecordBatch, percent: int, quota: int) -> Columns:
    """Return the candidate (left, right) pairs of sets in the tile that pass the bitmap filter.

    Pairs already in the same component are skipped. If the tile averages more than `quota` pairs per set, each left
    set is limited to `quota` pairs, and `has_more` flags those whose candidates were truncated.
    """
    tile = tile.sort_by("set_id")
    ids, sizes, components = (
        tile[name].to_numpy() for name in ("set_id", "size", "component")
    )
    is_left, is_right = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("is_left", "is_right")
    )
    left = np.flatnonzero(is_left)[:, None]
    right = np.flatnonzero(is_right)
    bitmaps = _fold_bitmaps(tile["bitmap"].to_pylist())
    hamming = np.empty((len(left), len(right)), np.int64)
    step = max(1, 2**17 // bitmaps.size)
    right_bitmaps = bitmaps[right]
    for start in range(0, len(left), step):
        hamming[start : start + step] = np.bitwise_count(
            bitmaps[left[start : start + step]] ^ right_bitmaps
        ).sum(axis=2)
    size_sums = sizes[left] + sizes[right]
    max_overlap = np.minimum(
        (size_sums - hamming) // 2, np.minimum(sizes[left], sizes[right])
    )
    is_new = (components[left] != components[right]) & (
        ~is_left[right] | (right < left)
    )
    is_candidate = is_new & is_similar(max_overlap, size_sums, percent)
    if is_candidate.sum() <= quota * len(tile):
        quota = len(right)
    row, column = np.nonzero(is_candidate & (is_candidate.cumsum(axis=1) <= quota))
    left_idx = left[row, 0]
    return [
        tile["cell"].take(left_idx),
        ids[left_idx],
        ids[right[column]],
        is_candidate.sum(axis=1)[row] > quota,
    ]


def confirmed_pairs(pairs: pa.RecordBatch, percent: int) -> Iterator[Columns]:
    """Yield the pairs whose sorted `left_shingles` and `right_shingles` are similar, as `EDGE_SCHEMA` rows."""
    overlap, size_sums = np.zeros((2, len(pairs)), np.int64)
    for row, shingle_sets in enumerate(
        zip(pairs["left_shingles"], pairs["right_shingles"], strict=True)
    ):
        left, right = (shingles.values.to_numpy() for shingles in shingle_sets)
        overlap[row] = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        size_sums[row] = len(left) + len(right)
    is_match = is_similar(overlap, size_sums, percent)
    yield [
        *pairs.select(["left_doc", "right_doc"]).filter(is_match).columns,
        (overlap / (size_sums - overlap))[is_match],
    ]


def _fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    n_words = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, n_words))
            for bits in bitmaps
        ]
    )
