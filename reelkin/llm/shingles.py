"""Word shingles of texts, represented as sorted arrays of 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.arrays import (
    expand_group_indices,
    sizes_to_offsets,
    mark_run_starts,
    mix64,
)
from reelkin.llm.words import split_words


class ShingleSets(NamedTuple):
    """Per-text shingle sets: `hashes[offsets[i]:offsets[i + 1]]` holds the sorted, distinct hashes of text i."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles, lowercasing ASCII letters.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    return build_shingles_from_hashes(words.hashes(), words.offsets, width)


def build_shingles_from_hashes(
    word_hashes: np.ndarray, word_offsets: np.ndarray, width: int
) -> ShingleSets:
    """Build the same sets as `build_shingle_sets` from precomputed word hashes."""
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width - 1), 0)
    n_windows = max(0, len(padded) - width + 1)
    multipliers = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    window_hashes = sum(
        padded[i : i + n_windows] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_indices, positions = expand_group_indices(n_shingles)
    hashes = mix64(
        window_hashes[sizes_to_offsets(n_words + width - 1)[text_indices] + positions]
    ).view(np.int64)
    offsets = sizes_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = mark_run_starts(hashes) | (positions == 0)
    return ShingleSets(
        hashes[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]
    )
