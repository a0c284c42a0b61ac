"""Language-agnostic character, word and repetition statistics that distinguish prose from low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelkin.llm.arrays import (
    build_byte_mask,
    flatten_bytes,
    expand_group_indices,
    sizes_to_offsets,
    mark_run_starts,
    sum_segments,
)
from reelkin.llm.shingles import build_shingles_from_hashes
from reelkin.llm.words import WordSpans, split_words

_BYTE_CLASSES = {
    "letters": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "dividers": b"|\t\\~^",
    "symbols": b"#$%&*",
    "brackets": b"<>[]{}=",
}
_BYTE_CLASS_MATRIX = np.array(
    [build_byte_mask(members) for members in _BYTE_CLASSES.values()], float
).T
_SHORT_WORD, _LONG_WORD = 3, 30
_PHRASE_WORDS = 3
# Repeats are counted within windows of at most this many words or lines, since most words recur in a book-length text.
_REPEAT_WINDOW_SIZE = 1000
# An n-gram of this many words rarely recurs by chance, so it counts as a repeat at any distance.
_PASSAGE_WORDS = 13


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ratios between 0 and 1 per text. An empty text produces all zeros."""
    data, offsets = flatten_bytes(texts)
    histograms = [
        np.bincount(data[start:end], minlength=256) @ _BYTE_CLASS_MATRIX
        for start, end in pairwise(offsets)
    ]
    byte_ratios = (
        np.reshape(histograms, (len(texts), len(_BYTE_CLASSES)))
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    hashes = words.hashes()
    repeats_previous = np.append(~mark_run_starts(hashes), False)
    repeats_previous[words.offsets] = False
    passage_repeats = _count_repeated_passages(words, hashes)
    word_counts = [
        sum_segments(words.lengths == 1, words.offsets),
        sum_segments(words.lengths <= _SHORT_WORD, words.offsets),
        sum_segments(words.lengths >= _LONG_WORD, words.offsets),
        sum_segments(repeats_previous, words.offsets),
        np.maximum(_count_repeated_ngrams(words, hashes, 1), passage_repeats),
        np.maximum(
            _count_repeated_ngrams(words, hashes, _PHRASE_WORDS), passage_repeats
        ),
    ]
    word_ratios = (
        np.transpose(word_counts) / np.maximum(np.diff(words.offsets), 1)[:, None]
    )
    repeated_line_ratios = _count_repeated_ngrams(
        lines, lines.hashes(), 1
    ) / np.maximum(np.diff(lines.offsets), 1)
    return np.column_stack([byte_ratios, word_ratios, repeated_line_ratios])


def _count_repeated_ngrams(
    spans: WordSpans, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count, per text, the n-grams of `ngram_size` spans that already occurred in the same window."""
    sizes = np.diff(spans.offsets)
    n_windows = -(-sizes // _REPEAT_WINDOW_SIZE)
    text_idx, window_idx = expand_group_indices(n_windows)
    window_offsets = np.append(
        spans.offsets[text_idx] + sizes[text_idx] * window_idx // n_windows[text_idx],
        len(hashes),
    )
    repeats = (
        np.diff(window_offsets)
        - ngram_size
        + 1
        - build_shingles_from_hashes(hashes, window_offsets, ngram_size).sizes()
    )
    return sum_segments(np.maximum(repeats, 0), sizes_to_offsets(n_windows))


def _count_repeated_passages(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Count passages repeated at any distance, in texts long enough that `_count_repeated_ngrams` could miss them."""
    sizes = np.diff(words.offsets)
    repeats = np.zeros(len(words.offsets) - 1, np.int64)
    is_long = sizes > _REPEAT_WINDOW_SIZE
    shingles = build_shingles_from_hashes(
        hashes[np.repeat(is_long, sizes)],
        sizes_to_offsets(sizes[is_long]),
        _PASSAGE_WORDS,
    )
    repeats[is_long] = sizes[is_long] - _PASSAGE_WORDS + 1 - shingles.sizes()
    return repeats
