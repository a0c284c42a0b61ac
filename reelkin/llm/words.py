"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.arrays import WHITE_SPACE, build_byte_mask, flatten_bytes, hash_spans

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class WordSpans(NamedTuple):
    """Word spans in the lowercased byte buffer `data`. Text i has the spans `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
    """Split the texts into words on any byte in `separators`, lowercasing A-Z."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = (~build_byte_mask(separators)).take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return WordSpans(
        _LOWERCASE_TABLE.take(data),
        starts,
        ends - starts,
        np.searchsorted(starts, text_offsets),
    )
