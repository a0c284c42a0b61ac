"""Pre-tokenization of texts, with results cached per distinct fragment.

Running the split regex over every text would dominate the runtime. Each batch is therefore first split with numpy at
positions that are guaranteed match boundaries, and the regex only runs on fragments that are not already cached.
"""

import base64
import os
import string
import sys
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from reelkin.errors import ConfigurationError
from reelkin.llm.arrays import (
    WHITE_SPACE,
    build_byte_mask,
    unflatten_bytes,
    flatten_bytes,
    hash_spans,
)

# The split pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_pinned_class(name: str) -> str:
    """Build a Unicode character class that excludes characters newer than the tokenizer libraries' Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    class_chars = "".join(regex.findall(rf"\p{{{name}}}+", all_chars))
    excluded = set(
        map(
            ord,
            normalizers.Replace(Regex(rf"\p{{{name}}}+"), "").normalize_str(
                class_chars
            ),
        )
    )
    starts, ends = (
        sorted(code for code in excluded if code + step not in excluded)
        for step in (-1, 1)
    )
    ranges = "".join(
        f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends, strict=True)
    )
    return rf"[\p{{{name}}}--[{ranges}]]" if excluded else rf"\p{{{name}}}"


_PINNED_PATTERN = regex.compile(
    SPLIT_PATTERN.pattern.replace(r"\p{L}", _build_pinned_class("L")).replace(
        r"\p{N}", _build_pinned_class("N")
    ),
    regex.VERSION1,
)

MAX_REMEMBERED = 2**19
MAX_CACHE_BYTES = 16 * 2**20

_SLOTS_PER_ENTRY = 8
_FRAGMENTS_PER_CALL = 4096

_SPACING = 1
_ALPHANUMERIC = 2
_PUNCTUATION = 4
_NO_SPACE = 8
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_KINDS = (
    _SPACING * build_byte_mask(WHITE_SPACE)
    + _ALPHANUMERIC * build_byte_mask((string.ascii_letters + string.digits).encode())
    + _PUNCTUATION * build_byte_mask(string.punctuation.encode())
    + _NO_SPACE * ~build_byte_mask(WHITE_SPACE + _UNICODE_SPACE_LEAD_BYTES)
).astype(np.uint8)


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: TOKENIZER_DIR). Executors do not need access."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder of the vocabulary files"
        )
    return Path(directory, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a .tiktoken file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is no byte-level vocabulary: it lacks a single byte")
    return {token: rank for token, rank in ranks.items() if token}


def pretokenize(fragments: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the split pattern's matches across all fragments, and the per-fragment offsets into them."""
    matches: list[str] = []
    offsets = [0]
    for fragment in fragments.to_numpy(zero_copy_only=False):
        pattern = SPLIT_PATTERN if fragment.isascii() else _PINNED_PATTERN
        matches += pattern.findall(fragment.decode(errors="surrogateescape"))
        offsets.append(len(matches))
    return [match.encode(errors="surrogateescape") for match in matches], np.array(
        offsets
    )


def split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without changing the split pattern's matches. Return the fragments and per-text offsets."""
    data, text_offsets = flatten_bytes(texts)
    byte_kinds = _BYTE_KINDS.take(data)

    def has_kind(kind: int) -> np.ndarray:
        return (byte_kinds & kind) != 0

    is_boundary = np.zeros(len(data) + 1, bool)
    # A space attaches to the following non-whitespace character, unless that character belongs to the next text.
    is_boundary[:-2] = (data[:-1] == ord(" ")) & has_kind(_NO_SPACE)[1:]
    is_boundary[text_offsets - 1] = False
    whitespace_starts = (
        has_kind(_ALPHANUMERIC | _PUNCTUATION)[:-1] & has_kind(_SPACING)[1:]
    )
    is_boundary[1:-1] |= whitespace_starts | (
        has_kind(_ALPHANUMERIC)[:-1] & has_kind(_PUNCTUATION)[1:]
    )
    # A single newline is a separate match.
    is_boundary[2:-1] |= (
        whitespace_starts[:-1] & (data[1:-1] == ord("\n")) & has_kind(_NO_SPACE)[2:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, text_offsets)


class FragmentCache:
    """A memory-bounded cache of `compute_fn` results, keyed by fragment.

    When held in a broadcast variable, it lives as long as the Python worker and is reused across tasks. The cache is
    direct-mapped: each fragment hashes to one slot, and hits are verified by comparing bytes. When full, it evicts the
    newer half of its entries, because frequent fragments tend to appear early.
    """

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array], kind: pa.DataType):
        self._compute = compute_fn
        # Entry 0 is a sentinel for empty slots: the empty string never matches a fragment.
        self._fragments = pa.array([b""], pa.large_binary())
        self._results = pa.nulls(1, kind)

    @cached_property
    def _entry_of_slot(self) -> np.ndarray:
        return np.zeros(_SLOTS_PER_ENTRY * MAX_REMEMBERED, np.int32)

    def results(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for each fragment of the texts, in order, and the per-text offsets into the results."""
        fragments, offsets = split_into_fragments(texts)
        encoded = fragments.dictionary_encode()
        entries = self._entries(encoded.dictionary)
        results = self._results.take(entries).take(encoded.indices)
        while (
            len(self._fragments) > MAX_REMEMBERED
            or self._fragments.nbytes > MAX_CACHE_BYTES
        ):
            half = (len(self._fragments) + 1) // 2
            self._fragments, self._results = (
                self._fragments[:half],
                self._results[:half],
            )
            self._entry_of_slot[self._entry_of_slot >= half] = 0
        return results, offsets

    def _entries(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Return each fragment's entry index, computing and inserting any cache misses."""
        data, offsets = flatten_bytes(distinct_fragments)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) % len(
            self._entry_of_slot
        )
        entries = self._entry_of_slot[slots]
        is_miss = pc.not_equal(
            self._fragments.take(entries), distinct_fragments
        ).to_numpy(zero_copy_only=False)
        misses = distinct_fragments.filter(is_miss)
        computed = [
            self._compute(misses[i : i + _FRAGMENTS_PER_CALL])
            for i in range(0, len(misses), _FRAGMENTS_PER_CALL)
        ]
        entries[is_miss] = self._entry_of_slot[slots[is_miss]] = len(
            self._fragments
        ) + np.arange(len(misses))
        self._fragments = pa.concat_arrays([self._fragments, misses])
        self._results = pa.concat_arrays([self._results, *computed])
        return entries
