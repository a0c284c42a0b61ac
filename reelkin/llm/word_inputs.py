"""Word-level and character-level input features for the toxicity network.

Each level provides a learned embedding and an evidence score: how much more often the word, or its highest-scoring
character n-gram, occurs in labelled toxic documents than in clean ones. These scores help when labels are scarce.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.arrays import (
    WHITE_SPACE,
    read_uint64_prefixes,
    expand_group_indices,
    sizes_to_offsets,
    mix64,
)
from reelkin.llm.words import split_words

EMBEDDING_WIDTH = 4
# A bias term, two evidence scores and two embeddings.
N_INPUTS = 3 + 2 * EMBEDDING_WIDTH

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_NGRAM_SIZES = (3, 4, 5, 6, 7, 8)
_EMBEDDED_NGRAM_SIZE = 3
_EMBEDDING_BITS = 17
# Evidence is a log ratio of counts with additive smoothing. Keys below the minimum evidence are dropped.
_SMOOTHING = 2.0
_MIN_EVIDENCE = 0.5


class Vocabulary(NamedTuple):
    """Distinct words. Word i's `spellings` start at `offsets[i]`: 8-byte windows starting one byte before each byte."""

    hashes: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    def grams(self, n_bytes: int) -> np.ndarray:
        """Return the character n-grams of all words, zero-padded at word boundaries."""
        return self.spellings & np.uint64(2 ** (8 * n_bytes) - 1)

    def keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (keys, word offsets) for the whole words, then for each n-gram size."""
        yield self.hashes, np.arange(len(self.hashes) + 1)
        yield from ((self.grams(n_bytes), self.offsets) for n_bytes in _NGRAM_SIZES)

    def subset(self, word_ids: np.ndarray) -> "Vocabulary":
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        word, pos = expand_group_indices(sizes)
        return Vocabulary(
            self.hashes[word_ids],
            self.spellings[self.offsets[word_ids][word] + pos],
            sizes_to_offsets(sizes),
        )


class WordSequences(NamedTuple):
    """Texts encoded as vocabulary indices. Text i is `words[offsets[i]:offsets[i + 1]]`."""

    vocabulary: Vocabulary
    words: np.ndarray
    offsets: np.ndarray


def build_word_sequences(texts: pa.Array) -> WordSequences:
    """Tokenize on whitespace and ASCII punctuation, lowercase A-Z, and encode the words as vocabulary indices."""
    spans = split_words(texts, _SEPARATORS)
    hashes, word_ids = _dictionary_encode(spans.hashes())
    span_indices = np.empty(len(hashes), np.int64)
    span_indices[word_ids] = np.arange(len(word_ids))
    starts = spans.starts[span_indices]
    lengths = spans.lengths[span_indices]
    word, pos = expand_group_indices(lengths)
    byte_offsets = np.maximum(pos - 1, 0)
    spellings = read_uint64_prefixes(
        spans.data, starts[word] + byte_offsets, lengths[word] - byte_offsets
    )
    spellings[pos == 0] <<= 8
    return WordSequences(
        Vocabulary(hashes, spellings, sizes_to_offsets(lengths)),
        word_ids,
        spans.offsets,
    )


class Lexicon(NamedTuple):
    """The keys that indicate toxicity and their evidence scores, for each key type in `Vocabulary.keys`."""

    keys: list[np.ndarray]
    evidence: list[np.ndarray]

    def evidence_of(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return each word's own evidence score and the maximum score among its n-grams."""
        columns = []
        for (keys, offsets), lexicon_keys, evidence in zip(
            vocabulary.keys(), *self, strict=True
        ):
            indices = (
                pc.index_in(keys, pa.array(lexicon_keys))
                .fill_null(len(lexicon_keys))
                .to_numpy()
            )
            columns.append(
                np.maximum.reduceat(
                    np.append(evidence, np.float32(0))[indices], offsets[:-1]
                )
            )
        return np.column_stack([columns[0], np.max(columns[1:], axis=0)])


def fit_lexicon(
    vocabulary: Vocabulary, doc_counts: np.ndarray
) -> tuple[Lexicon, np.ndarray]:
    """Fit a lexicon on `doc_counts[label, fold, word]` and return it with out-of-fold `evidence_of` scores.

    The network trains on the out-of-fold scores to avoid target leakage from words unique to a training document.
    """
    n_clean, n_toxic = doc_counts.sum(axis=(1, 2))
    lexicon = Lexicon([], [])
    oof_evidence = np.zeros((*doc_counts.shape[1:], 2), np.float32)
    for key_type, (keys, offsets) in enumerate(vocabulary.keys()):
        distinct_keys, codes = _dictionary_encode(keys)
        clean_counts, toxic_counts = (
            np.array(
                [
                    np.bincount(codes, np.repeat(fold, np.diff(offsets)))
                    for fold in folds
                ],
                np.float32,
            )
            for folds in doc_counts
        )
        mean_evidence = np.zeros(len(distinct_keys), np.float32)
        for fold, word_evidence in enumerate(oof_evidence[:, :, min(key_type, 1)]):
            expected = (clean_counts.sum(axis=0) - clean_counts[fold]) * (
                n_toxic / n_clean
            )
            evidence = _evidence(np.delete(toxic_counts, fold, axis=0), expected)
            np.maximum(
                word_evidence,
                np.maximum.reduceat(evidence[codes], offsets[:-1]),
                out=word_evidence,
            )
            mean_evidence += evidence / len(oof_evidence)
        lexicon.keys.append(distinct_keys[mean_evidence > 0])
        lexicon.evidence.append(mean_evidence[mean_evidence > 0])
    return lexicon, oof_evidence


def _evidence(toxic_by_fold: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Score each key, excluding its highest-count fold so that one text and its duplicates yield no evidence."""
    observed = toxic_by_fold.sum(axis=0) - toxic_by_fold.max(axis=0)
    return np.maximum(
        np.log((observed + _SMOOTHING) / (expected + _SMOOTHING)) - _MIN_EVIDENCE, 0
    ).astype(np.float32)


class Embeddings:
    """Learned embeddings for hashed words and hashed character trigrams. Trigrams are mean-pooled per word."""

    def __init__(self) -> None:
        self._of_words, self._of_grams = np.zeros(
            (2, 2**_EMBEDDING_BITS, EMBEDDING_WIDTH), np.float32
        )

    def inputs(self, vocabulary: Vocabulary, evidence: np.ndarray) -> np.ndarray:
        """Return the `N_INPUTS` features of each word, plus a final row of zeros for padding short windows."""
        word_idx, gram_idx, n_grams = _embedding_indices(vocabulary)
        pooled = (
            np.add.reduceat(
                self._of_grams.take(gram_idx, axis=0), vocabulary.offsets[:-1]
            )
            / n_grams[:, None]
        )
        features = np.zeros((len(word_idx) + 1, N_INPUTS), np.float32)
        features[:-1] = np.column_stack(
            [np.ones(len(word_idx)), evidence, self._of_words[word_idx], pooled]
        )
        return features

    def descend(self, vocabulary: Vocabulary, steps: np.ndarray) -> None:
        """Apply a gradient descent update to the embeddings. `steps` has one row per word, laid out like `inputs`."""
        word_idx, gram_idx, n_grams = _embedding_indices(vocabulary)
        word_steps, gram_steps = np.hsplit(steps[:, -2 * EMBEDDING_WIDTH :], 2)
        np.subtract.at(self._of_words, word_idx, word_steps)
        per_gram_steps = (gram_steps / n_grams[:, None]).astype(np.float32)
        np.subtract.at(
            self._of_grams, gram_idx, np.repeat(per_gram_steps, n_grams, axis=0)
        )


def _embedding_indices(
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = vocabulary.hashes, mix64(vocabulary.grams(_EMBEDDED_NGRAM_SIZE))
    return *(
        (values >> (64 - _EMBEDDING_BITS)).view(np.int64) for values in hashes
    ), np.diff(vocabulary.offsets)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
