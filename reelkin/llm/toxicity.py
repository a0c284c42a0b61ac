"""A toxicity classifier that applies a bidirectional GRU with attention pooling to overlapping windows of a text.

A document's score is the maximum over its windows, so a passage at the end of a long text counts as much as a short
text. Labels are per document, and training likewise backpropagates through each document's highest-scoring window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelkin.llm.arrays import as_bytes, expand_group_indices, sizes_to_offsets
from reelkin.llm.batches import (
    filter_texts,
    select_id_and_text,
    map_texts,
    broadcast_model,
)
from reelkin.llm.labels import sample_labelled_docs
from reelkin.llm.recurrent import (
    Adam,
    Network,
    compute_gradients,
    sigmoid,
    window_logits,
)
from reelkin.llm.shingles import build_shingles_from_hashes
from reelkin.llm.word_inputs import (
    N_INPUTS,
    Embeddings,
    Lexicon,
    WordSequences,
    fit_lexicon,
    build_word_sequences,
)
from reelkin.settings import SEED
from reelkin.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.5

_WINDOWS_PER_BATCH = 512
_N_FOLDS = 6
_PHRASE_WORDS = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Network architecture and training hyperparameters.

    Only the training sample is collected to the driver. It contains whole documents, limited to `max_rows_per_label`
    and `max_bytes_per_label` for each label.
    """

    window_words: int = 128
    stride: int = 112
    n_units: int = 8
    n_steps: int = 120
    documents_per_step: int = 48
    learning_rate: float = 0.04
    embedding_rate: float = 0.5
    max_rows_per_label: int = 4000
    max_bytes_per_label: int = 6 * 2**20
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window_words:
            raise ValueError(f"windows must leave no gaps: {self}")


DEFAULT_TOXICITY_SETTINGS = ToxicitySettings()


class ToxicityModel(NamedTuple):
    """A toxicity classifier. If `lexicon` is None, the model is untrained and scores every text as 0."""

    settings: ToxicitySettings
    network: Network
    embeddings: Embeddings
    lexicon: Lexicon | None

    def scores(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        if self.lexicon is not None:
            vocabulary, words, offsets = build_word_sequences(texts)
            windows = _SlidingWindows(words, offsets, self.settings)
            inputs = self.embeddings.inputs(
                vocabulary, self.lexicon.evidence_of(vocabulary)
            )
            np.maximum.at(
                scores,
                windows.text,
                sigmoid(windows.logits(self.network, inputs).astype(float)),
            )
        return scores


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = DEFAULT_TOXICITY_SETTINGS,
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose `label` is 1 (toxic) or 0."""
    sample = sample_labelled_docs(docs, labels, settings.max_rows_per_label)
    rows = materialize(sample.rows)
    doc_sizes = rows.selectExpr(
        "xxhash64(doc_id)", "doc_id", "label", "octet_length(text)"
    )
    remaining_bytes = [settings.max_bytes_per_label] * 2
    selected_ids = []
    for _, doc_id, label, size in sorted(doc_sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    table = rows.join(broadcast(ids_df), "doc_id").toArrow().sort_by("doc_id")
    return train(
        as_bytes(table["text"].combine_chunks()),
        table["label"].to_numpy(),
        sample.share_of_ones,
        settings,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `predicted` (1 if `score` >= `TOXICITY_THRESHOLD`) for every row.

    A text without words, such as a null or empty one, scores 0. Duplicate rows are scored separately. No shuffle is
    required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    scored = map_texts(
        select_id_and_text(docs),
        "text",
        lambda texts: [model_broadcast.value.scores(texts)],
        "score double",
    )
    return scored.selectExpr("*", f"int(score >= {TOXICITY_THRESHOLD}) AS predicted")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below `TOXICITY_THRESHOLD`, preserving all columns."""
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return filter_texts(
        docs, lambda texts: model_broadcast.value.scores(texts) < TOXICITY_THRESHOLD
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    toxic_fraction: float,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Fit the model with Adam. Each step samples a class-balanced batch and reweights it by `toxic_fraction`."""
    rng = np.random.default_rng(settings.seed)
    network = Network.untrained(N_INPUTS, settings.n_units, rng)
    embeddings = Embeddings()
    sequences = build_word_sequences(texts)
    n_words = np.diff(sequences.offsets)
    rows_by_label = [
        np.flatnonzero((labels == label) & (n_words > 0)) for label in (0, 1)
    ]
    if not all(map(len, rows_by_label)):
        return ToxicityModel(settings, network, embeddings, None)
    folds, doc_frequencies = _count_words_by_fold(sequences, labels)
    lexicon, evidence = fit_lexicon(sequences.vocabulary, doc_frequencies)

    network.bias[:] = np.log(toxic_fraction / (1 - toxic_fraction)) / 2
    optimizer = Adam(network)
    n_per_label = settings.documents_per_step // 2
    weights = np.repeat([1 - toxic_fraction, toxic_fraction], n_per_label) / n_per_label
    for step in range(settings.n_steps):
        batch = np.concatenate(
            [rng.choice(rows, n_per_label) for rows in rows_by_label]
        )
        text_idx, position = expand_group_indices(n_words[batch])
        word_fold_keys = (
            sequences.words[sequences.offsets[batch][text_idx] + position].astype(
                np.int64
            )
            * _N_FOLDS
            + folds[batch][text_idx]
        )
        unique_keys, words = np.unique(word_fold_keys, return_inverse=True)
        vocab_idx, fold_idx = np.divmod(unique_keys, _N_FOLDS)
        inputs = embeddings.inputs(
            sequences.vocabulary.subset(vocab_idx), evidence[fold_idx, vocab_idx]
        )
        top_windows = _SlidingWindows(
            words, sizes_to_offsets(n_words[batch]), settings
        ).worst(network, inputs)
        network_grads, input_grads = compute_gradients(
            network, inputs[top_windows], labels[batch], weights
        )
        lr_decay = min(1, 2 - 2 * step / settings.n_steps)
        optimizer.step(network_grads, lr_decay * settings.learning_rate)
        window_vocabulary = sequences.vocabulary.subset(
            vocab_idx[top_windows[top_windows >= 0]]
        )
        embeddings.descend(
            window_vocabulary,
            lr_decay * settings.embedding_rate * input_grads[top_windows >= 0],
        )
    return ToxicityModel(settings, network, embeddings, lexicon)


def _count_words_by_fold(
    sequences: WordSequences, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fold and the document frequencies by label, fold and word.

    Folds are assigned by MinHash so that near-duplicates land in the same fold.
    """
    folds = np.zeros(len(labels), np.int64)
    doc_frequencies = np.zeros(
        (2, _N_FOLDS, len(sequences.vocabulary.hashes)), np.float32
    )
    for text_idx, words in enumerate(
        np.split(sequences.words, sequences.offsets[1:-1])
    ):
        shingles = build_shingles_from_hashes(
            sequences.vocabulary.hashes[words], np.array([0, len(words)]), _PHRASE_WORDS
        )
        folds[text_idx] = shingles.hashes[:1].sum() % _N_FOLDS
        doc_frequencies[labels[text_idx], folds[text_idx], np.unique(words)] += 1
    return folds, doc_frequencies


class _SlidingWindows:
    """Overlapping windows that cover a batch of texts. The last window of each text ends at its last word."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, settings: ToxicitySettings
    ):
        n_words = np.diff(offsets)
        last_start = np.maximum(n_words - settings.window_words, 0)
        self.text, window_idx = expand_group_indices(
            (n_words > 0) - (-last_start // settings.stride)
        )
        self._starts = offsets[self.text] + np.minimum(
            window_idx * settings.stride, last_start[self.text]
        )
        self._lengths = np.minimum(n_words[self.text], settings.window_words)
        self._words = words

    def logits(self, network: Network, inputs: np.ndarray) -> np.ndarray:
        """Return the logit of every window. Windows of similar length are batched together."""
        logits = np.zeros(len(self.text), np.float32)
        length_order = np.argsort(self._lengths, kind="stable")
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = length_order[start : start + _WINDOWS_PER_BATCH]
            logits[batch] = window_logits(
                network, inputs.take(self._words_of(batch), axis=0)
            )
        return logits

    def worst(self, network: Network, inputs: np.ndarray) -> np.ndarray:
        """Return the word indices of each text's highest-scoring window."""
        order = np.lexsort((-self.logits(network, inputs), self.text))
        return self._words_of(order[np.unique(self.text, return_index=True)[1]])

    def _words_of(self, windows: np.ndarray) -> np.ndarray:
        """Return one column of word indices per window, padded with -1."""
        position = np.arange(self._lengths[windows].max())[:, None]
        words = self._words.take(self._starts[windows] + position, mode="clip")
        return np.where(position < self._lengths[windows], words, -1)
