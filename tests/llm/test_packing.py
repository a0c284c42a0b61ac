import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelkin.llm import queries
from reelkin.llm.bin_completion import (
    best_fit_decreasing,
    bins_used,
    lower_bound,
    pack_lengths,
)
from reelkin.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from reelkin.llm.pretokens import resolve_tokenizer_file
from reelkin.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_texts_by_id,
)
from tests.support import assert_same_rows


def compute_reference_pieces(rows, capacity):
    """Yield the expected (doc_id, piece, start, length, packed token IDs) by encoding each text in full."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(queries.TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, token_ids[start:end].tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def count_best_fit_bins(lengths, capacity):
    residuals = []
    for length in sorted(lengths, reverse=True):
        residual = min(
            (residual for residual in residuals if residual >= length), default=capacity
        )
        if residual < capacity:
            residuals.remove(residual)
        residuals.append(residual - length)
    return len(residuals)


def count_optimal_bins(lengths, capacity):
    @cache
    def solve(items):
        """Return the minimum (bin count, load of the last bin) over all permutations of the items."""
        states = (
            (solve(items[:i] + items[i + 1 :]), item) for i, item in enumerate(items)
        )
        candidates = (
            (bins, load + item) if load + item <= capacity else (bins + 1, item)
            for (bins, load), item in states
        )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def count_packed_lengths(patterns, capacity):
    assert all(
        sum(length * copies for length, copies in pattern) <= capacity
        for pattern, _ in patterns
    )
    return sum(
        (
            Counter({length: copies * n})
            for pattern, n in patterns
            for length, copies in pattern
        ),
        Counter(),
    )


def test_packs_quarter_to_half_capacity_pieces_three_per_bin_when_possible():
    counts = Counter(np.random.default_rng(0).integers(257, 512, 100_000).tolist())
    patterns = pack_lengths(counts, 1024)
    assert count_packed_lengths(patterns, 1024) == counts
    assert bins_used(patterns) <= 39_000


def test_search_finds_optimum_when_best_fit_is_suboptimal():
    rng, n_improved = random.Random(0), 0
    for _ in range(250):
        capacity = rng.choice([11, 20, 61, 100])
        min_length, max_length = rng.choice(
            [(1, capacity), (capacity // 6, capacity // 2)]
        )
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(1, 12))
        ]
        if max_length < capacity and rng.random() < 0.5:
            # Triplets that exactly fill a bin are hard instances for best fit.
            lengths = lengths[:8] + [
                max(1, capacity - a - b) for a, b in zip(lengths[:4], lengths[4:8])
            ]
        patterns = pack_lengths(Counter(lengths), capacity)
        counts = np.bincount(lengths, minlength=capacity + 1)
        assert count_packed_lengths(patterns, capacity) == Counter(lengths)
        assert (
            lower_bound(counts)
            <= bins_used(patterns)
            == count_optimal_bins(lengths, capacity)
        )
        assert bins_used(best_fit_decreasing(counts)) == count_best_fit_bins(
            lengths, capacity
        )
        n_improved += bins_used(patterns) < count_best_fit_bins(lengths, capacity)
    assert n_improved >= 5


def test_packs_billions_of_items_from_length_histogram():
    counts = {length: 10**8 + 7919 * length for length in range(40, 130)}
    patterns = pack_lengths(counts, 256)
    incumbent = pack_lengths(counts, 256, max_steps=0)
    assert (
        count_packed_lengths(patterns, 256)
        == counts
        == count_packed_lengths(incumbent, 256)
    )
    assert bins_used(patterns) < 0.98 * bins_used(incumbent)


def test_sequences_contain_every_token_exactly_once(spark, as_on_a_cluster):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 40)) for _ in range(200)),
        prose(rng, 20_000),
    ]
    rows = [
        *enumerate([*texts, " a" * 63, " a" * 64, " a" * 127]),
        (None, "no id"),
        *[(-1, "the same row")] * 100,
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            create_documents_df(spark, rows),
            resolve_tokenizer_file(queries.TOKENIZER_FILE),
            64,
        ),
        64,
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], compute_reference_pieces(rows, 64)
    )
    assert validate_and_count_sequences(packed_rows, 64) <= count_best_fit_bins(
        [row.length for row in packed_rows], 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[4 * row.offset :].startswith(row.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packing_query_matches_reference(spark, sample_dir):
    packed_rows = queries.best_fit_packing(spark, sample_dir).collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in compute_reference_pieces(read_texts_by_id(sample_dir).items(), 1024)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert validate_and_count_sequences(packed_rows, 1024) <= count_best_fit_bins(
        [row.length for row in packed_rows], 1024
    )


def test_pack_pieces_allows_any_column_names_and_rejects_invalid_lengths(spark):
    schema = "length long, rank long, shard long, offset long"
    assert_same_rows(
        pack_pieces(create_literal_df(spark, [(3, 7, 8, 9)], schema)), [(3, 7, 8, 0, 0)]
    )
    for length in (0, None, 1025):
        with pytest.raises(ValueError):
            pack_pieces(create_literal_df(spark, [(length, 7, 8, 9)], schema))


def test_rejects_tokenizer_with_incompatible_pretokenizer(spark):
    with pytest.raises(ValueError):
        split_into_pieces(
            create_documents_df(spark, []), resolve_tokenizer_file("word_bpe_49k.json")
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(create_documents_df(spark, [])).collect() == []
