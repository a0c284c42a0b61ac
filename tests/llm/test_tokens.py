"""Test pre-tokenization, byte-level BPE and unigram token counts against the public tokenizer libraries."""

import hashlib
import math
import random
import sys
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import ByteLevel

from reelkin.llm import batches, bpe, pretokens, queries, token_counts
from reelkin.llm.arrays import as_bytes, concat_segments
from reelkin.llm.perfect_hash import NOT_FOUND, PerfectHashTable
from reelkin.llm.pretokens import (
    SPLIT_PATTERN,
    FragmentCache,
    split_into_fragments,
    pretokenize,
    read_ranks,
    resolve_tokenizer_file,
)
from reelkin.llm.token_counts import PrefixTrie, count_tokens, zipf_log_probabilities
from reelkin.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_texts_by_id,
)
from tests.support import assert_same_rows, get_executed_plan

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, prose(random.Random(0), 200_000)]),
    (None, "no id"),
    (7, "twice"),
    (7, "twice"),
]


def to_byte_strings(values):
    return as_bytes(pa.array(values, pa.binary()))


def build_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.text("  \n\n\t'sdlé1٣.—\u00a0\u2003\u3000\x1c\x85日", max_size=10),
        max_size=4,
    )
)
def test_fragments_yield_same_pretokens_as_full_texts(texts):
    fragments, text_offsets = split_into_fragments(to_byte_strings(texts))
    actual_pretokens, offsets = pretokenize(fragments)
    for text, start, end in zip(
        texts, offsets[text_offsets], offsets[text_offsets[1:]]
    ):
        assert [
            pretoken.decode() for pretoken in actual_pretokens[start:end]
        ] == SPLIT_PATTERN.findall(text)


def test_pretokenization_matches_both_libraries_for_every_code_point(ranks):
    # The apostrophe starts a pre-token only after a letter, a number or whitespace.
    probes = [
        f"1{chr(code_point)}'s"
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    encoder = build_reference_encoder(ranks)
    pretokenizer = ByteLevel(add_prefix_space=False)
    for text in map("".join, batched(probes, 4096)):
        actual_pretokens, _ = pretokenize(
            split_into_fragments(to_byte_strings([text]))[0]
        )
        assert list(map(len, actual_pretokens)) == [
            len(pretoken) for pretoken, _ in pretokenizer.pre_tokenize_str(text)
        ]
        assert actual_pretokens.count(b"'s") == encoder.encode_ordinary(text).count(
            ranks[b"'s"]
        )


def test_fragment_cache_returns_correct_results_when_full(monkeypatch):
    monkeypatch.setattr(pretokens, "MAX_REMEMBERED", 4)
    computed = []
    cache = FragmentCache(
        lambda misses: computed.extend(misses.to_pylist()) or misses, pa.large_binary()
    )
    for text in (b" a b a c d e f", b" f a b"):
        assert concat_segments(*cache.results(to_byte_strings([text]))).to_pylist() == [
            text
        ]
    assert b"".join(computed) == b" a b c d e f f"


def test_slices_cover_every_text_once(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 200)
    texts = [b"x" * size for size in (0, 90, 1000, 3, 70, 70, 70, 0)]
    slices = [
        text_slice.to_pylist()
        for _, text_slice in batches.iter_text_slices(pa.array(texts))
    ]
    assert (
        len(slices) > 2
        and [text for text_slice in slices for text in text_slice] == texts
    )


def test_hash_is_minimal_and_perfect(ranks):
    table = PerfectHashTable(ranks)
    tokens = to_byte_strings(list(ranks))
    assert sorted(table.slots(tokens)) == list(range(len(ranks)))
    assert table.get(tokens).tolist() == list(ranks.values())
    assert set(
        table.get(to_byte_strings([token + b"\xff\x00" for token in ranks]))
    ) == {NOT_FOUND}


@pytest.mark.parametrize("file", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, file):
    ranks = read_ranks(resolve_tokenizer_file(file))
    encoded_df = bpe.encode(create_documents_df(spark, ROWS), ranks)
    reference_encoder = build_reference_encoder(ranks)
    expected = [
        (
            doc_id,
            np.array(reference_encoder.encode_ordinary(text or ""), "<u4").tobytes(),
        )
        for doc_id, text in ROWS
    ]
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        bpe.decode(encoded_df, ranks),
        [(doc_id, (text or "").encode()) for doc_id, text in ROWS],
    )


def test_invalid_utf8_bytes_round_trip(spark, ranks):
    # Synthetic malformed UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF20C3') AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, ranks), ranks).first().decoded == b"a\xff \xc3"
    )


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark, ranks):
    schema = "decoded int, token_ids binary"
    assert_same_rows(
        bpe.decode(create_literal_df(spark, [(1, None)], schema), ranks), [(b"",)]
    )
    with pytest.raises(PythonException):
        bpe.decode(
            create_literal_df(spark, [(1, b"\xff\xff\xff\x00")], schema), ranks
        ).collect()


def test_round_trip_query_matches_reference_without_shuffle(spark, sample_dir, ranks):
    reference_encoder = build_reference_encoder(ranks)
    result_df = queries.bpe_round_trip(spark, sample_dir)
    expected = [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_texts_by_id(sample_dir).items()
        for token_ids in [np.array(reference_encoder.encode_ordinary(text), "<u4")]
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(result_df, expected)


def compute_reference_counts(ranks, rows):
    """Yield the expected counts from the `tokenizers` Unigram model, mapping each byte to one Latin-1 character."""
    scores = {
        token.decode("latin-1"): round(score, 6)
        for token, score in zipf_log_probabilities(ranks).items()
    }
    model = Unigram(list(scores.items()), None, False)
    for doc_id, text in rows:
        matches = SPLIT_PATTERN.findall(text or "")
        pieces = [
            piece.value
            for match in matches
            for piece in model.tokenize(match.encode().decode("latin-1"))
        ]
        yield doc_id, len(matches), len(pieces), math.fsum(
            scores[piece] for piece in pieces
        )


def test_token_counts_match_reference(spark, ranks):
    counts_df = count_tokens(
        create_documents_df(spark, ROWS), zipf_log_probabilities(ranks)
    )
    assert_same_rows(counts_df, compute_reference_counts(ranks, ROWS), tolerance=1e-6)


def test_token_counts_query_matches_reference(spark, sample_dir, ranks):
    expected = compute_reference_counts(ranks, read_texts_by_id(sample_dir).items())
    assert_same_rows(queries.token_counts(spark, sample_dir), expected, tolerance=1e-6)


def test_trie_scores_shared_prefix_once_and_breaks_ties_by_fewest_tokens(monkeypatch):
    trie = PrefixTrie(
        {bytes([byte]): -1.0 for byte in range(256)} | {b"ab": -2.0, b"bcd": -0.5}
    )
    assert [trie.insert(word) for word in (b"abcd", b"abc", b"abx")] == [
        (1_500_000, 2),
        (3_000_000, 2),
        (3_000_000, 2),
    ]
    assert len(trie) == 1 + 5
    monkeypatch.setattr(token_counts, "MAX_TRIE_NODES", 6)
    assert trie.insert(b"ab") == (2_000_000, 1) and len(trie) == 1 + 2
    with pytest.raises(ValueError):
        PrefixTrie({b"a": -1.0})


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        bpe.decode(bpe.encode(create_documents_df(spark, []), ranks), ranks).collect()
        == []
    )
    assert (
        count_tokens(
            create_documents_df(spark, []), zipf_log_probabilities(ranks)
        ).collect()
        == []
    )
