"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pre-token that is already in the vocabulary is resolved through a minimal perfect hash. Any other pre-token is merged
from its bytes, using a linked list of parts and a min-heap of merge ranks.

Token ids are stored as one binary value per document, packed as little-endian unsigned 32-bit integers. This matches
the training shard format and can be read with `numpy.frombuffer(token_ids, "<u4")`. Neither encoding nor decoding
requires a shuffle.
"""

from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.llm.arrays import unflatten_bytes, flatten_bytes, concat_segments
from reelkin.llm.batches import select_id_and_text, map_texts, broadcast_model
from reelkin.llm.perfect_hash import NOT_FOUND, PerfectHashTable
from reelkin.llm.pretokens import FragmentCache, pretokenize

TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, including duplicates.

    Null or empty text produces no ids. Special token strings are encoded as ordinary text. A pre-token of n bytes
    takes O(n log n) time, even for very large n.
    """
    cache = FragmentCache(_TwoTierEncoder(ranks), pa.large_binary())
    broadcast_cache = broadcast_model(docs.sparkSession, cache)
    return map_texts(
        select_id_and_text(docs),
        "text",
        lambda texts: [concat_segments(*broadcast_cache.value.results(texts))],
        "token_ids binary",
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace `token_ids` with a `decoded` column containing the decoded bytes.

    Null ids decode to empty bytes, and an out-of-vocabulary id fails the job. An existing `decoded` column is
    overwritten.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(token_ids)
        tokens = vocab.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        return [concat_segments(tokens, offsets // TOKEN_ID_DTYPE.itemsize)]

    return map_texts(
        encoded.drop("decoded"), "token_ids", decode_batch, "decoded binary"
    )


class _TwoTierEncoder:
    """Encodes text fragments as packed token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._whole = PerfectHashTable(ranks)

    def __call__(self, fragments: pa.Array) -> pa.Array:
        pretokens, fragment_offsets = pretokenize(fragments)
        vocab_ids = self._whole.get(pa.array(pretokens, pa.large_binary())).tolist()
        id_lists = (
            merge_bytes(pretoken, self._ranks) if vocab_id == NOT_FOUND else [vocab_id]
            for pretoken, vocab_id in zip(pretokens, vocab_ids, strict=True)
        )
        return concat_segments(pack_token_ids(id_lists), fragment_offsets)


def pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return unflatten_bytes(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids after repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    size, get_rank = len(pretoken), ranks.get
    # Parts are indexed by start offset. `ends` points to the next part, or is 0 once merged into the previous one.
    ends = list(range(1, size + 2))
    prev = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(pretoken[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev[end] = end, 0, start
        if start and (rank := get_rank(pretoken[prev[start] : end])) is not None:
            heappush(heap, (rank, prev[start], end))
        if end < size and (rank := get_rank(pretoken[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[pretoken[start:end]] for start, end in enumerate(ends[:size]) if end]
