"""Count tokens under a unigram model, using dynamic programming memoized in a trie.

A unigram tokenizer segments a pre-token into the pieces with the lowest total cost. The best segmentation of a prefix
does not depend on what follows, so distinct pre-tokens are inserted into a trie in which each node stores the forward
score of one prefix. The last node of a pre-token holds its token count.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.llm.arrays import sum_segments
from reelkin.llm.batches import select_id_and_text, map_texts, broadcast_model
from reelkin.llm.pretokens import FragmentCache, pretokenize

# Costs are integer multiples of this unit (in nats), so sums and tie comparisons are exact.
COST_UNIT = 1e-6
MAX_TRIE_NODES = 2**19

_TOTALS_TYPE = pa.struct(
    [("n_pretokens", pa.int32()), ("n_tokens", pa.int32()), ("cost", pa.int64())]
)
# A forward score is packed as cost * 2**32 + tokens, so the minimum has the lowest cost, then the fewest tokens.
_COUNT_BITS = 32
_NO_PIECE = 0


def zipf_log_probabilities(ranks: Mapping[bytes, int]) -> dict[bytes, float]:
    """Build a unigram model from a rank-only vocabulary, giving the token of rank r a weight of 1 / (r + 1)."""
    total = sum(1 / (rank + 1) for rank in ranks.values())
    return {token: -math.log((rank + 1) * total) for token, rank in ranks.items()}


def count_tokens(
    docs: DataFrame, log_probabilities: Mapping[bytes, float]
) -> DataFrame:
    """Return each row's `doc_id`, `n_pretokens`, and the `n_tokens` and `log_probability` of its best segmentation.

    The most likely segmentation is used, with ties broken by fewest tokens. A null or empty text produces zeros, and
    duplicate rows are counted separately. The model must contain all 256 single bytes so that any text can be
    segmented. No shuffle is required.
    """
    cache = FragmentCache(PrefixTrie(log_probabilities).fragment_totals, _TOTALS_TYPE)
    broadcast_cache = broadcast_model(docs.sparkSession, cache)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        totals, offsets = broadcast_cache.value.results(texts)
        n_pretokens, n_tokens, cost = (
            sum_segments(field.to_numpy(), offsets) for field in totals.flatten()
        )
        return [n_pretokens, n_tokens, -cost * COST_UNIT]

    return map_texts(
        select_id_and_text(docs),
        "text",
        count_batch,
        "n_pretokens long, n_tokens long, log_probability double",
    )


class PrefixTrie:
    """A trie that caches the forward score of each prefix seen. It is cleared when it reaches `MAX_TRIE_NODES`."""

    def __init__(self, log_probabilities: Mapping[bytes, float]):
        if any(bytes([byte]) not in log_probabilities for byte in range(256)):
            raise ValueError("a unigram model needs a piece for every single byte")
        # Index every suffix of every piece, so the backward search for pieces ending at a node can stop early.
        self._endings = {
            piece[start:]: _NO_PIECE
            for piece in log_probabilities
            for start in range(len(piece))
        }
        for piece, log_probability in log_probabilities.items():
            self._endings[piece] = (
                round(-log_probability / COST_UNIT) << _COUNT_BITS
            ) + 1
        self._children: dict[int, int] = {}
        self._forward = [0]

    def __len__(self) -> int:
        return len(self._forward)

    def insert(self, pretoken: bytes) -> tuple[int, int]:
        """Insert a pre-token and return its best segmentation's cost and token count. Only new prefixes are scored."""
        if len(self._forward) >= MAX_TRIE_NODES:
            self._children, self._forward = {}, [0]
        children = self._children
        forward = self._forward
        lookup_suffix = self._endings.get
        node, path_scores = 0, [0]
        for end, byte in enumerate(pretoken, 1):
            node = children.setdefault(node << 8 | byte, len(forward))
            if node == len(forward):
                start = end - 1
                best_score = path_scores[start] + lookup_suffix(pretoken[start:end])
                while (
                    start
                    and (piece_score := lookup_suffix(pretoken[start - 1 : end]))
                    is not None
                ):
                    start -= 1
                    if (
                        piece_score != _NO_PIECE
                        and path_scores[start] + piece_score < best_score
                    ):
                        best_score = path_scores[start] + piece_score
                forward.append(best_score)
            path_scores.append(forward[node])
        return divmod(forward[node], 1 << _COUNT_BITS)

    def fragment_totals(self, fragments: pa.Array) -> pa.Array:
        """Return the pre-token count, token count and cost of each fragment."""
        pretokens, offsets = pretokenize(fragments)
        cost, n_tokens = np.array([self.insert(pretoken) for pretoken in pretokens]).T
        totals = [
            np.diff(offsets),
            sum_segments(n_tokens, offsets),
            sum_segments(cost, offsets),
        ]
        return pa.StructArray.from_arrays(totals, _TOTALS_TYPE.names).cast(_TOTALS_TYPE)
