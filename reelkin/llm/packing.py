"""Best-fit packing of tokenized documents into training sequences.

Only documents longer than a sequence are split. The packing depends only on the piece lengths, whose histogram has one
entry per possible length regardless of corpus size. A single search (`bin_completion`) therefore plans the sequences
for the whole corpus, and each piece is assigned a slot in that plan by its rank among pieces of the same length.
"""

import codecs
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, row_number, struct
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelkin.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    concat_segments,
    expand_group_indices,
    sizes_to_offsets,
)
from reelkin.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    broadcast_model,
    iter_text_slices,
)
from reelkin.llm.bin_completion import MAX_STEPS, Pattern, pack_lengths
from reelkin.llm.bpe import TOKEN_ID_DTYPE, pack_token_ids
from reelkin.llm.pretokens import FragmentCache, pretokenize
from reelkin.operators.frames import create_literal_df
from reelkin.session import get_shuffle_partitions
from reelkin.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
SEPARATOR_ID = 2

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
# Byte-level models map each byte to its Latin-1 character; whitespace and non-printable bytes map in order from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isspace() or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize documents into pieces with `doc_id`, `piece`, `start`, `length` and `token_ids` (packed as in `bpe`).

    Each document is encoded with a byte-level tokenizer file and terminated by `separator_id`; a null or empty text
    yields only that id. Every piece except the first has `capacity` ids. Special tokens in the input are encoded as
    ordinary text, and duplicate rows each produce their own pieces.
    """
    broadcast_encoder = broadcast_model(
        docs.sparkSession,
        FragmentCache(_FragmentEncoder(tokenizer_path), pa.large_binary()),
    )
    separator, empty = pa.array(
        [np.array(separator_id, TOKEN_ID_DTYPE).tobytes(), b""], pa.large_binary()
    )

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for span, texts in iter_text_slices(batch["text"]):
            terminated = pc.binary_join_element_wise(
                concat_segments(*broadcast_encoder.value.results(texts)),
                separator,
                empty,
            )
            data, offsets = flatten_bytes(terminated)
            token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
            doc_idx, piece_idx = expand_group_indices(-(-token_counts // capacity))
            end = (token_counts[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            token_ids = unflatten_bytes(
                data.view(TOKEN_ID_DTYPE), sizes_to_offsets(length)
            )
            yield [
                batch["doc_id"][span].take(doc_idx),
                piece_idx,
                end - length,
                length,
                token_ids,
            ]

    return map_batches(select_id_and_text(docs), split_batch, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Each `length` must be from 1 to `capacity`.

    Sequences are numbered from 0 and have no gaps. There are never more of them than best-fit decreasing would need
    over the whole corpus. Ties between equal lengths are broken by a row hash, so the packing is deterministic.
    All other columns are carried through one shuffle; existing `sequence_id` or `offset` columns are replaced.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = pieces.groupBy(
        expr(f"least(greatest(length, 0), {capacity + 1})")
    ).count()
    slots = _build_slot_assignments(
        spark, pack_lengths(dict(histogram.collect()), capacity, max_steps)
    )
    ranked = _rank_within_length(pieces.select("length", struct("*").alias("whole")))
    # Safe to broadcast: `slots` has one row per length in a pattern, so only `capacity` and `max_steps` drive its size.
    assigned = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "whole.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its `token_ids`, plus its pieces' `offsets` and `doc_ids` for attention masks."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.token_ids)) AS token_ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


class _FragmentEncoder:
    """Encodes text fragments as packed token ids with a `tokenizers` model, avoiding the cost of offset tracking."""

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if self._tokenizer.normalizer or not is_plain_byte_level:
            raise ValueError(f"{path} is no plain byte-level tokenizer")

    def __call__(self, fragments: pa.Array) -> pa.Array:
        pretokens, fragment_offsets = pretokenize(fragments)
        pretoken_strings = (
            codecs.charmap_decode(pretoken, "strict", _BYTE_ALPHABET)[0]
            for pretoken in pretokens
        )
        id_lists = (
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, pretoken_strings)
        )
        return concat_segments(pack_token_ids(id_lists), fragment_offsets)


def _build_slot_assignments(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table that maps rank ranges of each length to the sequences of each pattern."""
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for length_counts, n_sequences in patterns:
        offset = 0
        for length, copies in length_counts:
            first_rank = n_assigned[length]
            n_assigned[length] += copies * n_sequences
            rows.append(
                (length, first_rank, n_assigned[length], copies, first_sequence, offset)
            )
            offset += copies * length
        first_sequence += n_sequences
    schema = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"
    return create_literal_df(spark, rows, schema)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length. Rows are ranked in shards so that common lengths cause no skew."""
    sharded = pieces.selectExpr("*", "xxhash64(whole) AS draw").withColumn(
        "shard", pmod("draw", lit(get_shuffle_partitions(pieces.sparkSession)))
    )
    n_before = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - col(
        "count"
    )
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", n_before.alias("n_before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw")
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("n_before") + rank_in_shard - 1
    )
