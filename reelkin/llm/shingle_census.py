"""Count each document's private shingles: those that occur in no other row of the corpus.

Emitting one row per shingle would make this the most expensive shuffle in the pipeline. Instead, each block of texts
packs its distinct shingles, at six bytes each, into one message (parcel) per shard, and receives responses identifying
those that also occur in other blocks. Even a shingle found in a third of all documents is sent only once per block.

The numbers of blocks and shards both grow with the corpus. Above `MAX_PARCELS` shards, a block therefore sends one
message per *district* (a group of adjacent shards) to one of that district's *relays*. A relay receives as much data
as a shard, regroups it by shard and routes the responses back, so the row count stays linear in the corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reelkin.llm.arrays import (
    as_bytes,
    unflatten_bytes,
    flatten_bytes,
    expand_group_indices,
    sizes_to_offsets,
    mark_run_starts,
)
from reelkin.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_groups,
    iter_text_slices,
)
from reelkin.llm.shingles import ShingleSets, build_shingle_sets
from reelkin.session import get_shuffle_partitions

TEXT_BYTES_PER_SHARD = 16 * 2**20
# Maximum number of shingle messages per block. It also bounds relays, since the shard count is at most its square.
MAX_PARCELS = 1024

_MIN_BYTES_PER_TASK = 2**18

# Shingle hash layout: 20 bits select the shard and 32 bits are the fingerprint. The low 12 bits are replaced by the
# owner, the index within the block of the only text containing the shingle. A relay prefixes it with the message index.
_SHARD_BITS, _OWNER_BITS = 20, 12
_MULTIPLE_OWNERS = 2**_OWNER_BITS - 1
_DOC_STATS_SCHEMA = (
    "doc_id long, row_hash long, n_shingles long, digest binary, n_private long"
)
_MANIFEST_FIELD = f"roster array<struct<{_DOC_STATS_SCHEMA}>>"
_RESPONSE_SCHEMA = f"sender long, owners binary, {_MANIFEST_FIELD}"
_RELAYED_RESPONSE_SCHEMA = (
    f"sender long, owners binary, roster array<struct<sender long, {_MANIFEST_FIELD}>>"
)


def shingle_census(texts: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `row_hash`, `n_shingles`, a 128-bit `digest` of the shingle set, and `n_private` for each row.

    Fingerprint collisions can make `n_private` a slight undercount, but never an overcount.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = min(
        get_shuffle_partitions(texts.sparkSession),
        total_bytes // _MIN_BYTES_PER_TASK + 1,
    )
    n_shards = min(
        n_tasks * (total_bytes // (n_tasks * TEXT_BYTES_PER_SHARD) + 1), 2**_SHARD_BITS
    )
    district_size = math.ceil(n_shards / MAX_PARCELS)

    def emit_messages(batch: pa.RecordBatch) -> Iterator[Columns]:
        for span, block in iter_text_slices(
            batch["text"], row_bytes=SLICE_BYTES // (_MULTIPLE_OWNERS - 8)
        ):
            yield _build_messages(
                batch[span], build_shingle_sets(block, width), n_shards, district_size
            )

    # Sort so that a retried task builds the same blocks, even if its rows arrive in a different order.
    sorted_df = texts.sortWithinPartitions("row_hash")
    messages = map_batches(
        sorted_df,
        emit_messages,
        f"address long, lanes binary, fingerprints binary, {_RESPONSE_SCHEMA}",
    )
    if district_size == 1:
        responses = map_groups(
            messages,
            "address",
            partial(_find_shared_shingle_owners, kind=np.uint16),
            _RESPONSE_SCHEMA,
            n_tasks,
        )
    else:
        responses = _route_through_relays(messages, district_size, n_tasks)
    return map_groups(responses, "sender", _count_private_shingles, _DOC_STATS_SCHEMA)


def _route_through_relays(
    parcels: DataFrame, district_size: int, n_tasks: int
) -> DataFrame:
    regroup = partial(_regroup_by_shard, district_size=district_size)
    schema = "address long, fingerprints binary"
    relayed = map_groups(
        parcels, "address", regroup, f"{schema}, {_RELAYED_RESPONSE_SCHEMA}", n_tasks
    )
    responses = map_groups(
        relayed,
        "address",
        partial(_find_shared_shingle_owners, kind=np.uint32),
        _RELAYED_RESPONSE_SCHEMA,
        n_tasks,
    )
    return map_groups(
        responses, "sender", _split_relay_responses, _RESPONSE_SCHEMA, n_tasks
    )


def _build_messages(
    batch: pa.RecordBatch, shingle_sets: ShingleSets, n_shards: int, district_size: int
) -> Columns:
    """Pack a block's distinct shingles into one message per district.

    If districts contain multiple shards, `lanes` holds each shingle's shard index within its district. The block's
    document manifest (`roster`) is sent in one extra message that contains no shingles.
    """
    postings = np.sort(
        shingle_sets.hashes.view(np.uint64) >> _OWNER_BITS << _OWNER_BITS
        | shingle_sets.owners().view(np.uint64)
    )
    run_starts = np.flatnonzero(mark_run_starts(postings >> _OWNER_BITS))
    has_single_owner = np.diff(run_starts, append=len(postings)) == 1
    postings = postings[run_starts]
    owners = np.where(
        has_single_owner, postings & _MULTIPLE_OWNERS, _MULTIPLE_OWNERS
    ).astype(np.uint16)
    shards = ((postings >> (64 - _SHARD_BITS)) * n_shards >> _SHARD_BITS).view(np.int64)
    districts = shards // district_size
    starts = np.flatnonzero(mark_run_starts(districts))
    offsets = np.append(starts, [len(postings)] * 2)

    digests = [
        xxhash.xxh3_128_digest(shingle_sets.hashes[start:end])
        for start, end in pairwise(shingle_sets.offsets.tolist())
    ]
    n_private_in_block = np.bincount(owners, minlength=len(batch))[: len(batch)]
    doc_stats = [
        batch["doc_id"],
        batch["row_hash"],
        shingle_sets.sizes(),
        digests,
        n_private_in_block,
    ]
    doc_stats = pa.StructArray.from_arrays(
        doc_stats, [field.split()[0] for field in _DOC_STATS_SCHEMA.split(", ")]
    )
    block_id = (
        xxhash.xxh3_64_intdigest(
            batch["row_hash"].to_numpy(), seed=TaskContext.get().partitionId()
        )
        - 2**63
    )
    n_messages = len(starts) + 1
    return [
        np.append(
            districts[starts] * district_size + block_id % district_size,
            block_id % n_shards,
        ),
        (
            unflatten_bytes((shards % district_size).astype(np.uint16), offsets)
            if district_size > 1
            else pa.nulls(n_messages)
        ),
        unflatten_bytes((postings >> _OWNER_BITS).astype(np.uint32), offsets),
        np.full(n_messages, block_id),
        unflatten_bytes(owners, offsets),
        _attach_to_last_message(doc_stats, n_messages),
    ]


def _regroup_by_shard(parcels: pa.RecordBatch, district_size: int) -> Columns:
    """Regroup a relay's shingles by shard. The original senders and manifests go in one extra, shingle-free message."""
    if len(parcels) > 2 ** (32 - _OWNER_BITS):
        raise ValueError(
            "the texts come in too many tiny batches; write them to fewer, larger files"
        )
    # Sort so that a retried relay assigns the same message indices to each sender.
    parcels = parcels.sort_by("sender")
    relay_id, (owners, owner_offsets) = parcels["address"][0].as_py(), _unpack_binary(
        parcels["owners"], np.uint16
    )
    owners = (
        expand_group_indices(np.diff(owner_offsets))[0] << _OWNER_BITS | owners
    ).astype(np.uint32)
    local_shards = _unpack_binary(parcels["lanes"], np.uint16)[0]
    order = np.argsort(local_shards, kind="stable")
    starts = np.flatnonzero(mark_run_starts(local_shards[order]))
    offsets = np.append(starts, [len(order)] * 2)
    return [
        np.append(
            relay_id
            - relay_id % district_size
            + local_shards[order[starts]].astype(np.int64),
            relay_id,
        ),
        unflatten_bytes(
            _unpack_binary(parcels["fingerprints"], np.uint32)[0][order], offsets
        ),
        np.full(len(starts) + 1, relay_id),
        unflatten_bytes(owners[order], offsets),
        _attach_to_last_message(
            parcels.select(["sender", "roster"]).to_struct_array(), len(starts) + 1
        ),
    ]


def _find_shared_shingle_owners(parcels: pa.RecordBatch, kind: type) -> Columns:
    """For each message sent to a shard, return the owners of fingerprints that occur more than once in the shard."""
    fingerprints = _unpack_binary(parcels["fingerprints"], np.uint32)[0]
    owners, offsets = _unpack_binary(parcels["owners"], kind)
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << 32 | np.arange(len(owners), dtype=np.uint64)
    )
    is_duplicate = ~mark_run_starts(sorted_keys >> 32)
    is_shared = np.zeros(len(owners), bool)
    is_shared[
        sorted_keys[is_duplicate | np.roll(is_duplicate, -1)].astype(np.uint32)
    ] = True
    is_shared &= (owners & _MULTIPLE_OWNERS) != _MULTIPLE_OWNERS
    return _build_responses(
        parcels["sender"],
        owners[is_shared],
        sizes_to_offsets(is_shared)[offsets],
        parcels["roster"],
    )


def _split_relay_responses(answers: pa.RecordBatch) -> Columns:
    """Split the responses received by a relay into responses for the originating blocks."""
    senders, manifests = answers["roster"].flatten().flatten()
    owners = np.sort(_unpack_binary(answers["owners"], np.uint32)[0])
    offsets = np.searchsorted(owners >> _OWNER_BITS, np.arange(len(senders) + 1))
    return _build_responses(
        senders, (owners & _MULTIPLE_OWNERS).astype(np.uint16), offsets, manifests
    )


def _build_responses(
    senders: pa.Array, owners: np.ndarray, offsets: np.ndarray, manifests: pa.Array
) -> Columns:
    """Build one response row per sender, omitting rows with neither owners nor a manifest."""
    has_payload = pa.array(
        (np.diff(offsets) > 0) | (manifests.value_lengths().to_numpy() > 0)
    )
    return [
        column.filter(has_payload)
        for column in (senders, unflatten_bytes(owners, offsets), manifests)
    ]


def _count_private_shingles(answers: pa.RecordBatch) -> Columns:
    """Return a block's document statistics, subtracting shingles shared with other blocks from `n_private`."""
    *doc_columns, n_private_in_block = answers["roster"].flatten().flatten()
    owners = _unpack_binary(answers["owners"], np.uint16)[0]
    _, doc_indices = expand_group_indices(answers["roster"].value_lengths().to_numpy())
    n_shared = np.bincount(owners, minlength=_MULTIPLE_OWNERS)[doc_indices]
    return [*doc_columns, np.maximum(n_private_in_block.to_numpy() - n_shared, 0)]


def _attach_to_last_message(manifest: pa.StructArray, n_messages: int) -> pa.Array:
    return pa.ListArray.from_arrays([0] * n_messages + [len(manifest)], manifest)


def _unpack_binary(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of dtype `kind`, and return it with the per-row element offsets."""
    data, offsets = flatten_bytes(as_bytes(column))
    return data.view(kind), offsets // np.dtype(kind).itemsize
