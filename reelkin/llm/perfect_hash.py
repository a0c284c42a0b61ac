"""A minimal perfect hash over a vocabulary, built with the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.arrays import flatten_bytes, hash_spans, sizes_to_offsets, mix64

NOT_FOUND = -1

_SEEDS_PER_TRY = 32


class PerfectHashTable:
    """Maps n non-empty byte strings to exactly n slots, so that a lookup is one probe and one comparison.

    A key's hash selects a bucket. Each bucket stores a seed that maps all its keys to free slots. A bucket with only
    one key stores that key's slot directly, encoded as a negative number.
    """

    def __init__(self, values: Mapping[bytes, int]):
        keys = pa.array(list(values), pa.large_binary())
        hashes = _hash_keys(keys)
        self._seeds = _find_bucket_seeds(hashes)
        slot_order = np.argsort(self.slots(keys))
        self._keys = keys.take(slot_order)
        self._values = np.array(list(values.values()))[slot_order]

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot that each key maps to, whether or not the key is in the table."""
        hashes = _hash_keys(keys)
        table_size = len(self._seeds)
        seeds = self._seeds[hashes % table_size]
        return np.where(seeds < 0, ~seeds, _compute_slots(hashes, seeds, table_size))

    def get(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or `NOT_FOUND` if the key is missing."""
        slots = self.slots(keys)
        found = pc.equal(self._keys.take(slots), keys).to_numpy(zero_copy_only=False)
        return np.where(found, self._values[slots], NOT_FOUND)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(keys)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def _compute_slots(
    hashes: np.ndarray, seeds: np.ndarray, table_size: int
) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64)) % table_size).astype(np.int64)


def _find_bucket_seeds(hashes: np.ndarray) -> np.ndarray:
    """Find a seed for every bucket. The largest buckets are placed first, while most slots are still free."""
    table_size = len(hashes)
    if len(np.unique(hashes)) < table_size:
        raise ValueError("two keys have the same 64-bit hash")
    buckets = (hashes % table_size).astype(np.int64)
    bucket_sizes = np.bincount(buckets, minlength=table_size)
    hashes = hashes[np.argsort(buckets)]
    offsets = sizes_to_offsets(bucket_sizes)
    seeds = np.zeros(table_size, np.int64)
    occupied = np.zeros(table_size, bool)
    for bucket in np.argsort(-bucket_sizes, kind="stable")[
        : np.count_nonzero(bucket_sizes > 1)
    ]:
        seeds[bucket], slots = _find_free_slots(
            hashes[offsets[bucket] : offsets[bucket + 1]], occupied
        )
        occupied[slots] = True
    seeds[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return seeds


def _find_free_slots(
    hashes: np.ndarray, occupied: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the first seed that maps every hash to a distinct free slot, along with those slots."""
    for first_seed in count(0, _SEEDS_PER_TRY):
        slots = _compute_slots(
            hashes,
            np.arange(first_seed, first_seed + _SEEDS_PER_TRY)[:, None],
            len(occupied),
        )
        for row in np.flatnonzero(~occupied[slots].any(axis=1)):
            if len(set(slots[row].tolist())) == len(hashes):
                return first_seed + row, slots[row]
