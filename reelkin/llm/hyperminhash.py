"""HyperMinHash sketches (Yu and Weber, 2017) of shingle sets: registers, LSH band keys and Jaccard estimation.

The first byte of a shingle's hash selects its bucket. Each register stores its bucket's minimum hash in 16 bits instead
of 64, using a floating-point style encoding: the number of leading zeros, then the bits after the first set bit.
"""

import math

import numpy as np

from reelkin.llm.arrays import mark_run_starts, mix64
from reelkin.llm.shingles import ShingleSets

BUCKET_BITS = 8
N_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
EMPTY = 0
# A pair skips verification if its estimate is this many standard errors below the threshold. The resulting false
# negative rate is about one in ten million.
SAFETY_MARGIN = 5.5

_EXACT_FLOAT_BITS = 53
# Probe sequence for densification: row i gives the bucket that each empty bucket tries to copy from on attempt i.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(N_BUCKETS, -1)
    .argsort(0)
    .astype(np.uint8)
)


def compute_registers(sets: ShingleSets) -> np.ndarray:
    """Return one row of registers per set. Each is `EMPTY`, or the leading zero count plus one, then the mantissa."""
    hashes = sets.hashes.view(np.uint64)
    slots = sets.owners() * N_BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    # Hashes are sorted within each set, so the first hash in a bucket is its minimum.
    is_min = mark_run_starts(slots)
    fraction, exponent = np.frexp(
        (hashes[is_min] << BUCKET_BITS >> (64 - _EXACT_FLOAT_BITS) | 1).astype(
            np.float64
        )
    )
    n_zeros = _EXACT_FLOAT_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.full((len(sets.offsets) - 1, N_BUCKETS), EMPTY, "<u2")
    registers.ravel()[slots[is_min]] = (n_zeros + 1) << MANTISSA_BITS | mantissa
    return registers


def compute_band_keys(
    registers: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Hash each band of registers. Two sets with similarity J share a band key with probability J ** `band_size`.

    Densification (Shrivastava, 2017) makes this hold for short texts too: each empty bucket copies the register of the
    first non-empty bucket in its own fixed random probe sequence.
    """
    width = n_bands * band_size
    source_buckets = np.tile(np.arange(width, dtype=np.uint8), (len(registers), 1))
    row, bucket = np.nonzero(
        (registers[:, :width] == EMPTY) & registers.any(axis=1, keepdims=True)
    )
    for probe in _DENSIFICATION_ORDER:
        if not len(row):
            break
        is_empty = registers[row, probe[bucket]] == EMPTY
        source_buckets[row[~is_empty], bucket[~is_empty]] = probe[bucket[~is_empty]]
        row, bucket = row[is_empty], bucket[is_empty]
    values = (
        np.arange(width, dtype=np.uint64) << 24 | source_buckets.astype(np.uint64) << 16
    )
    values |= np.take_along_axis(registers, source_buckets, axis=1)
    return mix64(values).reshape(-1, n_bands, band_size).sum(axis=2).view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match for two disjoint, non-empty sets due to hash truncation.

    A bucket's minimum hash is exponentially distributed, and a register with value x covers an interval of width about
    x / (2 ln 2) / 2 ** MANTISSA_BITS. The result is the integral over x of that width times both densities.
    """
    rate = sizes / N_BUCKETS
    other_rate = other_sizes / N_BUCKETS
    total_rate = rate + other_rate
    integral = (
        rate * other_rate / total_rate**2 * (1 - np.exp(-total_rate) * (1 + total_rate))
    )
    return N_BUCKETS * integral / (2 * math.log(2) * 2**MANTISSA_BITS)


def estimate_similarity(
    registers: np.ndarray,
    sizes: np.ndarray,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of buckets used, per pair of non-empty sets."""
    n_used = np.count_nonzero(registers | other_registers, axis=-1)
    n_equal = n_used - np.count_nonzero(registers != other_registers, axis=-1)
    return (n_equal - expected_collisions(sizes, other_sizes)) / n_used, n_used


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, n_used: np.ndarray
) -> np.ndarray:
    """Return whether each estimate reaches the threshold, with a tolerance of the safety margin plus one register."""
    standard_error = math.sqrt(threshold * (1 - threshold) / N_BUCKETS)
    return estimates + 1 / n_used >= threshold - SAFETY_MARGIN * standard_error
