"""Hilbert space-filling curve, used as a locality-preserving sort key for grid points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelkin.functions.matrices import flatten_lists


def hilbert_index(point: Column, n_bits: int) -> Column:
    """Compute the Hilbert curve index of each point (Skilling, 2004).

    Points must be equal-length arrays of `n_bits`-bit integers, with at most 63 bits in total.
    """

    @arrow_udf("bigint")
    def hilbert_index_udf(points: pa.Array) -> pa.Array:
        axes = flatten_lists(points).reshape(len(points), -1).T.astype(np.int64)
        gray_code = np.zeros(len(points), np.int64)
        for bit in reversed(range(n_bits)):
            low_bits_mask = 2**bit - 1
            for axis in axes:
                is_set = axis >> bit & 1
                gray_code = gray_code << 1 | is_set
                # Reflect the first axis if the bit is set; otherwise swap its low bits with this axis.
                swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_bits_mask)
                axes[0] ^= np.where(is_set, low_bits_mask, swap_mask)
                axis ^= swap_mask
        for shift in (1, 2, 4, 8, 16, 32):
            gray_code ^= gray_code >> shift
        return pa.array(gray_code)

    return hilbert_index_udf(point)
