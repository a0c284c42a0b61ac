"""Vectorized helpers for Arrow binary arrays: buffer views, offset arithmetic and hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def as_bytes(column: pa.Array) -> pa.Array:
    """Cast a string or binary column to `large_binary`, replacing nulls with empty values."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer of an `as_bytes` array and its `len(strings) + 1` zero-based offsets."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one byte string per segment of `values` delimited by `offsets`. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings in each segment delimited by `offsets`."""
    data, byte_offsets = flatten_bytes(strings)
    return unflatten_bytes(data, byte_offsets[offsets])


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group position of each element, given the sizes of consecutive groups."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment delimited by `offsets`."""
    return np.diff(sizes_to_offsets(values)[offsets])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each span as a little-endian uint64, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[
        starts
    ] & _BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing the hashes of its 8-byte blocks."""

    def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(read_uint64_prefixes(data, starts, lengths)) + lengths.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = expand_group_indices((lengths[long_spans] - 1) >> 3)
    span_idx = long_spans[span_idx]
    block_offsets = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(
            starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
        ),
    )
    return hashes
