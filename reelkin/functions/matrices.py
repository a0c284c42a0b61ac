"""Executor-side conversions between Arrow list or binary columns and numpy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_lists(column: ListColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return np.asarray(pc.list_flatten(column))


def list_sizes(column: ListColumn) -> np.ndarray:
    """Return the length of each list."""
    return np.asarray(pc.list_value_length(column))


def to_matrix(column: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return flatten_lists(column).reshape(len(column), -1).astype(np.float64, copy=False)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list sizes. Inverse of `flatten_lists` and `list_sizes`."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def encode_binary(rows: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Encode consecutive groups of rows, with lengths given by `sizes`, as one binary value each.

    Spark copies a binary value in bulk, whereas it copies an array element by element.
    """
    row_bytes = rows[:1].nbytes
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(sizes)]) * row_bytes, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, offsets, pa.py_buffer(np.ascontiguousarray(rows))],
    )


def decode_binary(column: ListColumn, dtype: type) -> np.ndarray:
    """Decode a non-empty column produced by `encode_binary` into a flat array of `dtype`."""
    parts = []
    for chunk in filter(
        len, column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    ):
        _, offsets_buffer, data_buffer = chunk.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32 if chunk.type == pa.binary() else np.int64
        )
        parts.append(
            data_buffer[offsets[chunk.offset] : offsets[chunk.offset + len(chunk)]]
        )
    return np.frombuffer(parts[0] if len(parts) == 1 else b"".join(parts), dtype)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
