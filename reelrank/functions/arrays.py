"""Helpers for converting between Arrow columns and NumPy arrays inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths. Null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(lengths).astype(np.int64)


def to_matrix(vectors: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert equal-length vectors to a writable matrix with one row per vector."""
    values, lengths = flatten(vectors)
    return values.astype(dtype).reshape(len(lengths), lengths.max(initial=0))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = _offsets(np.full(len(matrix), matrix.shape[1]))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def to_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize consecutive groups of rows as binary blobs, which Spark moves without decoding."""
    offsets = _offsets(lengths * values[:1].nbytes).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_blobs(blobs: ArrowColumn, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a ``to_blobs`` column into a writable flat array and per-blob element counts."""
    values = np.frombuffer(bytearray().join(blobs.to_pylist()), dtype)
    return (
        values,
        np.asarray(pc.binary_length(blobs)).astype(np.int64) // values.itemsize,
    )


def with_columns(table: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    """Return the table with the given columns added or replaced."""
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def sum_by_row(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group ``values`` by ``row_ids`` and return the sorted unique ids, sums and counts."""
    unique_ids, inverse, counts = np.unique(
        row_ids, return_inverse=True, return_counts=True
    )
    width = values.shape[1]
    sums = np.zeros((len(unique_ids), width), values.dtype)
    np.add.at(
        sums.ravel(),
        (inverse[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
    return unique_ids, sums, counts


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def _offsets(lengths: np.ndarray) -> pa.Int32Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
