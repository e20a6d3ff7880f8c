"""Conversions between Arrow list columns and NumPy arrays, and other array helpers for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray

_BLOCK_ELEMENTS = 1 << 17
_MIN_BLOCK_ROWS = 32


def to_matrix(vectors: ListColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_entries(lists: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into (row indices, values) arrays. Null lists produce no entries."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), np.asarray(pc.list_flatten(lists))


def from_entries(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """Group entries into a column of ``n_rows`` lists. The entries must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def row_blocks(n_rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized so that a block of the given width fits in the CPU cache."""
    step = max(_MIN_BLOCK_ROWS, _BLOCK_ELEMENTS // max(width, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def best_partners(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the index of the candidate with the largest dot product for each query. Ties go to the lowest index."""
    candidates_t = np.ascontiguousarray(candidates.T)
    best = [
        (queries[block] @ candidates_t).argmax(axis=1)
        for block in row_blocks(len(queries), len(candidates))
    ]
    return np.concatenate(best).astype(np.int32)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), dtype=bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)
