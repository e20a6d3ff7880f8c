"""NumPy and Arrow helpers for ragged arrays: variable-length segments stored contiguously in one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all (start, length) pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive rows that are equal in all columns."""
    n_rows = len(columns[0])
    is_start = np.zeros(n_rows, bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=n_rows)


def among(values: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Return each value's index in a sorted array of 64-bit hashes, or -1 if not found."""
    indices = np.full(len(values), -1)
    suffix_bitmap = np.zeros(1 << 16, bool)
    suffix_bitmap[sorted_hashes.astype(np.uint16)] = True
    candidates = np.flatnonzero(suffix_bitmap[values.astype(np.uint16)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, values[candidates]), len(sorted_hashes) - 1
    )
    indices[candidates] = np.where(
        sorted_hashes[positions] == values[candidates], positions, -1
    )
    return indices


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is bytes i to i + 7 as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each segment's bytes as one value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts, _ = find_runs(batch[key].to_numpy())
        if len(starts) > 1:
            yield pa.concat_batches([*pending, batch.slice(0, starts[-1])])
            pending = []
        if len(starts):
            pending.append(batch.slice(starts[-1]))
    if pending:
        yield pa.concat_batches(pending)
