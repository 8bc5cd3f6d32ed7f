"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of group offsets (``bounds``)."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 where every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def group_sums(values: np.ndarray, bounds: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def unique_per_group(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each group in ascending order, and the updated bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and bounds of a list column. Null lists become empty groups."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(
        column.value_lengths().fill_null(0)
    )


def to_byte_matrix(values: np.ndarray, dtype: str) -> np.ndarray:
    """Cast values to ``dtype`` and return their bytes as a matrix with one row per value."""
    return (
        values.astype(dtype)
        .view(np.uint8)
        .reshape(len(values), np.dtype(dtype).itemsize)
    )


def from_byte_matrix(rows: np.ndarray, dtype: str) -> np.ndarray:
    """Decode each row as one ``dtype`` value. Inverse of :func:`to_byte_matrix`."""
    return np.ascontiguousarray(rows).view(dtype)[:, 0]


def pack_rows(rows: np.ndarray) -> bytes:
    """Compress a byte matrix in column-major order, which is very compact for sorted or small numbers."""
    return zstandard.compress(np.ascontiguousarray(rows.T).tobytes(), 1)


def unpack_rows(packed: Iterable[bytes], width: int) -> np.ndarray:
    """Decompress packed byte matrices and stack them vertically."""
    matrices = (
        np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(width, -1)
        for blob in packed
    )
    return np.ascontiguousarray(
        np.hstack([np.empty((width, 0), np.uint8), *matrices]).T
    )


class HashTable:
    """A vectorized open-addressing hash table that maps well-mixed 64-bit keys to positive integers."""

    def __init__(self, capacity: int, dtype=np.int32) -> None:
        num_slots = 2 << max(capacity - 1, 1).bit_length()
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.zeros(num_slots, dtype)
        self.room = capacity

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or zero if the key is missing."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if len(keys) > self.room:
            raise ValueError("The hash table is full.")
        self.room -= len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
        return self

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first free slot if the key is missing."""
        mask = len(self._keys) - 1
        slots = keys.view(np.int64) & mask
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing := probing[self._values[slots[probing]] != 0]):
            slots[probing] = (slots[probing] + 1) & mask
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return slots
