"""Text batches stored as one byte array, so that tasks can split and hash words without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reviewtide.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    group_sums,
    mix64,
    concat_ranges,
)

BATCH_BYTES = 1 << 19
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges within a batch. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch(NamedTuple):
    """Concatenated UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def batches(
        self, batch_bytes: int = BATCH_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield sub-batches of about ``batch_bytes``, each with its row slice. Texts are never split."""
        start = 0
        while start < self.size:
            end = min(
                int(np.searchsorted(self.bounds, self.bounds[start] + batch_bytes)),
                self.size,
            )
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), TextBatch(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            start = end

    def lower(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(
            self.data + (self.data - np.uint8(65) < 26) * np.uint8(32), self.bounds
        )

    def is_space(self) -> np.ndarray:
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def words(self) -> Spans:
        is_word_byte = ~self.is_space()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return Spans(
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def grams(self, width: int) -> np.ndarray:
        """Return the byte n-gram (``width`` 4 or 8) starting at each position, as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        return np.ndarray(len(self.data), f"<u{width}", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range."""
        grams, lengths = self.grams(8), ends - starts
        hashes = grams[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        long_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_indices] - 1) // 8
        chunk_indices = concat_ranges(1, extra_chunk_counts)
        chunk_offsets = (
            np.repeat(starts[long_indices], extra_chunk_counts) + 8 * chunk_indices
        )
        chunks = (
            grams[chunk_offsets]
            & _PREFIX_BYTE_MASKS[
                np.minimum(
                    np.repeat(ends[long_indices], extra_chunk_counts) - chunk_offsets, 8
                )
            ]
        )
        hashes[long_indices] += group_sums(
            mix64(mix64(chunks) + chunk_indices.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_bounds(extra_chunk_counts),
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the bytes of each range."""
        return TextBatch(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_bounds(ends - starts),
        ).to_arrow()

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers).cast(
            pa.binary()
        )
