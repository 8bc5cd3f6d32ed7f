"""Task-local suffix comparison using the difference cover {1, 2} modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (JACM 2006). The
*sample* is the set of positions not divisible by 3. For any two positions, a shift of 0, 1 or 2 puts
both in the sample. Once the sample is ranked, any two suffixes compare by a few symbols and one rank.

A string is a byte matrix with one big-endian symbol in each row. A suffix is encoded as a *record*, a
row with everything needed to compare its first ``depth`` symbols exactly.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np

from reviewtide.llm.arrays import bounds_to_group_ids

# A position's gap is the one shift that takes it out of the sample. Indexed by two gaps, this table gives
# the smallest shift that puts both positions in the sample.
_COMMON_SHIFT = np.array([[1, 2, 1], [2, 0, 0], [1, 0, 0]], np.uint8)


def sampled_triples(symbols: np.ndarray) -> np.ndarray:
    """Build the reduced string: the triples at positions 1, 4, 7, ..., followed by those at 2, 5, 8, ..."""
    num_triples = _ceil_div3(len(symbols))
    width = symbols.shape[1]
    padded = np.pad(symbols, ((0, 4), (0, 0)))
    return np.vstack(
        [
            padded[start : start + 3 * num_triples].reshape(num_triples, 3 * width)
            for start in (1, 2)
        ]
    )


def required_sample_suffixes(required_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the reduced string's suffixes that must be ranked to compare those in ``required_mask``."""
    padded = np.pad(required_mask, (2, 4))
    end = 3 * _ceil_div3(len(required_mask))
    reachable = padded[2:] | padded[1:-1] | padded[:-2]
    return np.concatenate([reachable[1:end:3], reachable[2:end:3]])


class SuffixOrder(ABC):
    """An ordering of one string's suffixes by a fixed number of leading symbols."""

    @abstractmethod
    def records(
        self,
        symbols: np.ndarray,
        sample_names: np.ndarray | None,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Build one record for each position."""

    @abstractmethod
    def _keys(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's sort key under each shift, and its gap. Trailing bytes after a record are ignored."""

    def group(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the records by prefix. Return each record's dense rank, and one representative record index per rank."""
        keys, gaps = self._keys(records)
        order = _argsort_rows(keys[0], np.flatnonzero(gaps))
        if len(order) < len(records):
            non_sample_order = _argsort_rows(keys[1], np.flatnonzero(gaps == 0))
            sample_gaps = gaps[order]
            insertion_points = sum(
                np.searchsorted(
                    keys[shift].take(order[sample_gaps != shift]),
                    keys[shift].take(non_sample_order),
                )
                for shift in (1, 2)
            )
            order = np.insert(order, insertion_points, non_sample_order)
        gaps = gaps[order]
        key_offsets = _COMMON_SHIFT.take(3 * gaps[:-1] + gaps[1:]) * np.int64(
            len(order)
        )
        is_new_prefix = np.ones(len(order), bool)
        is_new_prefix[1:] = keys.take(key_offsets + order[:-1]) != keys.take(
            key_offsets + order[1:]
        )
        ranks = np.empty(len(order), np.uint32)
        ranks[order] = np.cumsum(is_new_prefix, dtype=np.uint32) - 1
        return ranks, order[is_new_prefix]

    def ranges_of(self, run: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return the range id of each record in a sorted run: the number of sorted splitters less than or equal to it.

        Binary-searches the longer array for the elements of the shorter one.
        """
        if len(run) < len(splitters):
            return self._count(splitters, np.less_equal, run)
        return bounds_to_group_ids(
            np.concatenate([[0], self._count(run, np.less, splitters), [len(run)]])
        )

    def _count(
        self, sorted_records: np.ndarray, precedes: np.ufunc, queries: np.ndarray
    ) -> np.ndarray:
        """Count the ``sorted_records`` that precede each record in ``queries``, using binary search."""
        query_keys, query_gaps = self._keys(queries)
        query_indices = np.arange(len(queries))
        counts = np.zeros(len(queries), np.int64)
        for bit in reversed(range(len(sorted_records).bit_length())):
            candidate_counts = np.minimum(counts + (1 << bit), len(sorted_records))
            probe_keys, probe_gaps = self._keys(sorted_records[candidate_counts - 1])
            shifts = _COMMON_SHIFT[probe_gaps, query_gaps]
            counts = np.where(
                precedes(
                    probe_keys[shifts, query_indices], query_keys[shifts, query_indices]
                ),
                candidate_counts,
                counts,
            )
        return counts


@dataclass(frozen=True)
class DirectOrder(SuffixOrder):
    """Direct comparison, for prefixes short enough that a record holds all their symbols."""

    depth: int
    symbol_width: int

    def records(self, symbols, sample_names, positions):
        return _extract_windows(symbols, positions, self.depth)

    def _keys(self, records):
        width = self.depth * self.symbol_width
        return np.ascontiguousarray(records[:, :width]).view(f"S{width}").T, np.ones(
            len(records), np.uint8
        )


@dataclass(frozen=True)
class DifferenceCoverOrder(SuffixOrder):
    """Comparison by the lexicographic names of sample suffixes.

    A record holds the gap, two leading symbols, the names of the next two sample suffixes, and a tail.
    A name represents ``sample_depth`` triples, which fit within ``depth`` under every shift. The tail is the
    remaining two to four symbols.
    """

    depth: int
    symbol_width: int
    name_width: int

    @staticmethod
    def sample_depth(depth: int) -> int:
        return (depth - 2) // 3

    @property
    def _tail(self) -> int:
        return self.depth - 3 * self.sample_depth(self.depth)

    def records(self, symbols, sample_names, positions):
        triple_indices = positions // 3
        residues = (positions - 3 * triple_indices).astype(np.uint8)
        interleaved_names = np.hstack(np.split(sample_names, 2)).reshape(
            -1, self.name_width
        )
        return np.hstack(
            [
                ((3 - residues) % 3)[:, None],
                _extract_windows(symbols, positions, 2),
                _extract_windows(
                    interleaved_names, 2 * triple_indices + (residues == 2), 2
                ),
                _extract_windows(
                    symbols, positions + (self.depth - self._tail), self._tail
                ),
            ]
        )

    def _keys(self, records):
        symbol_width = self.symbol_width
        name_width = self.name_width
        gaps = records[:, 0].copy()
        names_offset = 1 + 2 * symbol_width
        tail_offset = 1 + 2 * symbol_width + 2 * name_width
        key_width = self._tail * symbol_width + name_width
        first_name = _view_field(records, names_offset, name_width)
        second_name = _view_field(records, names_offset + name_width, name_width)
        keys = np.zeros((3, len(records), max(key_width, 8)), np.uint8)
        for shift, sample_name in enumerate(
            [first_name, np.where(gaps == 0, first_name, second_name), second_name]
        ):
            head_width = shift * symbol_width
            tail_width = (self._tail - shift) * symbol_width
            _view_field(keys[shift], head_width, name_width)[:] = sample_name
            if head_width:
                _view_field(keys[shift], 0, head_width)[:] = _view_field(
                    records, 1, head_width
                )
            if tail_width:
                _view_field(keys[shift], head_width + name_width, tail_width)[:] = (
                    _view_field(records, tail_offset + head_width, tail_width)
                )
        # Integers compare much faster than strings.
        return (
            keys.view(">u8").astype(np.uint64)
            if key_width <= 8
            else keys.view(f"S{key_width}")
        )[:, :, 0], gaps


def _ceil_div3(length: int) -> int:
    return -(-length // 3)


def _view_field(rows: np.ndarray, start: int, width: int) -> np.ndarray:
    """View a column range of a byte matrix as one value per row, which NumPy copies much faster."""
    return rows[:, start : start + width].view(f"V{width}")[:, 0]


def _extract_windows(
    symbols: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the bytes of the ``window_size`` symbols starting at each position."""
    stride = symbols.shape[1]
    windows = np.ndarray(
        len(symbols) - window_size + 1,
        f"V{window_size * stride}",
        np.ascontiguousarray(symbols),
        strides=(stride,),
    )
    return (
        windows[positions].view(np.uint8).reshape(len(positions), window_size * stride)
    )


def _argsort_rows(keys: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return ``row_indices`` sorted by their keys.

    String keys use an LSD radix sort. Each pass packs some key bytes and a row index into one
    integer, because NumPy sorts integers many times faster than strings.
    """
    if keys.dtype == np.uint64:
        return row_indices[np.argsort(keys[row_indices])]
    width = keys.itemsize
    index_bytes = len(row_indices).bit_length() // 8 + 1
    bytes_per_pass = 8 - index_bytes
    index_mask = np.uint64((1 << 8 * index_bytes) - 1)
    key_bytes = np.concatenate(
        [keys.take(row_indices).view(np.uint8), np.zeros(width + 8, np.uint8)]
    )
    order = np.arange(len(row_indices))
    positions = np.arange(len(row_indices), dtype=np.uint64)
    for start in reversed(range(0, width, bytes_per_pass)):
        packed = (
            np.ndarray(len(row_indices), ">u8", key_bytes, start, (width,))
            & ~index_mask
        )[order] | positions
        packed.sort()
        order = order[(packed & index_mask).view(np.int64)]
    return row_indices[order]
