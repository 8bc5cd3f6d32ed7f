"""T-occurrence search over a single shard's inverted index, using DivideSkip.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(ICDE 2008). A set that shares T tokens with a query appears in at least T - L of the query's posting
lists after excluding the L longest. Short lists are merged with a heap; long lists are only probed.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from reviewtide.llm.arrays import bounds_to_group_ids, concat_ranges

# The paper's coefficient for the cost of probing a long list relative to merging it.
PROBE_COST = 0.0085
INITIAL_WINDOW_SIZE = 8


def ceil_fraction(fraction: Fraction, count):
    """Compute ``ceil(fraction * count)`` using exact integer arithmetic."""
    return -(-fraction.numerator * count // fraction.denominator)


class InvertedIndex:
    """An inverted index from tokens to posting lists of zero-based set ids.

    ``sizes`` holds the full set sizes; ``tokens`` may omit tokens that appear in no query.
    """

    def __init__(
        self, tokens: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._sizes = sizes
        self._indexed = np.diff(bounds)
        self._vocabulary, list_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._ends = np.cumsum(self._lengths)
        # Store all posting lists in one sorted array so a single vectorized binary search covers many lists.
        self._entries = np.sort(list_ids * len(sizes) + bounds_to_group_ids(bounds))

    def search(
        self,
        tokens: np.ndarray,
        query_size: int,
        threshold: Fraction,
        is_candidate: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ids and overlap counts for sets whose Jaccard similarity to the query meets ``threshold``.

        Only sets selected by the ``is_candidate`` mask are considered. The caller may clear more of its
        entries between batches.
        """
        list_ids = self._lists_of(tokens)
        required_overlaps = ceil_fraction(
            threshold / (1 + threshold), query_size + self._sizes
        )
        is_candidate &= required_overlaps <= np.minimum(self._indexed, len(list_ids))
        if not is_candidate.any():
            return
        min_overlap = int(required_overlaps[is_candidate].min())
        num_long = min(
            min_overlap - 1,
            int(
                min_overlap / (PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)
            ),
        )
        num_short = len(list_ids) - num_long
        for set_ids, counts in self._merge(
            list_ids[:num_short], min_overlap - num_long, is_candidate
        ):
            set_ids, counts = self._probe(
                list_ids[num_short:], set_ids, counts, required_overlaps
            )
            if len(set_ids):
                yield set_ids, counts

    def _lists_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the posting list ids for the given tokens, shortest list first."""
        list_ids = np.searchsorted(self._vocabulary, tokens)
        in_bounds = list_ids < len(self._vocabulary)
        list_ids = list_ids[in_bounds][
            self._vocabulary[list_ids[in_bounds]] == tokens[in_bounds]
        ]
        return list_ids[np.argsort(self._lengths[list_ids], kind="stable")]

    def _merge(
        self, list_ids: np.ndarray, min_count: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate sets that appear in at least ``min_count`` posting lists, with their counts.

        No set id below the ``min_count``-th smallest list head can qualify, so the lists skip ahead to it.
        A growing window of set ids is then counted in one step to limit the number of loop iterations.
        """
        num_sets = len(self._sizes)
        window_size = INITIAL_WINDOW_SIZE
        heap = self._heads(list_ids, self._ends[list_ids] - self._lengths[list_ids])
        heapify(heap)
        while len(heap) >= min_count:
            popped = [heappop(heap) for _ in range(min_count)]
            lo = popped[-1][0] + int(is_candidate[popped[-1][0] :].argmax())
            if not is_candidate[lo]:
                return
            hi = min(lo + window_size, num_sets)
            while heap and heap[0][0] < hi:
                popped.append(heappop(heap))
            popped_list_ids = np.array([list_id for _, list_id in popped])
            starts, ends = (
                np.searchsorted(self._entries, popped_list_ids * num_sets + bound)
                for bound in (lo, hi)
            )
            counts = np.bincount(
                self._entries[concat_ranges(starts, ends - starts)] % num_sets - lo,
                minlength=hi - lo,
            )
            match_offsets = np.flatnonzero((counts >= min_count) & is_candidate[lo:hi])
            yield match_offsets + lo, counts[match_offsets]
            for head in self._heads(popped_list_ids, ends):
                heappush(heap, head)
            window_size *= 4

    def _heads(
        self, list_ids: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return ``(set_id, list_id)`` for each position, skipping exhausted lists."""
        has_next = positions < self._ends[list_ids]
        return list(
            zip(
                (self._entries[positions[has_next]] % len(self._sizes)).tolist(),
                list_ids[has_next].tolist(),
            )
        )

    def _probe(
        self,
        list_ids: np.ndarray,
        set_ids: np.ndarray,
        counts: np.ndarray,
        required_overlaps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search the posting lists for each set, pruning sets that cannot reach their required overlap."""
        while True:
            is_viable = counts + len(list_ids) >= required_overlaps[set_ids]
            set_ids = set_ids[is_viable]
            counts = counts[is_viable]
            if not (len(set_ids) and len(list_ids)):
                return set_ids, counts
            batch_size = max(16, 4096 // len(set_ids))
            probe_keys = list_ids[:batch_size, None] * len(self._sizes) + set_ids
            found = (
                self._entries.take(
                    np.searchsorted(self._entries, probe_keys), mode="clip"
                )
                == probe_keys
            )
            list_ids = list_ids[batch_size:]
            counts = counts + found.sum(axis=0)
