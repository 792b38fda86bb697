"""DivideSkip T-occurrence search over the inverted lists of one tile of sets.

A set can have an overlap of T with a query only if it appears in T of the query's lists. The L
longest lists are set aside, and the short ones are heap-merged to find candidates that appear in at
least T - L of them. Only those candidates are looked up in the long lists, using binary search
(Li, Lu and Lu, 2008).
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left

import numpy as np

from hemline.llm.arrays import lengths_to_offsets

# Cost of a binary search relative to one merge step. Determines how many lists count as long.
_PROBE_COST = 0.002
_LISTS_PER_PROBE = 128


def required_overlap(size, other_size, min_percent: int):
    """Return the minimum overlap two sets need for a Jaccard similarity of ``min_percent``."""
    return -(-min_percent * (size + other_size) // (100 + min_percent))


def merge_skip(lists: list[list[int]], min_count: int) -> tuple[list[int], list[int]]:
    """Return the values found in at least ``min_count`` of the sorted lists, and their counts."""
    heap = [(values[0], list_idx, 0) for list_idx, values in enumerate(lists) if values]
    heapq.heapify(heap)
    matches, counts = [], []
    while len(heap) >= min_count:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            matches.append(smallest)
            counts.append(len(popped))
            resume_at = smallest + 1
        else:
            # No value below the head of the ``min_count``-th list can appear in enough lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            resume_at = heap[0][0]
        for _, list_idx, pos in popped:
            values = lists[list_idx]
            pos = bisect_left(values, resume_at, pos)
            if pos < len(values):
                heapq.heappush(heap, (values[pos], list_idx, pos))
    return matches, counts


class InvertedLists:
    """Inverted index over sets ordered by size.

    Each element maps to a sorted posting list of the indexed sets that contain it.
    """

    def __init__(
        self, elements: np.ndarray, sizes: np.ndarray, is_indexed: np.ndarray
    ) -> None:
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        # All posting lists share one sorted array: each entry is its list's base plus a set ID.
        self._bases = np.unique(elements, return_inverse=True)[1] * len(sizes)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        entries = np.sort((self._bases + set_ids)[is_indexed[set_ids]])
        self._entries = np.append(entries, np.iinfo(np.int64).max)

    def similar_after(self, query: int, min_percent: int) -> np.ndarray:
        """Return the indexed sets after ``query`` that are at least ``min_percent`` similar to it."""
        size = int(self._sizes[query])
        end_id = np.searchsorted(self._sizes, 100 * size // min_percent, "right")
        bases = self._bases[self._offsets[query] : self._offsets[query + 1]]
        starts = np.searchsorted(self._entries, bases + query + 1)
        ends = np.searchsorted(self._entries, bases + end_id)
        by_length = np.argsort(ends - starts)[np.count_nonzero(ends == starts) :]
        min_overlap = required_overlap(size, size, min_percent)
        if len(by_length) < min_overlap:
            return np.empty(0, np.int64)

        max_length = ends[by_length[-1]] - starts[by_length[-1]]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(max_length) + 1)),
        )
        short_indices, long_indices = np.split(by_length, [len(by_length) - n_long])
        lists = [
            (self._entries[starts[n] : ends[n]] - bases[n]).tolist()
            for n in short_indices
        ]
        candidates, counts = (
            np.array(part, np.int64) for part in merge_skip(lists, min_overlap - n_long)
        )

        miss_budget = (
            counts
            + n_long
            - required_overlap(size, self._sizes[candidates], min_percent)
        )
        for offset in range(0, n_long, _LISTS_PER_PROBE):
            candidates = candidates[miss_budget >= 0]
            miss_budget = miss_budget[miss_budget >= 0]
            probes = (
                bases[long_indices[offset : offset + _LISTS_PER_PROBE], None]
                + candidates
            )
            miss_budget -= (
                self._entries[np.searchsorted(self._entries, probes)] != probes
            ).sum(0)
        return candidates[miss_budget >= 0]
