"""T-occurrence search over posting lists with DivideSkip (Li, Lu and Lu, 2008), within a single task.

A set that shares at least T elements with a query appears in at least T of the query's posting lists. The L longest
lists are excluded from the merge. The short lists are merged with a heap, skipping sets that cannot reach T - L
occurrences, and the long lists are probed by binary search only for the remaining candidates.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from flightmart.llm.texts import lengths_to_offsets

# The paper's cost coefficient: with a longest list of M entries, L = T / (MU * log2(M) + 1).
MU = 0.0085
MIN_LIST_TO_INVERT = 16


class InvertedIndex:
    """Maps each element to a posting list of the sets that contain it, in ascending ID order.

    With many near-duplicates, almost every list would contain almost every set. Dense lists are stored as complements
    (the sets that lack the element), which preserves pairwise symmetric differences and keeps each set in few lists.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self._sets = len(sizes)
        set_ids = np.repeat(np.arange(self._sets), sizes)
        _, list_ids, lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_dense = (2 * lengths > self._sets) & (lengths >= MIN_LIST_TO_INVERT)
        full_postings = np.flatnonzero(is_dense)[:, None] * self._sets + np.arange(
            self._sets
        )
        # Encode each (list ID, set ID) pair as one integer, so that all lists form a single sorted array.
        self._entries = np.setxor1d(
            list_ids * self._sets + set_ids, full_postings.ravel(), assume_unique=True
        )
        list_ids, self._holders = np.divmod(self._entries, self._sets)
        self._list_counts = np.bincount(self._holders, minlength=self._sets)
        self._lists_by_set = list_ids[np.argsort(self._holders, kind="stable")]
        self._set_offsets = lengths_to_offsets(self._list_counts)

    def within(
        self, query: int, candidates: np.ndarray, max_differences: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose symmetric difference with the query has at most ``max_differences`` elements.

        ``candidates`` must be sorted in ascending order.
        """
        query_size = self._list_counts[query]
        candidate_sizes = self._list_counts[candidates]
        min_overlap = (query_size + candidate_sizes - max_differences + 1) // 2
        overlap = np.zeros(self._sets, np.int64)
        needs_search = (min_overlap > 0) & (
            min_overlap <= np.minimum(query_size, candidate_sizes)
        )
        if needs_search.any():
            first, last = candidates[needs_search][[0, -1]]
            matches, counts = self.divide_skip(
                query, int(min_overlap[needs_search].min()), first, last
            )
            overlap[matches] = counts
        return candidates[overlap[candidates] >= min_overlap]

    def divide_skip(
        self, query: int, threshold: int, first: int, last: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set IDs in ``[first, last]`` that occur in at least ``threshold`` query lists, with their counts."""
        bases = (
            self._lists_by_set[self._set_offsets[query] : self._set_offsets[query + 1]]
            * self._sets
        )
        starts = self._entries.searchsorted(bases + first)
        ends = self._entries.searchsorted(bases + last, "right")
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends - starts)]
        long_count = min(
            int(threshold / (MU * math.log2((ends - starts).max(initial=1)) + 1)),
            threshold - 1,
        )
        long_lists = longest_first[:long_count]
        short_lists = longest_first[long_count:]

        spans = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        merged = list(merge_skip(self._holders.data, spans, threshold - long_count))
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T
        probes = bases[long_lists, None] + candidates
        counts += (
            self._entries.take(self._entries.searchsorted(probes), mode="clip")
            == probes
        ).sum(axis=0)
        return candidates[counts >= threshold], counts[counts >= threshold]


def merge_skip(
    values: Sequence[int], spans: Iterable[tuple[int, int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``threshold`` spans. Each span must be sorted and non-empty."""
    heap = [(values[start], start, end) for start, end in spans]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # Values below the head of the T-th list occur in fewer than T lists, so skip ahead to that head.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(values, target, pos, end)
            if pos < end:
                heappush(heap, (values[pos], pos, end))
