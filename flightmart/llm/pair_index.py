"""Vectorized BPE merges over many words, using an inverted index from token pairs to positions.

A typical encoder finds the best pair one word at a time. This one processes the ranks present in the batch in
ascending order and applies each merge at all its positions in one step. Only adjacent pairs change, so only their
position lists are updated.
"""

import heapq
from collections.abc import Sequence

import numpy as np

from flightmart.llm.texts import run_offsets

GAP = -1
NO_MERGE = -1


class Merges:
    """A vocabulary's merge rules, given in rank order as ``(left id, right id, merged id)``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.lefts, self.rights, self.results = (
            np.array(merges, np.int32).reshape(-1, 3).T
        )
        keys = np.append(_pair_keys(self.lefts, self.rights), np.iinfo(np.int64).min)
        self._ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._ranks]

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_MERGE``. Duplicate merge rules resolve to the later rank."""
        keys = _pair_keys(left_ids, right_ids)
        indices = self._keys.searchsorted(keys, "right") - 1
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_MERGE)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge ``GAP``-terminated pieces. Each token takes its first symbol's position; the rest become ``GAP``."""
        index = _PairIndex(self, np.append(np.int32(GAP), symbols))
        while index.active_ranks:
            index.merge(heapq.heappop(index.active_ranks))
        return index.tokens[1:]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _PairIndex:
    """A doubly linked list of tokens with an index from each merge rank to its pair's start positions.

    Uses lazy deletion: stale positions stay in the index and are filtered out against ``rank_at`` at merge time.
    """

    def __init__(self, merges: Merges, tokens: np.ndarray):
        self.merges, self.tokens = merges, tokens
        positions = np.arange(len(tokens), dtype=np.int32)
        self.preceding = positions - 1
        self.following = positions + 1
        self.rank_at = np.full(len(tokens), NO_MERGE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._list_pairs(positions[:-1][(tokens[:-1] != GAP) & (tokens[1:] != GAP)])

    def merge(self, rank: int) -> None:
        positions = np.concatenate(self.positions.pop(rank), dtype=np.intp)
        positions = positions[self.rank_at[positions] == rank]
        if not len(positions):
            return
        if self.merges.lefts[rank] == self.merges.rights[rank]:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.following[positions]
        predecessors = self.preceding[positions]
        self.tokens[positions], self.tokens[right_positions] = (
            self.merges.results[rank],
            GAP,
        )
        self.rank_at[right_positions] = NO_MERGE
        self.following[positions] = successors = self.following[right_positions]
        self.preceding[successors] = positions
        # Skip GAP predecessors: each was already a gap or was just merged into a position that is being reindexed.
        self._list_pairs(
            np.concatenate([positions, predecessors[self.tokens[predecessors] != GAP]])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical tokens by keeping every other pair, starting from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self.following[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _list_pairs(self, starts: np.ndarray) -> None:
        self.rank_at[starts] = ranks = self.merges.ranks(
            self.tokens[starts], self.tokens[self.following[starts]]
        )
        entries = np.sort(_pair_keys(ranks, starts)[ranks != NO_MERGE])
        ranks = entries >> 32
        starts = entries.astype(np.int32)
        offsets = run_offsets(ranks).tolist()
        for rank, run_start, run_end in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(starts[run_start:run_end])
