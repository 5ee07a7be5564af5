"""Bin packing for a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large pieces, split them into equal-count groups, and round each length up to its group's maximum.
2. Solve the configuration linear program (LP) over the few remaining sizes using column generation.
3. Replace the rounded lengths with the actual lengths, which frees some capacity.
4. Use best fit to pack the small pieces and the few large ones left over after rounding down the LP solution.

The plan stores runs of identically packed sequences rather than individual pieces. Its size and cost depend only on
the capacity: there are at most a few runs per distinct length, regardless of the number of pieces.
"""

import bisect
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Pieces above this fraction of the capacity are large. A high threshold minimizes rounding waste; a low one works
# better when there are too few small pieces to fill the gaps. Both are tried.
LARGE_PIECE_FRACTIONS = (1 / 3, 1 / 4)
SIZE_GROUPS = 128
# Every simplex iteration yields a feasible packing, so stopping early only costs some packing efficiency.
MAX_PIVOTS_PER_SIZE = 20
TOLERANCE = 1e-9


class Run(NamedTuple):
    """A group of ``sequences`` sequences with identical ``contents``, given as ``(length, count)`` pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]

    def filled(self, num_sequences: int, length: int, count: int) -> "Run":
        """Return a run of ``num_sequences`` of these sequences, each with ``count`` more pieces of ``length``."""
        return Run(num_sequences, (*self.contents, (length, count)))


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int = SIZE_GROUPS
) -> list[Run]:
    """Return runs that pack exactly the pieces in a length histogram."""
    plans = [
        _build_plan(histogram, capacity, large_fraction, groups)
        for large_fraction in LARGE_PIECE_FRACTIONS
    ]
    return min(plans, key=lambda runs: sum(run.sequences for run in runs))


def _build_plan(
    histogram: Mapping[int, int], capacity: int, large_fraction: float, groups: int
) -> list[Run]:
    large = {
        length: count
        for length, count in histogram.items()
        if large_fraction * capacity < length < capacity
    }
    remaining = Counter(
        {length: count for length, count in histogram.items() if length not in large}
    )
    runs = []
    if large:
        queues = _linear_groups(large, groups)
        sizes = np.array(list(queues))
        demands = np.array(
            [sum(count for _, count in queue) for queue in queues.values()]
        )
        for configuration, uses in _solve_configuration_lp(sizes, demands, capacity):
            runs += _fill_configuration(
                [queues[size] for size in np.repeat(sizes, configuration).tolist()],
                uses,
            )
        for queue in queues.values():
            for length, count in queue:
                remaining[length] += count
    return _pack_best_fit(runs, remaining, capacity)


def _dequeue_pieces(queue: deque, limit: int) -> Iterator[tuple[int, int]]:
    """Remove and yield up to ``limit`` pieces from the front of a queue of ``(length, count)`` pairs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def _linear_groups(histogram: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Group pieces by their rounded-up size, in descending length order."""
    pending = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // groups)
    queues = {}
    while pending:
        queues.setdefault(pending[0][0], deque()).extend(
            _dequeue_pieces(pending, cardinality)
        )
    return queues


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each configuration (piece counts per size) and its number of uses in the LP optimum, rounded down."""
    basis = np.diag(capacity // sizes)
    # Invert manually: multithreaded ``np.linalg.inv`` can hang in the process that started Spark.
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > TOLERANCE)
        leaving = candidates[
            np.argmin((inverse @ demands)[candidates] / direction[candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering

    for configuration, fractional_uses in zip(basis.T, inverse @ demands):
        is_used = configuration > 0
        uses = min(
            int(fractional_uses + 1e-6),
            int((demands[is_used] // configuration[is_used]).min()),
        )
        if uses > 0:
            demands = demands - uses * configuration
            yield configuration, uses


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-priced configuration using unbounded knapsack DP, in blocks of the smallest useful size."""
    # Prune dominated sizes: a size is only useful if its price exceeds that of every smaller size.
    order = np.argsort(sizes)
    candidates = order[
        prices[order]
        > np.maximum.accumulate(np.append(0, prices[order]))[:-1] + TOLERANCE
    ]
    step = sizes[candidates].min()
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    for start in range(step, capacity + 1, step):
        space = np.arange(start, min(start + step, capacity + 1))
        remaining = space[:, None] - sizes[candidates]
        values = np.where(remaining >= 0, best_value[remaining] + prices[candidates], 0)
        best_value[space], last_item[space] = (
            values.max(axis=1),
            candidates[values.argmax(axis=1)],
        )
    configuration = np.zeros(len(sizes), int)
    space = capacity
    while space >= step:
        configuration[last_item[space]] += 1
        space -= sizes[last_item[space]]
    return configuration


def _fill_configuration(slot_queues: list[deque], uses: int) -> list[Run]:
    """Fill ``uses`` copies of a configuration with actual pieces from each slot's size group."""
    runs = [Run(uses, ())]
    for queue in slot_queues:
        runs = [
            run.filled(count, length, 1)
            for run in runs
            for length, count in _dequeue_pieces(queue, run.sequences)
        ]
    return runs


def _pack_best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack pieces using best-fit decreasing, opening new sequences when no existing one has enough space."""
    by_space = sorted(
        (capacity - sum(length * copies for length, copies in run.contents), run)
        for run in runs
    )
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect.bisect_left(by_space, (length,))
            fits_existing = idx < len(by_space)
            space, run = (
                by_space.pop(idx) if fits_existing else (capacity, Run(count, ()))
            )
            copies = min(space // length, count)
            num_sequences = min(run.sequences, count // copies)
            bisect.insort(
                by_space,
                (space - copies * length, run.filled(num_sequences, length, copies)),
            )
            if fits_existing and num_sequences < run.sequences:
                bisect.insort(
                    by_space, (space, Run(run.sequences - num_sequences, run.contents))
                )
            count -= num_sequences * copies
    return [run for _, run in by_space]
