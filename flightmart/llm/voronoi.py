"""Plan k-nearest-neighbour join partitions, using Voronoi cell statistics to prune each query group's candidates."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Well above the floating-point error of summing a few unit-sphere distances, so rounding never drops a tie.
DISTANCE_TOLERANCE = 1e-5


class TileSize(NamedTuple):
    """Approximate maximum number of queries and candidates compared in one task."""

    queries: int = 2048
    candidates: int = 16384


class Routes(NamedTuple):
    """Routing tables mapping each ``cell`` to a ``group`` and that group's ``query_slices`` and ``candidate_slices``.

    A cell's queries are routed to a single group. Its candidates are replicated to every listed group for which they
    are at least ``least_distance`` from their pivot.
    """

    of_queries: pa.Table
    of_candidates: pa.Table


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance matrix between the rows of ``left`` and ``right``."""
    squared = left @ (-2 * right.T)
    squared += (left**2).sum(axis=1)[:, None]
    squared += (right**2).sum(axis=1)
    return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)


def plan_routes(
    pivots: np.ndarray,
    queries: pa.Table,
    candidates: pa.Table,
    neighbours: pa.Table,
    k: int,
    tile: TileSize,
) -> Routes:
    """Plan routes that co-locate each query with its ``k`` nearest candidates.

    ``queries`` and ``candidates`` hold the ``count`` and ``radius`` of each ``cell``. ``neighbours`` holds the ``cell``
    and ``distance`` of the ``k`` candidates closest to each pivot.
    """
    distances = pairwise_distances(pivots, pivots)
    query_cell, query_count, query_radius = (
        column.to_numpy() for column in queries.sort_by("cell").columns
    )
    cell, count, radius = (column.to_numpy() for column in candidates.columns)
    neighbour_cell, neighbour_distance = (
        column.to_numpy() for column in neighbours.columns
    )

    group_ids = _group_cells(
        distances[np.ix_(query_cell, query_cell)], query_count, tile.queries
    )
    min_distance = np.full((group_ids.max(initial=-1) + 1, len(cell)), np.inf)
    for pivot, cell_radius, group_id in zip(query_cell, query_radius, group_ids):
        # At least k candidates lie within `kth_bound` of the pivot. By the triangle inequality, a query's k nearest
        # lie within `kth_bound + cell_radius` of the query, and within `kth_bound + 2 * cell_radius` of the pivot.
        upper_bounds = np.append(
            distances[pivot, neighbour_cell] + neighbour_distance, np.full(k, np.inf)
        )
        kth_bound = np.partition(upper_bounds, k - 1)[k - 1]
        search_radius = kth_bound + 2 * cell_radius + DISTANCE_TOLERANCE
        # A point's distance to another cell's pivot is at least half the distance between the two pivots.
        bound = np.where(
            distances[pivot, cell] / 2 <= search_radius,
            distances[pivot, cell] - search_radius,
            np.inf,
        )
        min_distance[group_id] = np.minimum(min_distance[group_id], bound)

    in_range = min_distance <= radius
    query_slices = np.ceil(np.bincount(group_ids, query_count) / tile.queries).astype(
        np.int64
    )
    candidate_slices = in_range @ count // tile.candidates + 1

    def build_routes(
        cells: np.ndarray, groups: np.ndarray, **extra_cols: np.ndarray
    ) -> pa.Table:
        slices = {
            "query_slices": query_slices[groups],
            "candidate_slices": candidate_slices[groups],
        }
        return pa.table({"cell": cells, "group": groups, **slices, **extra_cols})

    target_groups, cell_indices = np.nonzero(in_range)
    candidate_routes = build_routes(
        cell[cell_indices], target_groups, least_distance=min_distance[in_range]
    )
    return Routes(build_routes(query_cell, group_ids), candidate_routes)


def _group_cells(
    distances: np.ndarray, counts: np.ndarray, group_size: int
) -> np.ndarray:
    """Greedily assign a group id to each cell.

    Each group is seeded with the most distant unassigned cell, then filled with its nearest unassigned neighbours.
    """
    group_ids = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero(group_ids < 0)):
        seed = unassigned[
            distances[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
        ]
        by_distance = unassigned[np.argsort(distances[seed, unassigned], kind="stable")]
        num_cells = np.searchsorted(np.cumsum(counts[by_distance]), group_size, "right")
        group_ids[by_distance[: max(num_cells, 1)]] = group_ids.max() + 1
    return group_ids
