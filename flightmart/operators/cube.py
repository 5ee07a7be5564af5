"""Cube aggregation with an exact distinct count, without replicating the input for each grouping set."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightmart.functions.numbers import sum_or_zero
from flightmart.operators.sizing import task_count
from flightmart.operators.sketches import heavy_hitter_hashes

# Much smaller than a scan partition, because each task buffers its rows in several sorts, each many times their
# on-disk size.
SORTED_BYTES_PER_TASK = 4 * 2**20
# Keys with at most this many rows are too small to skew a task of that size.
MIN_HOT_ROWS = 1_000

_HOT = "_hot"


def cube_with_distinct_count(
    df: DataFrame,
    dimensions: Sequence[str],
    key_col: str,
    sums: Mapping[str, Column],
    spread_by: Sequence[str] = (),
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``sums`` and the ``distinct_count`` of non-null ``key_col`` values for every subset of ``dimensions``.

    ``rolled_up`` is the grouping id: a bitmask of the dimensions outside the grouping set, with the first dimension
    as the most significant bit.

    Spark's default plan replicates every row once per grouping set and shuffles all distinct copies. This function
    shuffles the rows once, by ``key_col``, which must be a string or integer column. It then sorts each key's rows to
    flag the key's first occurrence in each cell of each grouping set. The flags are additive like any other measure,
    so only the small finest-grain aggregate is cubed. The number of sort partitions scales with the input size.

    Hot keys (at most one per task) are salted across all tasks and counted with ``count_distinct`` in the cube instead.
    ``spread_by`` lists the salt columns, which should vary within a key, and defaults to all columns. Detecting hot
    keys takes an extra scan of ``df``. To avoid it, pass a cheaper DataFrame containing ``key_col`` as ``keys_df``;
    this affects only load balancing.
    """
    num_partitions = task_count(df, SORTED_BYTES_PER_TASK)
    hot = heavy_hitter_hashes(
        df if keys_df is None else keys_df, key_col, num_partitions, MIN_HOT_ROWS
    )
    rows = _salt_hot_members(df, key_col, spread_by or df.columns, hot).repartition(
        num_partitions, key_col
    )
    first_in_cell = {}
    for i, grouping_sets in enumerate(_sort_orders(dimensions)):
        prefix_len_col = f"_shared_{i}"
        order = max(grouping_sets.values(), key=len)
        window = Window.partitionBy(key_col, _HOT).orderBy(*order)
        rows = rows.withColumn(prefix_len_col, _shared_prefix_length(order, window))
        if len(order) == len(dimensions):
            # Reuse the first sort to pre-aggregate to one row per key and finest-grain cell.
            cell_window = window.rangeBetween(Window.currentRow, Window.currentRow)
            rows = rows.withColumns(
                {name: F.sum(value).over(cell_window) for name, value in sums.items()}
            )
            rows = rows.filter(F.col(prefix_len_col) < len(order))
        for grouping_id, subset in grouping_sets.items():
            first_in_cell[grouping_id] = (
                F.isnotnull(key_col)
                & F.isnull(_HOT)
                & (F.col(prefix_len_col) < len(subset))
            )

    count_cols = [f"_entries_{grouping_id}" for grouping_id in sorted(first_in_cell)]
    finest_grain = rows.groupBy(
        *dimensions, F.col(_HOT)[key_col].alias("_hot_member")
    ).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            F.count_if(first_in_cell[grouping_id]).alias(name)
            for grouping_id, name in enumerate(count_cols)
        ],
    )
    grouping_id = F.grouping_id().cast("int")
    return finest_grain.cube(*dimensions).agg(
        grouping_id.alias("rolled_up"),
        *[sum_or_zero(name).alias(name) for name in sums],
        (
            F.array(*map(F.sum, count_cols))[grouping_id]
            + F.count_distinct("_hot_member")
        ).alias("distinct_count"),
    )


def _salt_hot_members(
    df: DataFrame, key_col: str, spread_by: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Replace hot keys with a per-row salt, preserving the original key (even if null) in the ``_hot`` struct."""
    is_hot = F.isnotnull("_value_hash")
    salt = F.hash(*spread_by).cast(df.schema[key_col].dataType)
    return df.join(
        F.broadcast(hot), F.xxhash64(key_col) == F.col("_value_hash"), "left"
    ).withColumns(
        {
            key_col: F.when(is_hot, salt).otherwise(F.col(key_col)),
            _HOT: F.when(is_hot, F.struct(key_col)),
        }
    )


def _shared_prefix_length(order: Sequence[str], window: WindowSpec) -> Column:
    """Count the leading dimensions that match the previous row in ``window``, or return -1 for the first row."""
    prefix_length = F.when(F.row_number().over(window) == 1, -1)
    for length, name in enumerate(order):
        prefix_length = prefix_length.when(
            ~F.col(name).eqNullSafe(F.lag(name).over(window)), length
        )
    return prefix_length.otherwise(len(order))


def _sort_orders(dimensions: Sequence[str]) -> Iterator[dict[int, tuple[str, ...]]]:
    """Yield all grouping sets, keyed by grouping id, in a small number of batches.

    The sets in each batch are prefixes of the same column order, so they can share one sort.
    """
    pending = set(range(2 ** len(dimensions)))

    def find_pending_prefixes(order: tuple[str, ...]) -> dict[int, tuple[str, ...]]:
        bits = [2 ** (len(dimensions) - 1 - dimensions.index(name)) for name in order]
        prefixes = {
            sum(bits[length:]): order[:length] for length in range(len(order) + 1)
        }
        return {
            grouping_id: prefix
            for grouping_id, prefix in prefixes.items()
            if grouping_id in pending
        }

    while pending:
        grouping_sets = max(
            map(find_pending_prefixes, permutations(dimensions)), key=len
        )
        pending.difference_update(grouping_sets)
        yield grouping_sets
