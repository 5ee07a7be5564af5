"""Size checks that select an operator's execution strategy, and helpers for reusing a DataFrame.

None of them affects results. Sizes are compared with ``spark.sql.autoBroadcastJoinThreshold``; at -1, every table
is treated as large.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from flightmart.sources.scratch import has_shared_root, materialize

MAX_SKETCHING_TASKS = 10_000
MAX_STAGE_TASKS = 100_000


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the broadcast join threshold."""
    return _estimated_bytes(
        table._jdf.queryExecution().optimizedPlan()
    ) <= _broadcast_threshold(table)


def largest_input_bytes(table: DataFrame) -> int:
    """Return the estimated size of the table's largest source. Sources of unknown size count as very large."""
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    return max(_estimated_bytes(sources.apply(i)) for i in range(sources.size()))


def has_small_inputs(table: DataFrame) -> bool:
    """Return whether all of the table's sources are small enough that skew and rescans are negligible."""
    return largest_input_bytes(table) <= _broadcast_threshold(table)


def task_count(table: DataFrame, bytes_per_task: int) -> int:
    """Return a task count that uses every core and targets at most ``bytes_per_task`` of the largest source.

    Falls back to the session's shuffle partition count if the source size is unknown.
    """
    spark = table.sparkSession
    input_bytes = largest_input_bytes(table)
    if input_bytes >= spark._jconf.defaultSizeInBytes():
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(input_bytes / bytes_per_task), MAX_STAGE_TASKS),
    )


def task_count_by_rows(table: DataFrame, rows_per_task: int) -> int:
    """Return a task count that uses every core and targets at most ``rows_per_task`` rows per task.

    Triggers a count. Use it when row fan-out makes the source size a poor estimate of the table's size.
    """
    required_tasks = math.ceil(table.count() / rows_per_task)
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        min(required_tasks, MAX_STAGE_TASKS),
    )


def materialize_for_reuse(table: DataFrame) -> DataFrame:
    """Materialize a table for reuse, unless recomputing it is cheaper or there is no shared storage."""
    return (
        table
        if has_small_inputs(table) or not has_shared_root(table.sparkSession)
        else materialize(table)
    )


def coalesce_for_sketching(table: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, since a single task must merge every partition's sketch."""
    return table.coalesce(MAX_SKETCHING_TASKS)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a table for the duration of a ``with`` block. Lost partitions are recomputed.

    Caching is eager, so downstream queries do not race to compute the table and are planned with its actual size.
    """
    try:
        table.persist().count()
        yield table
    finally:
        table.unpersist()
