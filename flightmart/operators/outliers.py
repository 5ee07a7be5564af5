"""Per-group outlier detection using z-score thresholds and sigma clipping."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import null_to_false
from flightmart.operators.joins import lookup_join, union_all
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.sources.scratch import materialize, release

# A value exactly at the threshold is not an outlier. This margin absorbs rounding errors from summation order.
LIMIT_MARGIN = 1 + 1e-12


def group_baselines(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute ``mean`` and sample standard deviation ``std`` per non-null key. ``std`` is 0 if no values differ."""
    std = F.when(
        F.min(value_col) < F.max(value_col), F.stddev_samp(value_col)
    ).otherwise(0.0)
    return (
        drop_null_rows(df, key)
        .groupBy(key)
        .agg(F.avg(value_col).alias("mean"), std.alias("std"))
    )


def is_outlier(value: Column, mean: Column, std: Column, z_threshold: float) -> Column:
    """Return whether the absolute z-score exceeds ``z_threshold``, or false if it is undefined."""
    return null_to_false(
        (std > 0) & (F.abs(value - mean) > std * (z_threshold * LIMIT_MARGIN))
    )


def with_outlier_flags(
    df: DataFrame, key: str, value_col: str, z_threshold: float
) -> DataFrame:
    """Add ``is_outlier`` and the group's ``mean`` and ``std``, which include the row's own value.

    The baselines are aggregated and joined back because a window would send all rows of a hot key to one task.
    """
    joined_df = lookup_join(
        df, materialize_for_reuse(group_baselines(df, key, value_col)), key
    )
    outlier_flag = is_outlier(
        F.col(value_col), F.col("mean"), F.col("std"), z_threshold
    )
    return joined_df.withColumns(
        {"std": F.coalesce("std", F.lit(0.0)), "is_outlier": outlier_flag}
    )


def sigma_clipped_baselines(
    df: DataFrame, keys: Sequence[str], value_col: str, z_threshold: float
) -> DataFrame:
    """Iteratively remove outliers from each group until none remain, then summarize the retained values.

    Return ``passes`` (iterations that removed rows), ``kept_count``, ``removed_count``, ``mean`` and ``std``. The
    input is scanned once to count each distinct value; each iteration aggregates the counts of unconverged groups.
    ``z_threshold`` must be at least 1.
    """
    value_counts = materialize(
        drop_null_rows(df, value_col, *keys)
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    baselines = _sigma_clip(value_counts, list(keys), z_threshold)
    release(value_counts)
    return baselines


def _sigma_clip(
    value_counts: DataFrame, keys: list[str], z_threshold: float
) -> DataFrame:
    """Clip outliers by iteratively narrowing each group's bounds, since retained values always form an interval."""
    value, frequency, mean, std = (
        F.col(name) for name in ("value", "rows", "mean", "std")
    )
    # Sum offsets from the approximate median to avoid catastrophic cancellation in the sum of squares.
    offset = value - F.col("centre")
    n = F.sum(frequency)
    offset_sum = F.sum(frequency * offset)
    sum_squares = F.sum(frequency * offset * offset)
    variance = F.greatest(
        F.try_divide(sum_squares - offset_sum * offset_sum / n, n - 1), F.lit(0.0)
    )
    max_deviation = std * (z_threshold * LIMIT_MARGIN)
    has_outliers = (std > 0) & (
        (F.col("low") < mean - max_deviation) | (F.col("high") > mean + max_deviation)
    )

    active_groups = value_counts.groupBy(*keys).agg(
        n.alias("all_rows"),
        F.percentile_approx(value, 0.5, 100).alias("centre"),
        F.lit(-math.inf).alias("low"),
        F.lit(math.inf).alias("high"),
    )
    checkpoints = []
    for iteration in itertools.count():
        bounds = active_groups.select(*keys, "all_rows", "centre", "low", "high")
        inliers = lookup_join(
            value_counts, bounds, keys, "inner", spread_by=["value"]
        ).filter("value BETWEEN low AND high")
        group_stats = inliers.groupBy(*keys, "all_rows", "centre").agg(
            F.lit(iteration).alias("passes"),
            n.alias("kept_count"),
            (F.col("all_rows") - n).alias("removed_count"),
            (F.col("centre") + offset_sum / n).alias("mean"),
            F.when(F.count("*") > 1, F.sqrt(variance)).otherwise(0.0).alias("std"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        state = materialize(
            union_all(
                [
                    group_stats,
                    *(checkpoint.filter(~has_outliers) for checkpoint in checkpoints),
                ]
            )
        )
        release(*checkpoints)
        checkpoints = [state]
        active_groups = state.filter(has_outliers).withColumns(
            {
                "low": F.greatest("low", mean - max_deviation),
                "high": F.least("high", mean + max_deviation),
            }
        )
        if active_groups.isEmpty():
            return state.drop("all_rows", "centre", "low", "high")
