"""Exact and approximate quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import coalesce_for_sketching, materialize_for_reuse

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The sketch in exact_quantiles has a relative rank error of 1 / SKETCH_ACCURACY; the margin is three times that.
SKETCH_ACCURACY = 10_000
BRACKET_MARGIN = 3 / SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles of a double column per group, interpolating linearly at rank ``level * (n - 1)``.

    Spark's ``percentile`` and ``median`` collect a group's distinct values in one task. To avoid that, a sketch
    first brackets each target rank. Values between brackets are only counted; those inside (under 0.1% of the
    rows per level) are counted by value and sorted.
    """
    non_null_df = materialize_for_reuse(
        drop_null_rows(df, column, *keys).select(*keys, column)
    )
    value = F.col(column)
    bound_levels = [
        min(max(level + offset, 0.0), 1.0)
        for level in levels.values()
        for offset in (-BRACKET_MARGIN, BRACKET_MARGIN)
    ]
    bounds_df = (
        coalesce_for_sketching(non_null_df)
        .groupBy(*keys)
        .agg(F.percentile_approx(column, bound_levels, SKETCH_ACCURACY).alias("_ends"))
    )
    with_bounds_df = (
        lookup_join(non_null_df, bounds_df, keys, spread_by=[column])
        if keys
        else non_null_df.withColumn("_ends", bounds_df.scalar())
    )

    lower_bounds, upper_bounds = (
        [F.col("_ends")[i] for i in range(start, len(bound_levels), 2)]
        for start in (0, 1)
    )
    brackets_entered = sum((value >= lower).cast("int") for lower in lower_bounds)
    brackets_passed = sum((value > upper).cast("int") for upper in upper_bounds)
    buckets_df = with_bounds_df.groupBy(
        *keys,
        brackets_passed.alias("_passed"),
        F.when(brackets_entered > brackets_passed, value).alias("_inside"),
    ).agg(
        F.count("*").alias("_rows"),
        F.min(column).alias("_lowest"),
        F.max(column).alias("_highest"),
    )
    group_window = Window.partitionBy(*keys)
    ranked_df = buckets_df.withColumns(
        {
            "_last": F.sum("_rows").over(group_window.orderBy("_lowest")) - 1,
            "_total": F.sum("_rows").over(group_window),
        }
    )

    def get_value_at_rank(rank: Column) -> Column:
        """Return the value at a target rank: always a bucket's min or max, as the rank is in or next to a bracket."""
        reaches_bucket = rank > F.col("_last") - F.col("_rows")
        return F.max(
            F.when(rank >= F.col("_last"), F.col("_highest")).when(
                reaches_bucket, F.col("_lowest")
            )
        )

    def interpolate_quantile(level: float) -> Column:
        rank = (F.col("_total") - 1) * level
        lower_value = get_value_at_rank(F.floor(rank))
        upper_value = get_value_at_rank(F.ceil(rank))
        return lower_value + (upper_value - lower_value) * F.max(rank - F.floor(rank))

    return ranked_df.groupBy(*keys).agg(
        *[interpolate_quantile(level).alias(name) for name, level in levels.items()]
    )


def estimated_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles per group with a mergeable sketch, alongside exact ``value_count``, ``min`` and ``max``.

    Each estimate is a value from the group whose rank is off by at most ``rank_error`` times the group size.
    """
    sketch = F.percentile_approx(column, list(levels.values()), round(1 / rank_error))
    summary_df = (
        coalesce_for_sketching(drop_null_rows(df, column, *keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.min(column).alias("min"),
            sketch.alias("estimates"),
            F.max(column).alias("max"),
        )
    )
    quantile_columns = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(levels)
    ]
    return summary_df.select(*keys, "value_count", "min", *quantile_columns, "max")
