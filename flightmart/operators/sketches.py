"""Approximate aggregations using fixed-size, mergeable sketches. Only sketches are shuffled, never raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.profiling import aggregate_per_column
from flightmart.operators.sizing import coalesce_for_sketching
from flightmart.schemas import data_columns

# HyperLogLog with 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14

# Number of items the top-k sketch tracks per requested value, and the cap on the total.
TRACKED_PER_VALUE = 100
MAX_TRACKED_VALUES = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch accepts only strings and integers, and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Compute the exact ``value_count`` and estimated ``approx_distinct`` of each column in one pass."""
    return aggregate_per_column(
        coalesce_for_sketching(df),
        {
            name: {
                "value_count": F.count(name),
                "approx_distinct": F.hll_sketch_estimate(distinct_sketch(name)),
            }
            for name in data_columns(df)
        },
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values of string columns that occur in at least ``min_share`` of the rows.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates per column with no false negatives.
    A second pass counts only those. Returns ``column_name``, ``key_value``, ``approx_count`` and
    ``total_rows``.
    """
    candidates = (
        coalesce_for_sketching(df).freqItems(list(columns), min_share / 2).first()
    )
    candidates_df = df.select(
        *[
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in zip(columns, candidates)
        ]
    )
    return (
        candidates_df.unpivot([], list(columns), "column_name", "key_value")
        .filter(F.isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_count"))
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
        .filter(F.col("approx_count") / F.col("total_rows") >= min_share)
    )


def heavy_hitter_hashes(
    df: DataFrame, column: str, most: int, min_rows: int
) -> DataFrame:
    """Return the ``_value_hash`` of the top ``most`` values, including null, that occur in over ``min_rows`` rows.

    Runs in one pass. Counts are approximate, so values near either threshold may vary between runs.
    """
    num_tracked = min(most * TRACKED_PER_VALUE, MAX_TRACKED_VALUES)
    top_k = F.call_function(
        "approx_top_k",
        F.xxhash64(column),
        F.lit(min(most, num_tracked)),
        F.lit(num_tracked),
    )
    counts_df = (
        coalesce_for_sketching(df)
        .agg(top_k.alias("heaviest"))
        .select(F.inline("heaviest"))
    )
    return counts_df.filter(F.col("count") > min_rows).select(
        F.col("item").alias("_value_hash")
    )
