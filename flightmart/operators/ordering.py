"""Running totals, ranks and top-N queries that never sort a whole group in one task.

A window partitioned by key sends all of a key's rows to one task. This module splits the sort order into blocks and
groups the blocks into regions. Rows are ordered within their block, block totals within their region, and region
totals within the group; the three partial sums add up to the running total. With the block functions below, no window
partition exceeds about four million rows, for any doubles and for integers that span up to 2^58. Without keys,
Spark warns that the last window is unpartitioned; it contains only the region totals.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.schemas import ROW_ID
from flightmart.sources.scratch import materialize

WEIGHT_BEFORE = "weight_before"
GROUP_WEIGHT = "group_weight"

INTEGERS_PER_BLOCK = 2**16
BLOCKS_PER_REGION = 2**20


def integer_block(position: Column) -> Column:
    """Bucket consecutive integers into fixed-size blocks."""
    return F.floor(position / INTEGERS_PER_BLOCK)


def double_block(value: Column) -> Column:
    """Bucket doubles into blocks, using a logarithmic scale to support any magnitude."""
    magnitude = F.least(F.abs(value), F.lit(sys.float_info.max))
    # The smallest double is 2^-1074, and each power-of-two interval contains 2^52 doubles: 2^30 blocks of 2^22.
    block_id = F.floor((F.log2(magnitude) + 1075) * 2**30)
    return F.when(value > 0, block_id).when(value < 0, -block_id).otherwise(0)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``group_weight``, the group total.

    A group's rows are ordered by the integer ``block``, then by ``order_by``, which must be unique within a
    block. ``keys`` must not be null. ``weight`` defaults to 1 per row.
    """

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys, *partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_weight").over(window) - F.col("_weight")

    def sum_weights(weighted_df: DataFrame, level: str) -> DataFrame:
        return weighted_df.groupBy(*keys, level).agg(F.sum("_weight").alias("_weight"))

    bucketed_df = materialize_for_reuse(df).withColumns(
        {"_block": block, "_weight": F.lit(1) if weight is None else weight}
    )
    block_totals = sum_weights(bucketed_df, "_block").withColumn(
        "_region", F.floor(F.col("_block") / BLOCKS_PER_REGION)
    )
    region_offsets = sum_weights(block_totals, "_region").select(
        *keys,
        "_region",
        sum_preceding([], ["_region"]).alias("_region_start"),
        F.sum("_weight").over(Window.partitionBy(*keys)).alias(GROUP_WEIGHT),
    )
    block_offsets = (
        block_totals.withColumn("_in_region", sum_preceding(["_region"], ["_block"]))
        .join(region_offsets, [*keys, "_region"])
        .select(
            *keys,
            "_block",
            (F.col("_region_start") + F.col("_in_region")).alias("_start"),
            GROUP_WEIGHT,
        )
    )
    return (
        bucketed_df.withColumn("_in_block", sum_preceding(["_block"], order_by))
        .join(block_offsets, [*keys, "_block"])
        .select(
            *df.columns,
            (F.col("_start") + F.col("_in_block")).alias(WEIGHT_BEFORE),
            GROUP_WEIGHT,
        )
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a rank column per measure: 1 plus the number of rows with a higher value. Ties share a rank.

    ``keys`` must uniquely identify each row, and the measures must not be null.
    """
    # Negate the measures to rank in descending order.
    scored_df = materialize(
        df.withColumns(
            {name: -value.cast("double") for name, value in measures.items()}
        )
    )
    value_counts = (
        scored_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranks = materialize(
        with_running_total(
            value_counts,
            ["measure"],
            ["value"],
            double_block(F.col("value")),
            F.col("count"),
        )
    )
    for name in measures:
        measure_ranks = ranks.filter(F.col("measure") == name).select(
            F.col("value").alias(name), WEIGHT_BEFORE
        )
        joined_df = lookup_join(scored_df, measure_ranks, name, spread_by=keys)
        scored_df = joined_df.withColumn(
            name, (F.col(WEIGHT_BEFORE) + 1).cast("int")
        ).drop(WEIGHT_BEFORE)
    return scored_df


def sort_descending(df: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Sort by ``measure`` descending, using ``tie_breakers`` for a deterministic order."""
    return df.orderBy(F.desc(measure), *tie_breakers)


def top_rows(df: DataFrame, n: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the top ``n`` rows by ``measure`` with a 1-based ``position``. Each task keeps only its own top ``n``."""
    order_by = [F.desc(measure), *tie_breakers]
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def preview(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ``row_id`` order."""
    return df.select(ROW_ID, *columns).orderBy(ROW_ID).limit(n)
