"""Profile the four raw tables to inform the cleaning rules."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators import profiling
from flightmart.operators.joins import union_all, union_labelled
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sketches import distinct_estimates
from flightmart.schemas import RELATIONSHIPS, SHEET_KEYS, data_columns
from flightmart.sources.tables import Tables

log = logging.getLogger(__name__)

COUNT_METRICS = ("rows", "references", "nulls")


def key_profile(raw: Tables) -> DataFrame:
    """Return the row, column and duplicate key counts for each table."""
    profiles = {
        name: profiling.count_duplicate_keys(df, SHEET_KEYS[name]).select(
            "row_count",
            F.lit(len(data_columns(df))).alias("column_count"),
            "duplicate_count",
        )
        for name, df in raw.items()
    }
    return union_labelled(profiles, "table_name")


def null_profile(raw: Tables) -> DataFrame:
    """Return the null count for each column that contains nulls."""
    return union_labelled(
        {name: profiling.null_counts(df) for name, df in raw.items()}, "table_name"
    )


def orphan_profile(raw: Tables) -> DataFrame:
    """Count the child rows with no matching parent for each foreign key relationship."""
    orphans = {
        f"{child}_to_{parent}": profiling.orphan_count(
            raw[child], raw[parent], SHEET_KEYS[parent]
        )
        for child, parent in RELATIONSHIPS
    }
    return union_labelled(orphans, "relationship")


def distinct_profile(raw: Tables) -> DataFrame:
    """Return the value count and approximate distinct count for each column."""
    return union_labelled(
        {name: distinct_estimates(df) for name, df in raw.items()}, "table_name"
    )


def dedup_loss_profile(raw: Tables) -> DataFrame:
    """Report, per column, how the rows dropped by keep-first deduplication differ from the retained rows."""
    losses = {
        name: profiling.dedup_losses(df, SHEET_KEYS[name]) for name, df in raw.items()
    }
    return union_labelled(losses, "table_name")


def combined_profile(raw: Tables) -> DataFrame:
    """Count rows, duplicate keys, orphans and nulls with one scan per table and one shuffle of each key.

    Rows with a null ``column_name`` hold table-level counts, with orphans under the parent; the rest hold null counts.
    """

    def build_counter(
        table_name: str, column: str | None, key: Column, metric: str
    ) -> Column:
        labels = [
            F.lit(table_name).alias("table_name"),
            F.lit(column).cast("string").alias("column_name"),
        ]
        indicators = [F.lit(int(name == metric)).alias(name) for name in COUNT_METRICS]
        return F.struct(*labels, key.cast("string").alias("key"), *indicators)

    def explode_counters(name: str, df: DataFrame) -> DataFrame:
        parents = [parent for child, parent in RELATIONSHIPS if child == name]
        counters = [
            build_counter(name, None, F.col(SHEET_KEYS[name]), "rows"),
            *[
                build_counter(parent, None, F.col(SHEET_KEYS[parent]), "references")
                for parent in parents
            ],
            *[
                F.when(
                    F.isnull(column), build_counter(name, column, F.lit(None), "nulls")
                )
                for column in data_columns(df)
            ],
        ]
        return drop_null_rows(df.select(F.inline(F.array(*counters))), "table_name")

    is_orphaned = F.isnull("key") | (F.col("rows") == 0)
    return (
        union_all(explode_counters(name, df) for name, df in raw.items())
        .groupBy("table_name", "column_name", "key")
        .agg(*[F.sum(name).alias(name) for name in COUNT_METRICS])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.greatest(F.col("rows") - 1, F.lit(0))).alias("duplicate_count"),
            F.sum(F.when(is_orphaned, F.col("references")).otherwise(0)).alias(
                "orphan_count"
            ),
            F.sum("nulls").alias("null_count"),
        )
    )


def log_profile(raw: Tables) -> None:
    """Log table shapes and duplicate key, null and orphan counts. Collects at most one row per table and column."""
    child_by_parent = {parent: child for child, parent in RELATIONSHIPS}
    for row in sorted(
        combined_profile(raw).collect(),
        key=lambda row: (row.table_name, row.column_name or ""),
    ):
        name = row.table_name
        if row.column_name:
            log.info(
                "Raw nulls: table_name=%s, column_name=%s, null_count=%s",
                name,
                row.column_name,
                row.null_count,
            )
            continue
        stats = (name, row.row_count, len(data_columns(raw[name])), row.duplicate_count)
        log.info(
            "Raw shape and keys: table_name=%s, row_count=%s, column_count=%s, duplicate_count=%s",
            *stats,
        )
        if name in child_by_parent:
            log.info(
                "Raw orphans: relationship=%s_to_%s, orphan_count=%s",
                child_by_parent[name],
                name,
                row.orphan_count,
            )
