"""Deterministic deduplication. The first row is the one with the lowest ``row_id``; comparisons are null-safe."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import find_hot_keys, lookup_join
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.ordering import (
    WEIGHT_BEFORE,
    GROUP_WEIGHT,
    integer_block,
    with_running_total,
)
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.schemas import ROW_ID, data_columns

COLLISION_SUFFIX = "-DUP"
FIRST_ROW_ID = "first_row_id"
COPIES = "copies"


def keep_first(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the first row even if later rows differ.

    Spark plans this filter as a group limit before and after the shuffle. Each task therefore shuffles at
    most one row per key, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(ROW_ID))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def get_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once, each with its key's ``first_row_id``.

    Only the duplicate keys are joined back. There are usually few, which avoids shuffling the wide rows.
    """
    # Wrap the key in a struct to make the join null-safe.
    null_safe_key = F.struct(key).alias("_key")
    duplicate_keys = materialize_for_reuse(
        df.groupBy(key)
        .agg(F.min(ROW_ID).alias(FIRST_ROW_ID), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(null_safe_key, FIRST_ROW_ID, "_rows")
    )
    hot_keys = find_hot_keys(duplicate_keys, ["_key"], counted="_rows")
    return lookup_join(
        df.select("*", null_safe_key), duplicate_keys, "_key", "inner", hot=hot_keys
    ).drop("_key", "_rows")


def get_rows_after_first(df: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``keep_first`` drops, including exact duplicates."""
    return (
        get_duplicate_key_rows(df, key)
        .filter(F.col(ROW_ID) > F.col(FIRST_ROW_ID))
        .drop(FIRST_ROW_ID)
    )


def drop_exact_duplicates(df: DataFrame, *, note_copies: bool = False) -> DataFrame:
    """Deduplicate on all data columns, keeping the lowest ``row_id``. Rows are pre-aggregated before the shuffle.

    ``note_copies`` adds the ``copies`` column used by ``get_dropped_duplicates``; it is null for unique rows.
    """
    data_cols = data_columns(df)
    deduped_df = df.groupBy(*data_cols).agg(
        F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("_rows")
    )
    duplicate_info = F.when(
        F.col("_rows") > 1, F.struct(F.struct(*data_cols).alias("_content"), "_rows")
    ).alias(COPIES)
    return deduped_df.select(
        ROW_ID, *data_cols, *([duplicate_info] if note_copies else [])
    )


def get_dropped_duplicates(df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Return the rows dropped by ``drop_exact_duplicates``. Only duplicated records, usually few, are joined back."""
    duplicates = materialize_for_reuse(
        drop_null_rows(deduped_df, COPIES).select(
            F.col(ROW_ID).alias(FIRST_ROW_ID), f"{COPIES}.*"
        )
    )
    keyed_df = df.withColumn("_content", F.struct(*data_columns(df)))
    matched_df = lookup_join(
        keyed_df,
        duplicates,
        "_content",
        "inner",
        hot=find_hot_keys(duplicates, ["_content"], counted="_rows"),
    )
    return matched_df.filter(F.col(ROW_ID) > F.col(FIRST_ROW_ID)).select(*df.columns)


def get_dropped_rows(df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` missing from ``retained_df``. The anti join is on ``row_id``, so it has no skew."""
    return df.join(retained_df.select(ROW_ID), ROW_ID, "left_anti")


def find_key_collisions(df: DataFrame, key: str) -> DataFrame:
    """Return ``row_id``, ``original_key``, ``new_key`` and ``rows_sharing_key`` for rows sharing a non-null key.

    The new key is the original with ``-DUP1``, ``-DUP2`` and so on appended in ``row_id`` order.
    """
    keys_df = drop_null_rows(df.select(ROW_ID, key), key)
    duplicate_keys = materialize_for_reuse(
        keys_df.groupBy(key).count().filter(F.col("count") > 1)
    )
    collisions = lookup_join(
        keys_df,
        duplicate_keys,
        key,
        "left_semi",
        hot=find_hot_keys(duplicate_keys, [key], counted="count"),
    )
    return with_running_total(
        collisions, [key], [ROW_ID], integer_block(F.col(ROW_ID))
    ).select(
        ROW_ID,
        F.col(key).alias("original_key"),
        _add_collision_suffix(key, F.col(WEIGHT_BEFORE) + 1).alias("new_key"),
        F.col(GROUP_WEIGHT).alias("rows_sharing_key"),
    )


def disambiguate_keys(
    df: DataFrame, key: str, collisions: DataFrame, original: str
) -> DataFrame:
    """Apply the new keys from ``find_key_collisions``, saving each old key in the column named by ``original``."""
    return (
        df.join(
            materialize_for_reuse(collisions.select(ROW_ID, "new_key")), ROW_ID, "left"
        )
        .withColumns({original: F.col(key), key: F.coalesce("new_key", key)})
        .drop("new_key")
    )


def disambiguate_first_rows(
    head_df: DataFrame, full_df: DataFrame, key: str
) -> DataFrame:
    """Like ``disambiguate_keys``, but for the first few rows of ``full_df``. Only keys in ``head_df`` are counted."""
    key_counts = (
        full_df.join(F.broadcast(head_df.select(key)), key, "left_semi")
        .groupBy(key)
        .count()
    )
    new_key = _add_collision_suffix(
        key, F.row_number().over(Window.partitionBy(key).orderBy(ROW_ID))
    )
    joined_df = head_df.join(F.broadcast(key_counts), key, "left")
    return joined_df.withColumn(
        key, F.when(F.col("count") > 1, new_key).otherwise(F.col(key))
    ).select(*head_df.columns)


def _add_collision_suffix(key: str, position: Column) -> Column:
    return F.concat(key, F.lit(COLLISION_SUFFIX), position.cast("string"))
