"""Skew-aware joins and union helpers."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.sizing import (
    fits_broadcast,
    has_small_inputs,
    largest_input_bytes,
)
from flightmart.schemas import ROW_ID

# Maximum number of keys to salt, which bounds their broadcast size (12 bytes per key). Any other key
# accounts for under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_SLICE = 5_000
SLICES_PER_PARTITION = 8

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size (16 bytes per word). With
# three bits per key, ten million keys give a false positive rate of about 1%.
FILTER_WORDS = 2**21
FILTER_BITS_PER_KEY = 3
# The Bloom filter is only applied to tables at least this many times the size of the lookup side.
MIN_SIZE_RATIO = 4
KEY_RANGES = 32
# Ranges only exclude the gaps at their boundaries. Above this many keys, those are under 1% of all gaps between keys.
MAX_KEYS_TO_SPLIT = 100 * KEY_RANGES


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (ROW_ID,),
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension that has one row per join key. Null keys never match.

    If the dimension is small enough, Spark broadcasts it and the facts are not shuffled. Otherwise the hot keys
    are salted. ``how`` is left, inner, left_semi or left_anti. ``spread_by`` names the fact columns hashed for the
    salt, which should vary within a key. Detecting hot keys takes an extra scan of the fact keys. To avoid it, run
    ``find_hot_keys`` on a cheaper input, such as existing counts, and pass that as ``hot``; it only affects skew.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _require_same_types(fact_df, dim_df, keys)
    if has_small_inputs(fact_df) or fits_broadcast(dim_df):
        joined_df = fact_df.join(dim_df, keys, how)
    else:
        joined_df = salted_join(
            fact_df,
            dim_df,
            keys,
            how,
            spread_by,
            find_hot_keys(fact_df, keys) if hot is None else hot,
        )
    return joined_df.select(
        *fact_df.columns,
        *[name for name in joined_df.columns if name not in fact_df.columns],
    )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    counted: str | None = None,
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
) -> DataFrame:
    """Return the hashes of the most frequent keys, including null, and the number of salt buckets for each.

    If ``df`` is already aggregated, ``counted`` names its row count column.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(
        F.ceil(F.col("rows") / min_rows_per_slice),
        F.lit(num_partitions * SLICES_PER_PARTITION),
    )
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hot_key"))
        .agg((F.sum(counted) if counted else F.count("*")).alias("rows"))
        .filter(F.col("rows") > min_rows_per_slice)
        .orderBy(F.desc("rows"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", num_salts.cast("int").alias("_slices"))
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot: DataFrame,
) -> DataFrame:
    """Join by splitting each hot key's fact rows into salt buckets and replicating its dimension row per bucket.

    Adaptive query execution is not enough here: it only splits a skewed join if both sides come directly from
    a shuffle, and a dimension that was just deduplicated by its key does not. The salt is a hash rather than
    a random number, so a retried task sends each row to the same partition.
    """

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot), F.xxhash64(*keys) == F.col("_hot_key"), "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_slices", F.lit(1))
    salted_fact_df = add_salt(fact_df, F.pmod(F.hash(*spread_by), num_salts))
    salted_dim_df = add_salt(dim_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_fact_df.join(salted_dim_df, [*keys, "_salt"], how).drop("_salt")


def get_hot_key_rows(
    df: DataFrame, keys: Sequence[str], min_rows_per_slice: int = MIN_ROWS_PER_SLICE
) -> DataFrame:
    """Return the rows that have a hot key. Only the key hashes are shuffled."""
    hot_keys = find_hot_keys(df, keys, min_rows_per_slice=min_rows_per_slice)
    return df.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_hot_key"), "left_semi"
    )


def with_hot_key_salt(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Add ``hot_slice``, the salt bucket for rows with a hot key. It is null for all other rows."""
    joined_df = df.join(
        F.broadcast(hot), F.xxhash64(*keys) == F.col("_hot_key"), "left"
    )
    return joined_df.select(
        *df.columns, F.pmod(F.hash(*spread_by), "_slices").alias("hot_slice")
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Keep rows whose key, including null, is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    Use this before joining a large stored table to an incoming batch: if the batch is too large to broadcast, only
    likely matches are shuffled. The Bloom filter's size is bounded regardless of the number of lookup keys; Spark
    only injects its own runtime filters when there is a selective predicate. Unless ``df`` is several times the
    size of ``lookup_df``, it is returned unfiltered, since the filter would cost more than it saves.
    """
    _require_same_types(df, lookup_df, [key])
    if has_small_inputs(df) or largest_input_bytes(
        df
    ) < MIN_SIZE_RATIO * largest_input_bytes(lookup_df):
        return df
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(num_words))
    # Each bit position comes from six of the hash's upper bits; shiftleft ignores the rest.
    positions = [
        F.shiftrightunsigned(key_hash, 58 - 6 * n).cast("int")
        for n in range(FILTER_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions],
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_set_bits")
    )
    # Use a semi join so the filter runs first: Spark would push later semi and anti joins below an inner join.
    might_contain = (word_index == F.col("_word")) & (
        F.col("_set_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def in_key_ranges(lookup_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering all keys in ``lookup_df``, so scans can skip files and pages.

    Large key sets use a single range, which takes one pass and does not shuffle the keys.
    """
    bounds = F.min(key), F.max(key), F.bool_or(F.isnull(key))
    ranges = lookup_df.agg(
        F.approx_count_distinct(key).alias("key_count"), *bounds
    ).collect()
    if 1 < ranges[0].key_count <= MAX_KEYS_TO_SPLIT:
        partitions = (
            lookup_df.select(key)
            .repartitionByRange(KEY_RANGES, key)
            .groupBy(F.spark_partition_id())
        )
        ranges = partitions.agg(*bounds).collect()
    conditions = [
        F.col(key).between(low, high) for _, low, high, _ in ranges if low is not None
    ]
    return reduce(
        operator.or_,
        conditions,
        F.isnull(key) & any(has_null for *_, has_null in ranges),
    )


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched key types: equal values would hash differently and lose matches, but only on large data."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Cannot match {key} of type {left_types[key]} with one of type {right_types[key]}"
            )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, adding each row's source table name as the leading column ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def merge_summaries(
    summaries: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries that have one row per key and different measures. Without keys, return a single row."""
    combined_df = union_all(summaries)
    measures = [name for name in combined_df.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in measures]
    )
