"""Range-partition rows into sorted, byte-balanced shards using histogram sort (Kale and Krishnan, 1993).

Sampled range boundaries only roughly balance row counts, so a few long documents can skew shard sizes. Here each
iteration counts the exact bytes between candidate boundaries across all partitions, and adds candidates only where a
boundary is still too far from its target. Each iteration reads 16 bytes per row and collects one row per candidate.
The full rows are shuffled once, after the boundaries are known.

The same iterations split each shard into several partitions, so the shard count does not limit parallelism. When a
hot key keeps a boundary from reaching its target, its rows are salted and the search is repeated on key and salt.
Even a key with a third of the rows then overloads neither a shard nor a task.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.tables import PAYLOAD, payload_struct, store, text_or_empty
from flightmart.sources.scratch import release

ROW_OVERHEAD_BYTES = 8
# Limits on new candidates per iteration: a hard limit per boundary and an approximate limit overall.
MAX_PROBES_PER_TARGET = 64
MAX_PROBES = 2**19
# Number of salt values per hot key. This leaves room in a bigint for millions of partitions.
TIE_BREAKER_RANGE = 2**40


class Splitters(NamedTuple):
    """The start key and exact row offset of every partition after the first.

    ``crowded`` lists the hot keys whose rows would have to be split across a boundary to meet the tolerance.
    """

    keys: np.ndarray
    rows_before: np.ndarray
    crowded: np.ndarray


def document_bytes() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def random_sort_key(seed: int = 0) -> Column:
    """Return a deterministic pseudorandom sort key, so that every shard is a representative sample."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.001,
    split_ties: bool = False,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Slots are consecutive from 0 within a shard, ordered by ``key``.

    ``key`` must be an integer; no key in a shard exceeds any key in the next. Each boundary is within ``tolerance``
    (a fraction of a shard's bytes) of its target, or as close as possible while keeping rows with equal keys,
    including duplicates, together. Set ``split_ties`` if keys may be heavily skewed. A key's rows can then span
    consecutive shards, balanced as closely as row sizes allow; their assignment depends on the input partitioning.

    Null keys sort first, and null or negative sizes count as 0. Shards may be empty if rows are few or very large.
    Empty input returns an empty result. Other columns pass through unless their names collide with the new ones.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    rows = df.select(
        payload_struct(df, "size", "shard", "slot"),
        F.coalesce(key.cast("long"), F.lit(-(2**63))).alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ).withColumn("order", F.col("key"))
    parts_per_shard = math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / num_shards
    )
    num_partitions = num_shards * parts_per_shard
    splitters = _compute_splitters(rows, num_partitions, tolerance)
    if split_ties and len(splitters.crowded):
        rows = _with_tie_breakers(rows, splitters)
        splitters = _compute_splitters(rows, num_partitions, tolerance)

    rows_before = np.append(0, splitters.rows_before)
    part_ids = np.arange(len(rows_before))
    first_slots = rows_before - rows_before[part_ids - part_ids % parts_per_shard]
    assigned = rows.withColumns(
        {
            "part": lookup_by_range(splitters.keys, part_ids).cast("int"),
            "first_slot": lookup_by_range(splitters.keys, first_slots),
        }
    )
    row_index = (
        F.row_number().over(Window.partitionBy("part").orderBy("order", "size")) - 1
    )
    return assigned.repartitionById(num_partitions, "part").select(
        f"{PAYLOAD}.*",
        "size",
        F.floor(F.col("part") / parts_per_shard).cast("int").alias("shard"),
        (F.col("first_slot") + row_index).alias("slot"),
    )


def _compute_splitters(
    df: DataFrame, num_partitions: int, tolerance: float
) -> Splitters:
    weights = store(df.select("key", "size"))
    splitters = find_splitters(weights, num_partitions, tolerance)
    release(weights)
    return splitters


def _with_tie_breakers(df: DataFrame, splitters: Splitters) -> DataFrame:
    """Replace ``key`` with a salted key that can be split at the existing boundaries and within hot keys.

    There are fewer hot keys than partitions. Salted rows are materialized so that task retries cannot change salts.
    """
    hot_keys = splitters.crowded
    is_hot_key = F.col("key").isin(hot_keys.tolist())
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(TIE_BREAKER_RANGE))
    salted = store(df.filter(is_hot_key).withColumn("tag", salt))
    unsalted = df.filter(~is_hot_key).withColumn("tag", F.lit(0))
    boundaries = np.unique(
        np.concatenate([splitters.keys, hot_keys, hot_keys[hot_keys < 2**63 - 1] + 1])
    )
    range_start = lookup_by_range(
        boundaries, np.arange(len(boundaries) + 1) * TIE_BREAKER_RANGE
    )
    return salted.union(unsalted).withColumn("key", range_start + F.col("tag"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    weights: DataFrame, num_partitions: int, tolerance: float
) -> Splitters:
    """Find ``key`` boundaries that balance total ``size`` per partition. Partitions past the last key are omitted."""
    probes_per_target = min(max(MAX_PROBES // num_partitions, 2), MAX_PROBES_PER_TARGET)
    probes = np.zeros(0, np.int64)
    while True:
        min_keys, max_keys, row_counts, sizes = _histogram(weights, probes)
        if not len(row_counts):
            return Splitters(min_keys, row_counts, min_keys)
        size_before = np.append(0, np.cumsum(sizes))
        targets = np.arange(1, num_partitions) / num_partitions * size_before[-1]
        bins = np.searchsorted(size_before[:-1], targets, "right") - 1
        nearest = bins + (size_before[bins + 1] - targets < targets - size_before[bins])
        off_target = (
            np.abs(size_before[nearest] - targets)
            > tolerance * size_before[-1] / num_partitions
        )
        to_refine, target_counts = np.unique(
            bins[off_target & (min_keys[bins] < max_keys[bins])], return_counts=True
        )
        if not len(to_refine):
            split_bins = nearest[nearest < len(row_counts)]
            hot_keys = np.unique(min_keys[bins[off_target & (row_counts[bins] > 1)]])
            return Splitters(
                min_keys[split_bins],
                (np.cumsum(row_counts) - row_counts)[split_bins],
                hot_keys,
            )
        brackets = min_keys[np.minimum(np.append(bins, bins + 1), len(row_counts) - 1)]
        probe_counts = (target_counts * probes_per_target).tolist()
        new_probes = map(
            _evenly_spaced_keys,
            min_keys[to_refine].tolist(),
            max_keys[to_refine].tolist(),
            probe_counts,
        )
        probes = np.unique(np.concatenate([brackets, *new_probes]))


def _evenly_spaced_keys(lowest: int, highest: int, count: int) -> np.ndarray:
    """Return evenly spaced keys in ``(lowest, highest]``, so that every iteration splits the range."""
    return np.array(
        [highest - (highest - lowest) * step // count for step in range(count)],
        np.int64,
    )


def _histogram(weights: DataFrame, probes: np.ndarray) -> list[np.ndarray]:
    """Return the min key, max key, row count and total size of each non-empty bin between probes, in key order."""
    bins = weights.groupBy(
        lookup_by_range(probes, np.arange(len(probes) + 1)).alias("range")
    )
    bin_stats = (
        bins.agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
        .toArrow()
        .sort_by("range")
    )
    return [column.to_numpy() for column in bin_stats.columns[1:]]


def lookup_by_range(boundaries: np.ndarray, values: np.ndarray) -> Column:
    """Return the value for the range containing ``key``. Boundaries are inclusive lower bounds."""

    def look_up(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(boundaries, keys.to_numpy(), "right")], pa.int64()
        )

    return F.arrow_udf(look_up, "long")("key")
