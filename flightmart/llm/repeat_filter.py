"""Detect candidate duplicate hashes with a pair of Bloom filters.

Each hash sets its bits in the seen-once filter; bits already set there are set in the seen-twice filter. Filter
pairs merge exactly: ``twice = twice_a | twice_b | (once_a & once_b)``. A duplicate hash therefore always has all its
bits set in the seen-twice filter, while a unique hash rarely does.

The filters scale with the data and are partitioned into segments. Map tasks emit each segment as lists of set bits
and reduce tasks merge them, so the full seen-once filter is never materialized on one node. Only the sparse
seen-twice filter is collected, after folding (OR-ing segments together) to fit a size limit. Folding adds false
positives but never false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.texts import filter_offsets, run_offsets, to_lists

SEGMENT_BITS = 2**22
SEGMENT_BYTES = SEGMENT_BITS // 8
BITS_PER_HASH = 32
# Each hash sets one bit per multiplier, all within one segment. The multipliers are arbitrary odd numbers.
BIT_MULTIPLIERS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
MIN_FOLD_FACTOR = 4
MAX_FILTER_BYTES = 64 * 2**20


@dataclass(frozen=True)
class RepeatFilter:
    """The folded seen-twice filter (one row of bytes per segment) and the segment count before folding."""

    folded: Broadcast
    segments: int

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is true for every duplicate hash, plus a few false positives. Runs on executors."""
        folded = self.folded.value
        segment_ids, bits = _bit_positions(hashes, self.segments)
        return (folded[segment_ids % len(folded), bits // 8] >> (bits % 8) & 1).all(
            axis=0
        )


def build_repeat_filter(
    df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> RepeatFilter:
    """Build a filter of at most ``max_bytes`` from a DataFrame with a single ``array<bigint>`` column, ``hashes``.

    The default keeps the false positive rate below 10% for up to about 80 million distinct duplicated hashes.
    """
    num_hashes = df.agg(F.sum(F.size("hashes"))).first()[0] or 0
    segments = num_hashes * BITS_PER_HASH // SEGMENT_BITS + 1
    folded_segments = max(
        min(math.ceil(segments / MIN_FOLD_FACTOR), max_bytes // SEGMENT_BYTES), 1
    )
    seen_twice = (
        df.mapInArrow(
            partial(_build_local_filters, segments),
            "segment long, once array<int>, twice array<int>",
        )
        .groupBy("segment")
        .applyInArrow(_merge_segment, "segment long, twice binary")
        .groupBy((F.col("segment") % folded_segments).alias("place"))
        .applyInArrow(_fold_segments, "segment long, twice binary")
    )
    folded = np.zeros((folded_segments, SEGMENT_BYTES), np.uint8)
    for segment_id, bitmap in seen_twice.collect():
        folded[segment_id] = np.frombuffer(bitmap, np.uint8)
    return RepeatFilter(df.sparkSession.sparkContext.broadcast(folded), segments)


def _bit_positions(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.view(np.uint64)
    bits = hashes * BIT_MULTIPLIERS // np.uint64(2**64 // SEGMENT_BITS)
    return (hashes % np.uint64(segments)).astype(np.int64), bits.astype(np.int64)


def _build_local_filters(
    segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_ids, bits = _bit_positions(
            batch["hashes"].flatten().to_numpy(), segments
        )
        positions, counts = np.unique(
            segment_ids * SEGMENT_BITS + bits, return_counts=True
        )
        segment_ids = positions // SEGMENT_BITS
        once = (positions % SEGMENT_BITS).astype(np.int32)
        offsets = run_offsets(segment_ids)
        twice = to_lists(once[counts > 1], filter_offsets(counts > 1, offsets))
        yield pa.record_batch(
            {
                "segment": segment_ids[offsets[:-1]],
                "once": to_lists(once, offsets),
                "twice": twice,
            }
        )


def _merge_segment(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, SEGMENT_BITS), bool)
    for batch in batches:
        bits, counts = np.unique(batch["once"].flatten().to_numpy(), return_counts=True)
        twice[batch["twice"].flatten().to_numpy()] = True
        twice[bits] |= once[bits] | (counts > 1)
        once[bits] = True
    yield pa.record_batch(
        {
            "segment": [key[0].as_py()],
            "twice": [np.packbits(twice, bitorder="little").tobytes()],
        }
    )


def _fold_segments(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folded = np.zeros(SEGMENT_BYTES, np.uint8)
    for batch in batches:
        for bitmap in batch["twice"]:
            folded |= np.frombuffer(bitmap.as_buffer(), np.uint8)
    yield pa.record_batch({"segment": [key[0].as_py()], "twice": [folded.tobytes()]})
