"""Executor-side text processing on flat arrays.

Variable-length values are stored as a flat array of elements plus an array of ``offsets``: value ``i`` spans
``offsets[i]`` to ``offsets[i + 1]``. This matches Arrow's memory layout, so conversion is zero-copy in both directions.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20
WHITESPACE = " \t\n\v\f\r"


def clean_text(text: Column | str) -> Column:
    """Prepare text for UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def sliced_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch in small slices.

    Working memory scales with ``slice_bytes``, or the largest single row, rather than with Spark's batch size.
    Unused memory is released after each slice because Spark reuses workers, which would otherwise stay at peak usage.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        row_sizes = sum(_row_bytes(column) for column in columns)
        results = []
        for row_slice in _slices(row_sizes, slice_bytes):
            results.append(func(*(column[row_slice] for column in columns)))
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return (
            np.diff(column.offsets.to_numpy()).astype(np.int64)
            * column.type.value_type.byte_width
        )
    return pc.binary_length(column).to_numpy().astype(np.int64)


def _slices(row_sizes: np.ndarray, slice_bytes: int) -> Iterator[slice]:
    total = int(row_sizes.sum()) + 1
    slice_ids = (np.cumsum(row_sizes) - row_sizes) * -(-total // slice_bytes) // total
    return (slice(start, end) for start, end in pairwise(run_offsets(slice_ids)))


def byte_set(characters: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def in_byte_set(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in a ``byte_set``. Unlike NumPy indexing, this avoids upcasting bytes to int64."""
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def filter_offsets(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recompute offsets for a flat array filtered by ``mask``."""
    return np.searchsorted(np.flatnonzero(mask), offsets)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte array with per-text offsets."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat bytes and offsets. Inverse of ``to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat elements and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), elements)


def split_words(
    texts: pa.Array, separators: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Lowercase A-Z, split on a ``byte_set`` of separators, and return the words with per-text offsets."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    in_word = in_byte_set(data, ~separators)
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    starts[text_starts] = in_word[text_starts]
    word_bytes = data[in_word]
    return from_bytes(
        word_bytes, np.append(np.flatnonzero(starts[in_word]), len(word_bytes))
    ), filter_offsets(starts, offsets)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = values.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()]


def to_sorted_sets(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the remaining elements and their offsets."""
    elements = elements.copy()
    for start, end in pairwise(offsets.tolist()):
        elements[start:end].sort()
    is_first = np.ones(len(elements), bool)
    is_first[1:] = elements[1:] != elements[:-1]
    is_first[offsets[offsets < len(elements)]] = True
    return elements[is_first], filter_offsets(is_first, offsets)
