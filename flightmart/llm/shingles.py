"""Hashed word shingle sets (64-bit), computed on executors."""

import numpy as np
import pyarrow as pa

from flightmart.llm.texts import (
    WHITESPACE,
    to_sorted_sets,
    byte_set,
    hash_values,
    lengths_to_offsets,
    split_words,
)

# Odd constant (2^64 / golden ratio) that mixes the hash state before the next word is added.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase A-Z, and return the word hashes with per-text offsets."""
    words, offsets = split_words(texts, byte_set(WHITESPACE))
    return hash_values(words), offsets


def shingle_sets(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted signed hashes, with per-text offsets.

    A text shorter than ``width`` yields a single shingle of all its words. A text with no words yields none.
    """
    padding = width - 1
    padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
    window_hashes = np.zeros(len(padded) - padding, np.uint64)
    for position in range(width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
        window_hashes += padded[position : position + len(window_hashes)]

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    shingle_offsets = lengths_to_offsets(shingle_counts)
    index_shifts = (
        offsets[:-1] + padding * np.arange(len(shingle_counts)) - shingle_offsets[:-1]
    )
    shingles = window_hashes[
        np.arange(shingle_offsets[-1]) + np.repeat(index_shifts, shingle_counts)
    ]
    return to_sorted_sets(shingles.view(np.int64), shingle_offsets)
