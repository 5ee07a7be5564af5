"""Fingerprints of texts and arbitrary substrings, built from polynomial prefix hashes.

Entry ``i`` of a prefix array is the sum of ``(code point + 1) * base^j`` over all positions ``j < i``, modulo a prime.
The difference of two entries, shifted back to position 0, is the hash of the span between them. After one pass, any
two spans can be compared in constant time, and the longest common extension of two positions found by binary search.

Two 32-bit primes make accidental collisions negligible, but the hashes are not cryptographic. Positions are 0-based
code point offsets, and null text is treated as empty. These are row-wise column functions: they need no shuffle and
read only their input columns. A task needs about 80 bytes per code point of its longest row.
"""

from base64 import b64encode
from collections.abc import Callable
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.llm.texts import (
    clean_text,
    sliced_arrow_udf,
    lengths_to_offsets,
    run_offsets,
    to_bytes,
    to_lists,
)

# The two largest primes below 2^32, and an arbitrary base for each.
PRIMES = (4_294_967_291, 4_294_967_279)
BASES = (2_654_435_761, 2_246_822_519)
MODULI = np.array(PRIMES, np.uint64)[:, None]
# A sum of this many terms fits in 64 bits, so within a block the modulo is deferred until a sum is read.
BLOCK = 2048

# A fingerprint samples the prefixes and suffixes of these lengths: four per doubling.
CHECKPOINTS = sorted({int(2 ** (step / 4)) for step in range(4 * 31)})
CHECKPOINT_DIGITS = 4
# It also samples this many interior spans (anchors). Each is stored as a short hash and a one-byte position.
ANCHORS, ANCHOR_LENGTH = 48, 16
ANCHOR = np.dtype([("hash", f">u{CHECKPOINT_DIGITS // 2}"), ("place", "u1")])
ANCHOR_POSITIONS = 255


def _modular_powers(exponent: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base^exponent`` modulo each prime."""

    def powers_mod(factor: int, prime: int) -> list[int]:
        return list(
            accumulate(
                range(count - 1), lambda power, _: power * factor % prime, initial=1
            )
        )

    return np.array(
        [
            powers_mod(pow(base, exponent, prime), prime)
            for base, prime in zip(BASES, PRIMES)
        ],
        np.uint64,
    )


POWERS = _modular_powers(1, BLOCK)
INVERSE_POWERS = _modular_powers(-1, BLOCK)


class PrefixHashes:
    """Prefix hash arrays over a batch of concatenated texts."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self.lengths)
        code_points = np.frombuffer(
            to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._code_points = code_points
        blocks = np.pad(code_points + 1, (0, BLOCK - len(code_points) % BLOCK)).reshape(
            -1, BLOCK
        )
        self._within = np.zeros((len(PRIMES), len(blocks), BLOCK + 1), np.uint64)
        for sums, powers in zip(self._within, POWERS):
            np.cumsum(blocks * powers, axis=1, out=sums[:, 1:])
        self._scale = _modular_powers(BLOCK, len(blocks))
        self._unscale = _modular_powers(-BLOCK, len(blocks))
        totals = self._within[:, :, -1] % MODULI * self._scale % MODULI
        self._before = (np.cumsum(totals, axis=1) - totals) % MODULI

    def _prefix(self, end: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(end, BLOCK)
        return (
            self._before[:, block]
            + self._within[:, block, offset] % MODULI * self._scale[:, block]
        ) % MODULI

    def spans(
        self, text_idx: np.ndarray, start: np.ndarray | int, length: np.ndarray
    ) -> np.ndarray:
        """Return the 64-bit hash of each span, with ``start`` relative to the text at ``text_idx``."""
        global_start = self._starts[text_idx] + start
        block, offset = np.divmod(global_start, BLOCK)
        difference = (
            self._prefix(global_start + length) + MODULI - self._prefix(global_start)
        ) % MODULI
        high, low = (
            difference
            * self._unscale[:, block]
            % MODULI
            * INVERSE_POWERS[:, offset]
            % MODULI
        )
        return high << np.uint64(32) | low

    def anchors(self) -> np.ndarray:
        """Return ``ANCHORS`` anchors per text. Positions are scaled to 1..``ANCHOR_POSITIONS``; 0 means no anchor.

        Every span of ``ANCHOR_LENGTH`` is hashed into a bin and ranked by its content, and each bin keeps its minimum
        (Li, Owen and Zhang, "One permutation hashing", 2012). The fraction of anchors that two texts share therefore
        approximates the fraction of spans they share, regardless of position.
        """
        shingles = self._code_points
        for step in range(ANCHOR_LENGTH.bit_length() - 1):
            shingles = (
                _mix_bits(shingles[: -(2**step)] + np.uint32(step + 1))
                + shingles[2**step :]
            )
        sentinel = np.iinfo(np.uint64).max
        bin_minima = np.full((len(self.lengths), ANCHORS), sentinel, np.uint64)
        for row in np.flatnonzero(self.lengths >= ANCHOR_LENGTH):
            rank, start = _rank_spans(
                shingles[self._starts[row] : self._starts[row + 1] - ANCHOR_LENGTH + 1]
            )
            np.minimum.at(
                bin_minima[row], rank % np.uint32(ANCHORS), _pack_uint64(rank, start)
            )
        row, bin_idx = np.nonzero(bin_minima != sentinel)
        rank, start = _unpack_uint64(bin_minima[row, bin_idx])
        anchors = np.zeros(bin_minima.shape, ANCHOR)
        anchors["hash"][row, bin_idx] = self.spans(row, start, ANCHOR_LENGTH) ^ rank
        anchors["place"][row, bin_idx] = (
            1 + start.astype(np.int64) * ANCHOR_POSITIONS // self.lengths[row]
        )
        return anchors


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(BASES[0])
    return (values ^ values >> np.uint32(15)) * np.uint32(BASES[1])


def _pack_uint64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << np.uint64(32) | low


def _unpack_uint64(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (values >> np.uint64(32)).astype(np.uint32), values.astype(np.uint32)


def _rank_spans(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and starts of a text's spans. Each occurrence has its own rank, so repeats count in full."""
    indices = np.arange(len(shingles), dtype=np.uint32)
    sorted_shingles, start = _unpack_uint64(np.sort(_pack_uint64(shingles, indices)))
    runs = run_offsets(sorted_shingles)
    occurrence = indices - np.repeat(indices[runs[:-1]], np.diff(runs))
    return _mix_bits(_mix_bits(sorted_shingles) + occurrence), start


def span_hashes(
    text: Column | str, starts: Column | str, lengths: Column | str
) -> Column:
    """Hash the given spans of a text. Equal spans have equal hashes, regardless of text or position.

    ``starts`` and ``lengths`` are arrays. Spans are clipped to the text; missing or negative values are treated as 0.
    """

    def compute(
        texts: pa.Array, start_lists: pa.Array, length_lists: pa.Array
    ) -> pa.Array:
        hashes, (row, offsets) = PrefixHashes(texts), _row_indices_and_offsets(
            start_lists
        )
        start = np.clip(start_lists.flatten().to_numpy(), 0, hashes.lengths[row])
        length = np.clip(
            length_lists.flatten().to_numpy(), 0, hashes.lengths[row] - start
        )
        return to_lists(hashes.spans(row, start, length).view(np.int64), offsets)

    return sliced_arrow_udf(compute, "array<long>")(
        clean_text(text), *_pad_to_same_length(starts, lengths)
    )


def common_extensions(
    left: Column | str,
    right: Column | str,
    left_starts: Column | str,
    right_starts: Column | str,
) -> Column:
    """Return the longest common extension, in code points, for each pair of start positions in two texts.

    The positions are arrays. A position past the end of its text gives 0; missing or negative ones are treated as 0.
    """

    def compute(
        left_texts: pa.Array,
        right_texts: pa.Array,
        left_lists: pa.Array,
        right_lists: pa.Array,
    ) -> pa.Array:
        lhs, rhs, (row, offsets) = (
            PrefixHashes(left_texts),
            PrefixHashes(right_texts),
            _row_indices_and_offsets(left_lists),
        )
        left_start = np.clip(left_lists.flatten().to_numpy(), 0, lhs.lengths[row])
        right_start = np.clip(right_lists.flatten().to_numpy(), 0, rhs.lengths[row])
        high = np.minimum(lhs.lengths[row] - left_start, rhs.lengths[row] - right_start)
        low = np.zeros_like(high)
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_match = lhs.spans(row, left_start, mid) == rhs.spans(
                row, right_start, mid
            )
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return to_lists(low, offsets)

    return sliced_arrow_udf(compute, "array<long>")(
        clean_text(left),
        clean_text(right),
        *_pad_to_same_length(left_starts, right_starts),
    )


def _pad_to_same_length(first: Column | str, second: Column | str) -> list[Column]:
    """Zero-pad two numeric arrays to the same length."""
    zipped = F.arrays_zip(
        F.coalesce(first, F.array()).alias("first"),
        F.coalesce(second, F.array()).alias("second"),
    )
    return [
        F.transform(zipped[side].cast("array<long>"), F.zeroifnull)
        for side in ("first", "second")
    ]


def _row_indices_and_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), counts), lengths_to_offsets(counts)


def fingerprint(text: Column | str) -> Column:
    """Return ``length:hash:prefixes:suffixes:anchors``: the full-text hash plus short Base64 hashes of sampled spans.

    Two texts have the same fingerprint only if they are equal, barring hash collisions. Its size is logarithmic in
    the text length: about 420 characters for a page, and 600 for a book.
    """
    return sliced_arrow_udf(_compute_fingerprints, "string")(clean_text(text))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts)
    rows = np.arange(len(texts))
    counts = np.searchsorted(CHECKPOINTS, hashes.lengths, "right")
    row = np.repeat(rows, counts)
    offsets = lengths_to_offsets(counts)
    length = np.array(CHECKPOINTS)[np.arange(len(row)) - offsets[row]]
    prefixes, suffixes = (
        hashes.spans(row, start, length).astype(f">u{CHECKPOINT_DIGITS // 2}")
        for start in (0, hashes.lengths[row] - length)
    )
    digests = hashes.spans(rows, 0, hashes.lengths)
    parts = zip(
        hashes.lengths.tolist(),
        digests.tolist(),
        pairwise(offsets.tolist()),
        hashes.anchors(),
    )

    def encode(*samples: np.ndarray) -> str:
        return ":".join(b64encode(sample.tobytes()).decode() for sample in samples)

    return pa.array(
        [
            f"{size}:{digest:016x}:{encode(prefixes[a:b], suffixes[a:b], anchors)}"
            for size, digest, (a, b), anchors in parts
        ]
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text that also occurs anywhere in the other.

    The common prefix and suffix are found by binary search over the checkpoints, then extended by the shared anchors
    before the next checkpoint. The overlap in between is estimated from the remaining anchors, with a standard error
    of up to about 0.08; matches there that are shorter than ``ANCHOR_LENGTH`` are not counted. Returns 1 for equal
    texts, less than 1 otherwise, and null if either fingerprint is null.
    """

    def parse(value: Column | str) -> Column:
        fields = F.split(value, ":")
        return F.transform(
            fields,
            lambda field, i: F.when(i < 2, field).otherwise(F.hex(F.unbase64(field))),
        )

    def compare(pair: Column) -> Column:
        left_fields, right_fields = pair[0], pair[1]
        lengths = [left_fields[0].cast("long"), right_fields[0].cast("long")]
        comparison = F.struct(
            _common_length_bounds(left_fields[2], right_fields[2]).alias("head"),
            _common_length_bounds(left_fields[3], right_fields[3]).alias("tail"),
            _compare_anchors(left_fields[4], right_fields[4], lengths).alias("anchors"),
        )
        shared_length = _evaluate_once(
            comparison, lambda result: _estimate_shared_length(result, lengths)
        )
        similarity = F.least(
            shared_length, *lengths, F.greatest(*lengths) - 1
        ) / F.greatest(*lengths)
        return F.when(left_fields == right_fields, 1.0).when(
            left_fields != right_fields, similarity
        )

    return _evaluate_once(F.array(parse(left), parse(right)), compare)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _compare_anchors(left: Column, right: Column, lengths: list[Column]) -> Column:
    """For each bin used by either text, return the anchors' extents from both ends, or null if the anchors differ."""
    digits = 2 * ANCHOR.itemsize

    def compare(pair: Column) -> Column:
        hashes = [F.substring(pair[side], 1, CHECKPOINT_DIGITS) for side in (0, 1)]
        positions = [
            F.conv(F.substring(pair[side], -2, 2), 16, 10).cast("long")
            for side in (0, 1)
        ]
        heads = [
            (pos - 1) * length / ANCHOR_POSITIONS + ANCHOR_LENGTH
            for pos, length in zip(positions, lengths)
        ]
        tails = [
            (ANCHOR_POSITIONS - pos) * length / ANCHOR_POSITIONS
            for pos, length in zip(positions, lengths)
        ]
        extents = F.struct(F.array(*heads).alias("head"), F.array(*tails).alias("tail"))
        return F.when((hashes[0] == hashes[1]) & (F.least(*positions) > 0), extents)

    starts = F.sequence(F.lit(1), F.lit(ANCHORS * digits), F.lit(digits))
    pairs = F.transform(
        starts,
        lambda pos: F.array(
            F.substring(left, pos, digits), F.substring(right, pos, digits)
        ),
    )
    return F.transform(
        F.filter(pairs, lambda pair: F.array_max(pair) != "0" * digits), compare
    )


def _estimate_shared_length(comparison: Column, lengths: list[Column]) -> Column:
    shared = F.filter(comparison["anchors"], lambda anchor: anchor.isNotNull())

    def in_affix(end: str, anchor: Column) -> Column:
        return F.array_max(anchor[end]) < comparison[end]["below"]

    def common_affix_length(end: str) -> Column:
        extents = F.transform(
            shared,
            lambda anchor: F.when(in_affix(end, anchor), F.array_min(anchor[end])),
        )
        return F.greatest(comparison[end]["at_least"], F.array_max(extents))

    affix_length = common_affix_length("head") + common_affix_length("tail")
    n_interior = F.size(
        F.filter(
            shared, lambda anchor: ~in_affix("head", anchor) & ~in_affix("tail", anchor)
        )
    )
    n_mismatched = F.size(comparison["anchors"]) - F.size(shared)
    interior_length = sum(
        F.greatest(length - affix_length, F.lit(0)) for length in lengths
    )
    # A shared anchor represents spans from both texts; a mismatched bin represents spans from only one.
    return affix_length + interior_length * n_interior / F.greatest(
        2 * n_interior + n_mismatched, F.lit(1)
    )


def _common_length_bounds(left: Column, right: Column) -> Column:
    """Return the checkpoints that bound the common length: ``at_least`` (inclusive) and ``below`` (exclusive)."""

    def advance(count: Column, step: Column) -> Column:
        digits = (count + step) * CHECKPOINT_DIGITS
        is_match = (F.length(left) >= digits) & (
            F.left(left, digits) == F.left(right, digits)
        )
        return F.when(is_match, count + step).otherwise(count)

    def to_bounds(count: Column) -> Column:
        lengths = F.lit(np.array([0, *CHECKPOINTS, 2**31]))
        return F.struct(
            lengths[count].alias("at_least"), lengths[count + 1].alias("below")
        )

    steps = [2**bit for bit in reversed(range(len(CHECKPOINTS).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance, to_bounds)
