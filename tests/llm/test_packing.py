"""Tests that packing preserves every token, has no overlaps and uses a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmart.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from flightmart.llm.packing_plan import plan_sequences
from flightmart.llm.queries import WORD_TOKENIZER, packed_sequences
from flightmart.llm.vocabulary import Vocabulary, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, read_rows


def reference_token_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, ids[start : start + capacity]


def assert_well_packed(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    # A sequence fits at most two pieces longer than 1/3 of its capacity; a piece longer than 2/3 counts as two.
    large_piece_slots = sum(
        min((3 * piece.length - 1) // capacity, 2) for piece in pieces
    )
    lower_bound = math.ceil(
        max(sum(sequence_lengths.values()) / capacity, large_piece_slots / 2)
    )
    assert len(sequence_lengths) <= 1.01 * lower_bound + 1


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus"])
def test_packed_ids_match_reference_tokenizer(spark, request, data):
    data_dir = request.getfixturevalue(data)
    packed = packed_sequences(spark, data_dir).collect()
    pieces = reference_token_chunks(
        read_rows(data_dir, "documents", "doc_id", "text"), 4096
    )
    assert_same_rows(
        [row[:5] for row in packed],
        [(*key, len(ids), zlib.crc32(ids)) for *key, ids in pieces],
    )
    assert_well_packed(packed, 4096)


def test_assembled_sequences_contain_every_piece(table):
    pieces = tokenize_into_pieces(
        table("documents", EDGE_CASE_DOCUMENTS),
        Vocabulary(tokenizer_path(WORD_TOKENIZER)),
        64,
        1,
    )
    actual = []
    for sequence in assemble_sequences(pack_pieces(pieces, 64)).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += zip(sequence.doc_ids, map(bytes, chunks))
    assert_same_rows(
        actual,
        [
            (doc_id, bytes(ids))
            for doc_id, _, _, ids in reference_token_chunks(EDGE_CASE_DOCUMENTS, 64)
        ],
    )


def test_packs_duplicate_rows_with_skewed_lengths(spark, as_if_large):
    length = "IF(id % 3 = 0, 37, pmod(hash(id), 100) + 1) AS length"
    pieces = spark.range(30_000).selectExpr(
        "7L AS doc_id", "0 AS piece", length, "'mine' AS row", "'old' AS offset"
    )
    packed = pack_pieces(pieces, 100).collect()
    assert len(packed) == 30_000 and packed[0].row == "mine"
    assert_well_packed(packed, 100)
    with pytest.raises(ValueError, match="between 1 and 99"):
        pack_pieces(pieces, 99)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**12)),
    st.integers(1, 20),
)
def test_plan_preserves_length_histogram(histogram, groups):
    planned_counts = Counter()
    for run in plan_sequences(histogram, 60, groups):
        assert (
            run.sequences > 0
            and 0 < sum(length * count for length, count in run.contents) <= 60
        )
        for length, count in run.contents:
            planned_counts[length] += count * run.sequences
    assert planned_counts == histogram


def test_plan_beats_best_fit_decreasing_worst_case():
    """Best-fit decreasing uses 11/9 times the optimal number of sequences on this input (Johnson, 1973)."""
    runs = plan_sequences(
        {510: 6400, 270: 6400, 260: 6400, 230: 12_800}, 1000, groups=3
    )
    assert sum(run.sequences for run in runs) < 0.97 * 6400 * 11 / 6
