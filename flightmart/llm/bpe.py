"""Column functions for byte-pair encoding and decoding, with token IDs matching the ``tokenizers`` library.

Each task processes its partition in slices, splits each slice into words, and applies merges to the distinct words
using a shared pair occurrence index (``pair_index``). There is no shuffle: every row, including duplicates, gets its
own result regardless of other columns. Text of any length is encoded without truncation, padding or added tokens.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.llm.texts import (
    clean_text,
    from_bytes,
    sliced_arrow_udf,
    lengths_to_offsets,
)
from flightmart.llm.vocabulary import Vocabulary

# Larger slices reprocess fewer words and merge ranks, but a slice needs about ten times its size in memory.
ENCODING_SLICE_BYTES = 6 * 2**20
BYTES_PER_ID = 4


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token IDs, recognizing special token strings. Null or empty text yields an empty array."""
    return sliced_arrow_udf(vocabulary.encode, "array<int>", ENCODING_SLICE_BYTES)(
        clean_text(text)
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text, including special tokens. Null input yields an empty string.

    Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD. For vocabularies that use
    end-of-word markers instead of whitespace, each marker is decoded as a space.
    """
    return sliced_arrow_udf(vocabulary.decode, "string")(token_ids)


def serialize_token_ids(token_ids: Column | str) -> Column:
    """Serialize token IDs as little-endian uint32, the format trainers expect. Null input yields empty bytes."""
    return F.arrow_udf(_serialize_id_lists, "binary")(token_ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Round-trip text to check what a tokenizer preserves, returning a struct of ``id_bytes`` and ``decoded``.

    Prefer this to passing the result of ``encode`` to two other functions in this module, as Spark would encode twice.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [_serialize_id_lists(ids), vocabulary.decode(ids)], ["id_bytes", "decoded"]
        )

    return sliced_arrow_udf(
        round_trip, "id_bytes binary, decoded string", ENCODING_SLICE_BYTES
    )(clean_text(text))


def _serialize_id_lists(id_lists: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return from_bytes(
        id_lists.flatten().to_numpy().astype("<i4", copy=False), offsets * BYTES_PER_ID
    )
