"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Pieces of equal length are interchangeable, so the corpus reduces to a length histogram of at most ``capacity`` rows,
from which ``packing_plan`` computes the sequence layout. Spark then ranks the pieces of each length and joins each
piece to the placement for its rank. Packing is therefore global across the corpus while the data stays distributed.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.bpe import BYTES_PER_ID, encode, serialize_token_ids
from flightmart.llm.packing_plan import Run, plan_sequences
from flightmart.llm.tables import PAYLOAD, payload_struct, materialize_with_row_ids
from flightmart.llm.vocabulary import Vocabulary
from flightmart.operators.ordering import WEIGHT_BEFORE, with_running_total

PIECES_PER_BLOCK = 4096
PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first_rank", "end_rank", "times", "first_sequence", "first_offset"],
        pa.int64(),
    )
)


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns one row per piece: ``doc_id``, its index ``piece``, its token offset ``start``, its ``length``, and its
    ``ids`` as little-endian 32-bit integers. Null or empty text gives one piece containing only ``end_id``. Each row
    is processed independently, even if its id is null or duplicated. Other columns are ignored.
    """
    ids = F.concat(
        serialize_token_ids(encode("text", vocabulary)),
        F.lit(end_id.to_bytes(BYTES_PER_ID, "little")),
    )
    piece_bytes = capacity * BYTES_PER_ID
    byte_starts = F.sequence(F.lit(1), F.octet_length("ids"), F.lit(piece_bytes))
    return (
        documents.select("doc_id", ids.alias("ids"))
        .select("*", F.posexplode(byte_starts).alias("piece", "first_byte"))
        .withColumn("ids", F.substring("ids", F.col("first_byte"), piece_bytes))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.octet_length("ids") / BYTES_PER_ID).cast("long").alias("length"),
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Every row gets its own slot, including duplicates. The assignment of equal-length pieces to slots
    may depend on input partitioning, but the sequence layout does not. Other columns pass through and are shuffled
    once; existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives empty output.
    """
    payload = payload_struct(pieces, "sequence_id", "offset")
    materialized = materialize_with_row_ids(
        pieces.select(payload, "doc_id", "piece", F.col("length").cast("long"))
    )
    length_if_valid = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(length_if_valid).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = pieces.sparkSession.createDataFrame(
        _build_placements(plan_sequences(histogram, capacity))
    )

    n_blocks = max(histogram.values(), default=0) // PIECES_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("row"), F.lit(n_blocks))
    ranked = with_running_total(
        materialized, ["length"], ["doc_id", "piece", "row"], block
    )
    rank_in_run = F.col(WEIGHT_BEFORE) - F.col("first_rank")
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter((rank_in_run >= 0) & (F.col(WEIGHT_BEFORE) < F.col("end_rank")))
        .select(
            f"{PAYLOAD}.*",
            (F.col("first_sequence") + F.floor(rank_in_run / F.col("times"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + rank_in_run % F.col("times") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_placements(runs: list[Run]) -> pa.Table:
    """Map rank ranges of equal-length pieces to runs of sequences, with ``times`` pieces per sequence."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, count in run.contents:
            end_rank = next_rank[length] + run.sequences * count
            placements.append(
                dict(
                    zip(
                        PLACEMENT_SCHEMA.names,
                        (
                            length,
                            next_rank[length],
                            end_rank,
                            count,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length], offset = end_rank, offset + length * count
        first_sequence += run.sequences
    return pa.Table.from_pylist(placements, PLACEMENT_SCHEMA)
