"""Deduplicate lines across documents, such as menus and footers, keeping each only in the first document.

Most lines are unique, and shuffling them all would move the whole corpus twice. Line hashes are therefore first added
to a pair of Bloom filters (``repeat_filter``). Only candidate duplicates are shuffled, with their full key, to rule
out false positives and pick the first document. The filters affect performance only, never the result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.repeat_filter import (
    MAX_FILTER_BYTES,
    RepeatFilter,
    build_repeat_filter,
)
from flightmart.llm.tables import PAYLOAD, payload_struct, document_key, store
from flightmart.llm.texts import (
    WHITESPACE,
    to_sorted_sets,
    clean_text,
    hash_values,
    sliced_arrow_udf,
    filter_offsets,
    to_lists,
)
from flightmart.operators.joins import find_hot_keys, lookup_join
from flightmart.sources.scratch import release

MIN_KEY_LENGTH = 10
MAX_ID = 2**63 - 1


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    of at least ``min_length`` code points occurs in several documents, only the one with the smallest ``doc_id``
    keeps it, including all its occurrences there.

    Null or empty text counts as one empty line and is unchanged; long text is not truncated. Rows with the same id
    are one document and are never deduplicated against each other; rows with a null id are one document that sorts
    last. Other columns pass through, but existing ``n_lines`` and ``n_dropped`` columns are replaced. Empty input
    gives empty output.
    """
    deduped = _remove_duplicate_lines(
        documents,
        payload_struct(documents, "n_lines", "n_dropped"),
        min_length,
        max_filter_bytes,
    )
    return deduped.select(f"{PAYLOAD}.*", "n_lines", "n_dropped")


def deduplicate_lines(
    documents: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Like ``drop_repeated_lines``, but return only the input columns and drop documents that become blank."""
    deduped = _remove_duplicate_lines(
        documents, payload_struct(documents), min_length, max_filter_bytes
    )
    has_content = F.col(f"{PAYLOAD}.text").rlike(f"[^{WHITESPACE}]")
    return deduped.filter((F.col("n_dropped") == 0) | has_content).select(
        f"{PAYLOAD}.*"
    )


def _remove_duplicate_lines(
    documents: DataFrame, payload: Column, min_length: int, max_filter_bytes: int
) -> DataFrame:
    lines_to_drop = _find_duplicate_lines(
        documents.select("doc_id", "text"), min_length, max_filter_bytes
    )
    text = F.col(f"{PAYLOAD}.text")
    all_lines = F.split(F.coalesce(text, F.lit("")), "\n")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    # The single-element array only binds the lines to a lambda variable. A column would be inlined by a later filter,
    # re-splitting the text for every line.
    deduped_text = F.when(F.isnull("dropped"), text).otherwise(
        F.transform(F.array(all_lines), rebuild_text)[0]
    )
    return (
        documents.select(document_key(), payload)
        .join(lines_to_drop, "document", "left")
        .select(
            F.col(PAYLOAD).withField("text", deduped_text).alias(PAYLOAD),
            F.size(all_lines).cast("long").alias("n_lines"),
            F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        )
    )


def _find_duplicate_lines(
    documents: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return each ``document`` that has lines to remove, with their line numbers as ``dropped``."""
    hashes = store(documents.select(_key_hashes(min_length).alias("hashes")))
    repeat_filter = build_repeat_filter(hashes, max_filter_bytes)
    candidates = store(
        documents.select(
            document_key(), F.inline(_find_candidate_lines(repeat_filter, min_length))
        )
    )

    doc_id = F.coalesce("document.doc_id", F.lit(MAX_ID))
    duplicate_keys = store(
        candidates.groupBy("key")
        .agg(
            F.min(doc_id).alias("first"),
            F.max(doc_id).alias("last"),
            F.count("*").alias("lines"),
        )
        .filter(F.col("first") < F.col("last"))
    )
    hot_keys = find_hot_keys(duplicate_keys, ["key"], counted="lines")
    duplicates = lookup_join(
        candidates,
        duplicate_keys,
        "key",
        "inner",
        spread_by=["document", "number"],
        hot=hot_keys,
    )
    later_occurrences = duplicates.filter(doc_id > F.col("first"))
    lines_to_drop = store(
        later_occurrences.groupBy("document").agg(
            F.collect_set("number").alias("dropped")
        )
    )
    release(hashes, candidates, duplicate_keys)
    repeat_filter.folded.destroy()
    return lines_to_drop


def _line_keys(texts: pa.Array, min_length: int) -> tuple[pa.StructArray, np.ndarray]:
    """Return the ``number`` and ``key`` of every line whose key meets ``min_length``, and each text's list offsets."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim(lines.values, WHITESPACE))
    line_numbers = np.arange(len(keys), dtype=np.int32) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    meets_min_length = pc.utf8_length(keys).to_numpy() >= min_length
    keyed_lines = pa.StructArray.from_arrays([line_numbers, keys], ["number", "key"])
    return keyed_lines.filter(meets_min_length), filter_offsets(
        meets_min_length, offsets
    )


def _key_hashes(min_length: int) -> Column:
    """Hash each text's distinct line keys, so that repeats within one document do not become candidates."""

    def compute(texts: pa.Array) -> pa.Array:
        lines, offsets = _line_keys(texts, min_length)
        return to_lists(
            *to_sorted_sets(hash_values(lines.field("key")).view(np.int64), offsets)
        )

    return sliced_arrow_udf(compute, "array<long>")(clean_text("text"))


def _find_candidate_lines(repeat_filter: RepeatFilter, min_length: int) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        lines, offsets = _line_keys(texts, min_length)
        is_candidate = repeat_filter.may_repeat(hash_values(lines.field("key")))
        return to_lists(
            lines.filter(is_candidate), filter_offsets(is_candidate, offsets)
        )

    return sliced_arrow_udf(compute, "array<struct<number: int, key: string>>")(
        clean_text("text")
    )
