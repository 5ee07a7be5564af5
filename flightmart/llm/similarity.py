"""Near-duplicate clustering using an exact n-gram Jaccard similarity join, with no pair sampling or caps.

1. Prefilter candidates. Most documents have no near-duplicate, and a subset of their shingles is enough to prove it:
   if more than ``1 - t`` of a document's shingles are unique to it, it cannot reach similarity ``t``. Only shingles in
   one hash range are counted. Documents that are not ruled out are kept, so the range affects cost but not results.
2. Deduplicate the candidates by text and compute their full shingle sets. The number of copies becomes the weight.
3. Use ``set_join`` to partition the sets into bounded tiles and find similar pairs (links) by T-occurrence search.
4. Compute the connected components of the links to get the clusters.

Shingles are compared by 64-bit hashes, and texts by 128-bit digests.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.set_join import ELEMENTS_PER_CHUNK, meets_ratio, link_sets
from flightmart.llm.shingles import shingle_sets, word_hashes
from flightmart.llm.tables import (
    PAYLOAD,
    payload_struct,
    document_key,
    store,
    materialize_with_row_ids,
)
from flightmart.llm.texts import clean_text, sliced_arrow_udf, filter_offsets, to_lists
from flightmart.operators.graphs import connected_components
from flightmart.operators.joins import find_hot_keys, bloom_prefilter, lookup_join
from flightmart.sources.scratch import release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# The prefilter counts enough shingles to rule out a document with this fraction of unique shingles.
EXPECTED_UNIQUE_SHARE = Fraction(1, 2)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    elements_per_chunk: int = ELEMENTS_PER_CHUNK,
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's connected component) and
    ``n_links`` (the number of other rows it is linked to).

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its distinct shingles of
    ``shingle_words`` words, or by a single shingle if it is shorter. Two documents are linked if their Jaccard
    similarity is at least ``threshold``.

    If ``count_links`` is false, ``n_links`` is omitted. This is cheaper for very large clusters, because texts linked
    to a common text need not be compared with each other.

    Null texts and texts with no words have no shingles and no links. Long texts are not truncated. Duplicate rows are
    linked to each other, and rows that share an id are compared by their own text. Rows with a null id are clustered
    too, but ``component_id`` is null only if every id in the cluster is null. Other columns are ignored, and empty
    input produces empty output.
    """
    clusters = _assign_clusters(
        documents, shingle_words, threshold, count_links, elements_per_chunk
    )
    result = clusters.select(
        "document.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )
    return result if count_links else result.drop("n_links")


def deduplicate_by_similarity(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, preserving all columns.

    Rows with no words match nothing and are only deduplicated by id and text.
    """
    clusters = _assign_clusters(
        documents, shingle_words, threshold, False, ELEMENTS_PER_CHUNK
    )
    duplicate_keys = store(
        clusters.filter(F.col("document") != F.col("first")).select("document")
    )
    distinct_docs = documents.select(
        document_key(), payload_struct(documents)
    ).dropDuplicates(["document"])
    return distinct_docs.join(duplicate_keys, "document", "left_anti").select(
        f"{PAYLOAD}.*"
    )


def _assign_clusters(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    elements_per_chunk: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles``, cluster representative key (``first``) and ``n_links``."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    documents = documents.select("doc_id", "text")
    rows = _prefilter_candidates(documents, shingle_words, exact_threshold)
    sets = _distinct_sets(documents, rows.filter("may_link"), shingle_words)
    links = link_sets(sets, exact_threshold, count_links, elements_per_chunk)
    labels = _label_clusters(sets, links)
    release(sets, links)

    hot_keys = find_hot_keys(labels, ["digest"], counted="weight")
    return lookup_join(
        rows.select("*", "document.digest"),
        labels,
        "digest",
        spread_by=["row"],
        hot=hot_keys,
    ).select(
        "document",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "document").alias("first"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _shingles(shingle_words: int, hash_fraction: Fraction) -> Column:
    """Return a text's full shingle set ``size`` and its ``elements`` in the lowest ``hash_fraction`` of hash space."""
    max_hash = int(min(hash_fraction, 1) * (2**64 - 1)) - 2**63

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(*word_hashes(texts), shingle_words)
        in_range = shingles <= max_hash
        elements = to_lists(shingles[in_range], filter_offsets(in_range, offsets))
        return pa.StructArray.from_arrays(
            [np.diff(offsets), elements], ["size", "elements"]
        )

    return sliced_arrow_udf(compute_shingles, "size long, elements array<long>")(
        clean_text("text")
    ).alias("set")


def _prefilter_candidates(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``row``, ``document``, set ``size`` and ``may_link``, which is false if the row provably has no match."""
    shingled = documents.select(
        document_key(),
        _shingles(shingle_words, (1 - threshold) / EXPECTED_UNIQUE_SHARE),
    )
    partial_sets = materialize_with_row_ids(shingled.select("document", "set.*"))
    unique_counts = (
        partial_sets.select("row", F.explode("elements").alias("element"))
        .groupBy("element")
        .agg(F.min("row").alias("row"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("row")
        .count()
    )
    size = F.col("size")
    may_link = (
        (size > 0) & meets_ratio(size - F.zeroifnull("count"), threshold, size)
    ).alias("may_link")
    rows = store(
        partial_sets.join(unique_counts, "row", "left").select(
            "row", "document", "size", may_link
        )
    )
    release(partial_sets)
    return rows


def _first_document() -> Column:
    return F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]


def _distinct_sets(
    documents: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each distinct text's ``node`` id, representative ``document``, row count (``weight``) and shingle set."""
    texts = store(
        candidates.groupBy("document.digest")
        .agg(
            F.min("row").alias("node"),
            _first_document().alias("document"),
            F.count("*").alias("weight"),
        )
        .drop("digest")
    )
    filtered = bloom_prefilter(
        documents.select(document_key(), "text"), texts, "document"
    ).dropDuplicates(["document"])
    shingled = filtered.join(texts, "document").select(
        *texts.columns, _shingles(shingle_words, Fraction(1))
    )
    sets = store(shingled.select(*texts.columns, "set.*"))
    release(texts)
    return sets


def _label_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each text ``digest`` with its ``weight``, cluster representative (``first``) and ``n_links`` per copy."""
    components = connected_components(
        links.select(F.col("node").alias("source"), F.col("root").alias("destination"))
    )
    members = store(
        sets.select("node", "document", "weight")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    representatives = members.groupBy("component").agg(_first_document().alias("first"))
    n_links = (F.zeroifnull("links") + F.col("weight") - 1).alias("n_links")
    with_representatives = lookup_join(
        members, representatives, "component", spread_by=["node"]
    )
    labels = store(
        with_representatives.select("document.digest", "weight", "first", n_links)
    )
    release(members)
    return labels
