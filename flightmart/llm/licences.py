"""Detect licence notices in documents using a positional index of the templates' rare words.

1. A single pass reduces each text to the positions of the words that occur in any template.
2. Those words are weighted by their inverse document frequency (IDF) in the corpus. A template is looked up by the
   rarest word in its key phrases; a document without that word cannot match, so there are no false negatives.
3. A document's words are joined to the postings of its candidate templates. Words with the same relative positions
   as in the template have the same ``position - offset``, so grouping by that difference intersects the postings.
4. An alignment matches if all key phrases occur verbatim and enough of the template's weight is covered.

Only the licence words of candidate documents are shuffled. Collected and broadcast data is bounded by template size.
"""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.licence_templates import TEMPLATES, Template
from flightmart.llm.tables import materialize_with_row_ids
from flightmart.llm.texts import (
    byte_set,
    clean_text,
    sliced_arrow_udf,
    filter_offsets,
    split_words,
    to_lists,
)

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = ~byte_set(string.ascii_letters + string.digits) & (np.arange(256) < 128)
# English stop words, too common to index. They keep their position in a template and act as single-word wildcards.
FUNCTION_WORDS = frozenset(
    b"a an and any are as for in into is it of or that the this to with you".split()
)
# Inserted or deleted words may shift parts of a notice by up to this many positions.
MAX_DRIFT = 4


class Posting(NamedTuple):
    """A template word with its offset and the index of the key phrase it belongs to, if any."""

    word: bytes
    offset: int
    phrase: int | None


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``matches``, ordered by position, for each row.

    A match holds ``word`` (the 0-based position of its first key phrase), the ``template``, its ``label``, and a
    ``score``: the template's confidence times its coverage. Coverage is the fraction of the template's IDF weight that
    matched, and must be at least ``min_coverage``. ASCII case and punctuation are ignored. Several templates may match
    at the same position.

    Null or empty text has no words and no matches; long text is not truncated. Each input row gives one output row,
    even if its id is null or duplicated. Other columns are ignored. Empty input gives empty output.
    """
    postings = {template: _build_postings(template) for template in templates}
    vocabulary = sorted(
        {posting.word for posting_list in postings.values() for posting in posting_list}
    )
    scanned = documents.select("doc_id", _find_licence_words(vocabulary).alias("found"))
    doc_hits = materialize_with_row_ids(scanned.select("doc_id", "found.*"))
    index = documents.sparkSession.createDataFrame(
        _build_template_index(
            postings, vocabulary, _compute_idf(doc_hits, len(vocabulary))
        )
    )
    matches = _verify_matches(_align_templates(doc_hits, index), index, min_coverage)
    all_matches = F.coalesce("matches", F.array()).alias("matches")
    return doc_hits.join(matches, "row", "left").select(
        "doc_id", "n_words", all_matches
    )


def _build_postings(template: Template) -> list[Posting]:
    # Splitting on braces puts the key phrases at odd indices.
    words, offsets = split_words(pa.array(re.split("[{}]", template.text)), SEPARATORS)
    parts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).tolist()
    postings = [
        Posting(word, offset, part // 2 if part % 2 else None)
        for offset, (word, part) in enumerate(zip(words.to_pylist(), parts))
        if word not in FUNCTION_WORDS
    ]
    if all(posting.phrase is None for posting in postings):
        raise ValueError(f"Template {template.name} needs a key phrase in braces")
    return postings


def _find_licence_words(vocabulary: list[bytes]) -> Column:
    def find_hits(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, SEPARATORS)
        word_ids = pc.index_in(words, pa.array(vocabulary, pa.binary()))
        in_vocabulary = word_ids.is_valid().to_numpy(zero_copy_only=False)
        hit_offsets = filter_offsets(in_vocabulary, offsets)
        positions = np.flatnonzero(in_vocabulary) - np.repeat(
            offsets[:-1], np.diff(hit_offsets)
        )
        hits = pa.StructArray.from_arrays(
            [word_ids.drop_null(), positions], ["word", "position"]
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), to_lists(hits, hit_offsets)], ["n_words", "hits"]
        )

    return sliced_arrow_udf(
        find_hits, "n_words long, hits array<struct<word: int, position: long>>"
    )(clean_text("text"))


def _compute_idf(doc_hits: DataFrame, vocabulary_size: int) -> list[float]:
    words = doc_hits.select(F.explode(F.array_distinct("hits.word")).alias("word"))
    doc_freq = dict(words.groupBy("word").count().collect())
    n_docs = doc_hits.count()
    return [
        1 + math.log((n_docs + 1) / (doc_freq.get(word_id, 0) + 1))
        for word_id in range(vocabulary_size)
    ]


def _build_template_index(
    postings: dict[Template, list[Posting]], vocabulary: list[bytes], idf: list[float]
) -> pa.Table:
    """Build one row per template with its rarest required word, weighted postings and key phrase offsets."""
    word_ids = {word: i for i, word in enumerate(vocabulary)}

    def build_entry(template: Template, posting_list: list[Posting]) -> dict:
        required = [posting for posting in posting_list if posting.phrase is not None]
        phrases = sorted({posting.phrase for posting in required})
        total_weight = sum(idf[word_ids[posting.word]] for posting in posting_list)
        return {
            "template": template.name,
            "label": template.label,
            "confidence": float(template.confidence),
            "anchor": max(
                (word_ids[posting.word] for posting in required), key=idf.__getitem__
            ),
            "phrases": [
                [posting.offset for posting in required if posting.phrase == phrase]
                for phrase in phrases
            ],
            "postings": [
                {
                    "word": word_ids[word],
                    "offset": offset,
                    "share": idf[word_ids[word]] / total_weight,
                }
                for word, offset, _ in posting_list
            ],
        }

    return pa.Table.from_pylist(
        [
            build_entry(template, posting_list)
            for template, posting_list in postings.items()
        ]
    )


def _align_templates(doc_hits: DataFrame, index: DataFrame) -> DataFrame:
    """Collect the aligned postings as ``found`` for each document, candidate template and ``start`` position."""
    words = doc_hits.select(
        "row", "hits", F.explode(F.array_distinct("hits.word")).alias("anchor")
    )
    candidates = words.join(F.broadcast(index.select("anchor", "template")), "anchor")
    return (
        candidates.select("row", "template", F.inline("hits"))
        .join(
            F.broadcast(index.select("template", F.inline("postings"))),
            ["template", "word"],
        )
        .repartition("row")
        .groupBy(
            "row", "template", (F.col("position") - F.col("offset")).alias("start")
        )
        .agg(F.collect_list(F.struct("offset", "share")).alias("found"))
    )


def _verify_matches(
    aligned: DataFrame, index: DataFrame, min_coverage: float
) -> DataFrame:
    def contains_phrase(found: Column, phrase: Column) -> Column:
        return F.size(F.array_except(phrase, found["offset"])) == 0

    drift_window = (
        Window.partitionBy("row", "template")
        .orderBy("start")
        .rangeBetween(-MAX_DRIFT, MAX_DRIFT)
    )
    first_phrase = F.col("phrases")[0]
    matched_postings = F.array_sort(F.array_distinct(F.flatten("nearby")))
    coverage = F.round(
        F.aggregate(
            matched_postings, F.lit(0.0), lambda acc, posting: acc + posting["share"]
        ),
        6,
    )
    match = F.struct(
        (F.col("start") + first_phrase[0]).alias("word"),
        "template",
        "label",
        (F.col("confidence") * F.col("coverage")).alias("score"),
    )
    return (
        aligned.withColumn("nearby", F.collect_list("found").over(drift_window))
        .join(
            F.broadcast(index.select("template", "label", "confidence", "phrases")),
            "template",
        )
        .filter(contains_phrase(F.col("found"), first_phrase))
        .filter(
            F.forall(
                "phrases",
                lambda phrase: F.exists(
                    "nearby", lambda found: contains_phrase(found, phrase)
                ),
            )
        )
        .withColumn("coverage", coverage)
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(match)).alias("matches"))
    )
