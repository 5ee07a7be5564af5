"""Tests that the quality model is accurate on held-out labels and weights site priors by their evidence."""

import random

import pytest
from pyspark.sql import functions as F

from flightmart.llm.quality import (
    filter_quality_documents,
    quality_scores,
    extract_site,
)
from flightmart.llm.queries import DOCUMENT_SITE, document_quality, read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, read_rows, split_words


def test_held_out_accuracy_with_capped_training_sample(spark, sample_dir):
    documents, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = quality_scores(
        documents, labels.filter("doc_id % 2 = 0"), DOCUMENT_SITE, max_training_rows=150
    )
    predictions = dict(scores.select("doc_id", "keep").collect())
    held_out = [
        (doc_id, label)
        for doc_id, label in read_rows(sample_dir, "labels", "doc_id", "quality")
        if doc_id % 2
    ]
    for target_class, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            predictions[doc_id] == target_class
            for doc_id, label in held_out
            if label == target_class
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_ambiguous_text_uses_site_prior_and_sparse_site_shrinks_to_parent(
    table, as_if_large
):
    text = generate_text(random.Random(2), 60)
    sites = [(f"fine{n}", "/", 1, 40) for n in range(4)] + [
        ("spam", "/", 0, 60),
        ("lone", "/", 0, 1),
    ]
    sites += [("mixed", "/blog/", 1, 60), ("mixed", "/ads/", 0, 20)]
    labelled = [
        (host, path, label) for host, path, label, count in sites for _ in range(count)
    ]
    unlabelled = [
        ("fine0", "/new/"),
        ("spam", "/new/"),
        ("mixed", "/blog/"),
        ("mixed", "/ads/"),
    ]
    unlabelled += [("new", "/"), ("lone", "/new/")]
    documents = table(
        "documents",
        [(n, text, site[1], site[0]) for n, site in enumerate(labelled + unlabelled)],
    )
    labels = table(
        "labels",
        [(n, label) for n, (_, _, label) in enumerate(labelled)]
        + [(None, 1), (0, None), (0, 1)],
    )
    scores = quality_scores(documents, labels, DOCUMENT_SITE).filter(
        F.col("doc_id") >= len(labelled)
    )
    good, spam, blog, ads, unseen, sparse = (
        row.score for row in scores.orderBy("doc_id").collect()
    )
    assert min(good, blog) > 0.9 and max(spam, ads) < 0.25
    assert unseen == pytest.approx(220 / 301, abs=0.02)
    assert spam + 0.3 < sparse < unseen


def test_strong_text_signal_outweighs_site_prior_and_schema_is_preserved(table):
    rng = random.Random(3)
    # Every third document is synthetic low-quality text.
    texts = [
        generate_text(rng, 80) if n % 3 else generate_text(rng, 80).replace(" ", "$$$ ")
        for n in range(240)
    ]
    sources = ["fine" if (n % 3 > 0) == (n < 220) else "spam" for n in range(240)]
    documents = table(
        "documents", [(n, texts[n], "en", sources[n]) for n in range(240)]
    )
    filtered = filter_quality_documents(
        documents,
        table("labels", [(n, int(n % 3 > 0)) for n in range(200)]),
        DOCUMENT_SITE,
    )
    assert filtered.schema == documents.schema
    assert_same_rows(filtered, documents.filter("doc_id % 3 > 0"))


def test_without_labels_rejects_only_texts_with_no_words(spark, odd_corpus):
    expected = [
        (doc_id, 0.5 * bool(split_words(text)), bool(split_words(text)))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        document_quality(spark, odd_corpus).select("doc_id", "score", "keep"), expected
    )


def test_extracts_site_from_url(table):
    pages = table(
        "pages",
        [(1, "https://A.test/blog/2020/x?y"), (2, "http://a.test/page"), (3, None)],
    )
    assert_same_rows(
        pages.select(*extract_site("url")),
        [("a.test", "/blog/"), ("a.test", ""), ("", "")],
    )
