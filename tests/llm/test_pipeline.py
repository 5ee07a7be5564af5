"""Tests that each pipeline stage takes effect and that queries and stages handle edge-case and empty tables."""

import random

import pytest

import corpus_pipeline
from flightmart.llm import queries
from flightmart.llm.tables import store
from tests.llm.corpus import FOOTER, generate_text, write_corpus

QUERIES = [
    queries.document_quality,
    queries.licence_report,
    queries.embedding_neighbours,
    queries.similar_documents,
    queries.repeated_line_report,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.token_round_trip,
    queries.shard_manifest,
    corpus_pipeline.run,
]


def test_removes_junk_and_duplicates_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    clean = {n: generate_text(rng, 120) + f"\n{FOOTER}" * (n % 2) for n in range(60)}
    # Synthetic low-quality documents, an exact duplicate and a near-duplicate.
    junk = {
        n: generate_text(rng, 120).upper().replace(" ", "!! ") for n in range(100, 130)
    }
    duplicates = {200: clean[1], 201: clean[2] + " indeed"}
    documents = [
        (n, text, "en", "site", len(text))
        for n, text in (clean | junk | duplicates).items()
    ]
    labels = [(n, int(n in clean)) for n in [*clean, *junk] if n % 3]
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)

    results = [queries.read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, line_deduped, doc_deduped, packed = (
        {row.doc_id: row for row in df.collect()} for df in results[1:]
    )
    assert set(filtered) == {*clean, *duplicates}
    assert set(line_deduped) == {*clean, 201}
    assert [n for n, row in line_deduped.items() if FOOTER in row.text] == [1]
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert set(doc_deduped) == set(packed) == set(clean)


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, odd_corpus).filter("piece = 0").collect()
    ]
    assert sorted(doc_ids, key=str) == sorted(
        [-3, 5, 5, 10, 12, 13, 14, 15, 2**62, None, None], key=str
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
