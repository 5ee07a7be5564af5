"""Tests that line deduplication is exact despite Bloom filter false positives."""

import numpy as np
from pyspark.sql import functions as F

from flightmart.llm.line_dedup import drop_repeated_lines, deduplicate_lines
from flightmart.llm.queries import repeated_line_report
from flightmart.llm.repeat_filter import SEGMENT_BYTES, build_repeat_filter
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    FOOTER,
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    assert_matches_definition,
)


def reference_line_dedup(rows):
    def key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_seen = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if len(key(line)) < 10 or first_seen.setdefault(key(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained), "mine", len(lines), len(
            lines
        ) - len(retained)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_definition(repeated_line_report, spark, sample_dir)


def test_matches_reference_with_edge_cases_and_hot_key(table, as_if_large):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, f"line number {n // 2}\n{FOOTER}\nonly in number {n}")
        for n in range(6000)
    ]
    result = drop_repeated_lines(table("documents", rows))
    assert_same_rows(
        result.select("doc_id", "text", "dropped", "n_lines", "n_dropped"),
        reference_line_dedup(rows),
    )


def test_drops_documents_left_blank_by_deduplication(table):
    documents = table(
        "documents",
        [(1, FOOTER), (2, f"{FOOTER}\n \n"), (3, f"{FOOTER}\nok"), (4, None), (5, " ")],
    )
    deduplicated = deduplicate_lines(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(1, FOOTER), (3, "ok"), (4, None), (5, " ")],
    )


def test_text_with_many_lines_is_split_once(table):
    lines = "\n".join(f"line number {n}" for n in range(200_000))
    deduplicated = deduplicate_lines(
        table("documents", [(1, FOOTER), (2, f"{lines}\n{FOOTER}")])
    )
    assert (
        "lambdafunction(split"
        not in deduplicated._jdf.queryExecution().optimizedPlan().toString()
    )
    assert deduplicated.filter("doc_id = 2").first().text == lines


def test_folded_filter_has_no_false_negatives_and_few_false_positives(spark):
    same_task_duplicates = spark.range(20_000).selectExpr("id div 2")
    ids = (
        spark.range(10_000, 1_000_000)
        .union(spark.range(10_000, 30_000))
        .union(same_task_duplicates)
    )
    hashes = ids.select(F.array(F.xxhash64("id")).alias("hashes"))
    repeat_filter = build_repeat_filter(hashes, max_bytes=SEGMENT_BYTES)
    is_candidate = repeat_filter.may_repeat(
        spark.range(1_000_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    )
    assert (
        repeat_filter.segments > 1
        and repeat_filter.folded.value.nbytes == SEGMENT_BYTES
    )
    assert is_candidate[:30_000].all() and np.mean(is_candidate[30_000:]) < 0.02
