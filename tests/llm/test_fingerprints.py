"""Tests for span hashes, text fingerprints and similarity estimates."""

import os
import random

from pyspark.sql import functions as F

from flightmart.llm.fingerprints import (
    BASES,
    PRIMES,
    common_extensions,
    fingerprint,
    estimate_similarity,
    span_hashes,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text


def test_span_hash_is_polynomial_hash_of_code_points(table):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("a\x00é\U0010ffff", k=size))
        for size in (0, 1, 2047, 2048, 9000)
    ] + [None]
    spans = [
        (rng.randrange(2**bits), rng.randrange(2**bits))
        for bits in range(14)
        for _ in range(3)
    ]
    hashes = span_hashes("text", *(F.lit(list(values)) for values in zip(*spans)))

    def horner_hash(span):
        residues = [0, 0]
        for char in reversed(span):
            residues = [
                (acc * base + ord(char) + 1) % prime
                for acc, base, prime in zip(residues, BASES, PRIMES)
            ]
        return residues[0] << 32 | residues[1]

    for text, actual in (
        table("documents", enumerate(texts)).select("text", hashes).collect()
    ):
        assert [value % 2**64 for value in actual] == [
            horner_hash((text or "")[i : i + size]) for i, size in spans
        ]


def test_common_extensions_match_naive_comparison(spark):
    rng = random.Random(7)
    left, right = (
        "".join(rng.choices("aé", weights=[400, 1], k=6000)) for _ in range(2)
    )
    starts = [[rng.randrange(6100) for _ in range(200)] for _ in range(2)]
    rows = [
        (left, right, *starts),
        (left, left, [0, 5], [None, 5]),
        (None, "a", [0], [-1, 9]),
        ("a", "a", None, None),
    ]
    pairs = spark.createDataFrame(
        rows, "a string, b string, i array<int>, j array<int>"
    )
    actual = [
        row[0] for row in pairs.select(common_extensions("a", "b", "i", "j")).collect()
    ]
    expected_lengths = [
        len(os.path.commonprefix([left[i:], right[j:]])) for i, j in zip(*starts)
    ]
    assert actual == [expected_lengths, [6000, 5995], [0, 0], []]


def test_only_equal_texts_share_a_fingerprint(table):
    rows = (
        table("documents", EDGE_CASE_DOCUMENTS)
        .select("text", fingerprint("text"))
        .collect()
    )
    distinct_pairs = {(text or "", value) for text, value in rows}
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({value for _, value in distinct_pairs})
    )
    assert max(len(value) for _, value in rows) < 600


def test_similarity_reflects_common_prefix_and_suffix(spark):
    text = generate_text(random.Random(8), 900)[:4000]
    cases = [
        (text, text, 1.0),
        (None, "", 1.0),
        (text, "", 0.0),
        (text, "#" * 4000, 0.0),
        (text, text[:2000] + "#" * 2000, 0.5),
        (text, text[3000:], 0.25),
        (text, text[:1000] + "#" + text[1000:], 4000 / 4001),
        ("a" * 64, "a" * 128, 0.5),
    ]
    pairs = spark.createDataFrame(cases, "a string, b string, exact double")
    for estimate, exact in pairs.select(
        estimate_similarity(fingerprint("a"), fingerprint("b")), "exact"
    ).collect():
        assert exact * 5 / 6 <= estimate <= exact and (estimate == 1) == (exact == 1)
    assert (
        pairs.select(estimate_similarity(fingerprint("a"), F.lit(None))).first()[0]
        is None
    )


def test_similarity_counts_shared_text_between_first_and_last_difference(spark):
    # Synthetic texts with controlled edits.
    rng, cases = random.Random(9), []
    for _ in range(20):
        text, other = (generate_text(rng, 900)[:4000] for _ in range(2))
        cases += [
            (
                "reframed",
                f"Home | News\n{text}\nImprint",
                f"Archive copy\n{text}\nBack to top.",
                0.99,
            ),
            ("reordered", text, text[2000:] + text[:2000], 1.0),
            ("quoted", text, other[:500] + text[1000:3000] + other[2500:], 0.5),
            (
                "edited twice",
                text,
                text[:1000] + "#" + text[1001:3000] + other[:1000],
                0.75,
            ),
            ("repeated", "<" + text[:100] * 40 + ">", "[" + text[:100] * 40 + "]", 1.0),
            (
                "padded",
                "<" + text[:400] + "x" * 3600,
                "[" + text[:400] + "y" * 3600,
                0.1,
            ),
            ("unrelated", text, other, 0.0),
        ]
    pairs = spark.createDataFrame(
        cases, "kind string, a string, b string, exact double"
    )
    errors = pairs.withColumn(
        "error",
        estimate_similarity(fingerprint("a"), fingerprint("b")) - F.col("exact"),
    )
    for kind, mean_error, max_error in (
        errors.groupBy("kind").agg(F.avg("error"), F.max(F.abs("error"))).collect()
    ):
        assert abs(mean_error) < 0.05 and max_error < 0.25, kind
