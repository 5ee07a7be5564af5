"""Tests that the licence scan matches a naive search and tolerates edits outside key phrases."""

import re

import pytest

from flightmart.llm.licence_templates import Template
from flightmart.llm.licences import scan_licences
from flightmart.llm.queries import licence_report
from tests.comparison import assert_same_rows
from tests.llm.corpus import ascii_lower, read_rows

LICENCE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_licence_search(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        i: label
        for i in range(len(words))
        for label, phrase in LICENCE_PHRASES.items()
        if words[i : i + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus"])
def test_report_matches_reference_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    report = licence_report(spark, data_dir).collect()
    expected = [
        reference_licence_search(*row)
        for row in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:6] for row in report], expected)
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_scan_tolerates_edits_but_requires_key_phrases(table, as_if_large):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    )
    texts = [
        "Intro.\n * " + grant.upper().replace(" A ", "\n * A "),
        grant.replace("granted, free", "granted, worldwide and free").replace(
            "person", "person or firm"
        ),
        grant.replace("associated", "related"),
        grant.replace("free of charge", "for a fee"),
        " ".join(reversed(grant.split())),
        grant[:45],
        "mit mit license, MIT-License; submit license",
        "GNU Lesser General Public License",
    ]
    actual = [
        row.matches
        for row in scan_licences(table("documents", enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert [
        [(match.template, match.word) for match in matches] for matches in actual
    ] == [
        [("mit-grant", 1)],
        [("mit-grant", 0)],
        [("mit-grant", 0)],
        [],
        [],
        [],
        [("mit-name", 1), ("mit-name", 3)],
        [("lgpl-name", 1), ("gpl-name", 2)],
    ]
    assert actual[0][0].score == actual[1][0].score == 1 > actual[2][0].score > 0.85


def test_custom_template_matches_every_occurrence_and_requires_key_phrase(table):
    documents = table("documents", [(1, "House rules apply. " * 3000)])
    (scanned,) = scan_licences(
        documents, [Template("house", "own", 1, "{house rules} apply")]
    ).collect()
    assert [match.word for match in scanned.matches] == list(range(0, 9000, 3))
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(documents, [Template("house", "own", 1, "house rules")])
