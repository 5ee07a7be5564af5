"""Tests that the Jaccard similarity join finds exactly the same links as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm.divide_skip import InvertedIndex, merge_skip
from flightmart.llm.queries import similar_documents
from flightmart.llm.similarity import deduplicate_by_similarity, cluster_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, read_rows, split_words


def brute_force_similarity(rows, shingle_size, threshold_pct):
    def build_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [build_shingles(split_words(text)) for _, text in rows]
    link_counts, clusters = Counter(), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                link_counts.update((a, b))
                if clusters[a] != clusters[b]:
                    clusters = [
                        clusters[a] if label == clusters[b] else label
                        for label in clusters
                    ]
    for n, (doc_id, _) in enumerate(rows):
        member_ids = [
            row[0]
            for row, label in zip(rows, clusters)
            if label == clusters[n] and row[0] is not None
        ]
        yield doc_id, len(shingle_sets[n]), min(member_ids, default=None), link_counts[
            n
        ]


@pytest.fixture(scope="module")
def crowded_rows():
    """Return borderline near-duplicates, a transitive chain, templated pages, exact duplicates and very short texts."""
    rng = random.Random(5)
    original, long_doc, template = (
        generate_text(rng, count).split() for count in (150, 400, 80)
    )

    def perturb(num_edits):
        positions = rng.sample(range(len(original)), num_edits)
        return [
            rng.choice("xyz") if i in positions else word
            for i, word in enumerate(original)
        ]

    texts = (
        [original]
        + [perturb(rng.choice([1, 1, 1, 2, 3, 4])) for _ in range(120)]
        + [perturb(2)] * 100
    )
    texts += [long_doc[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        template + generate_text(rng, rng.choice([0, 3, 12, 12, 12, 13, 30])).split()
        for _ in range(80)
    ]
    texts += [rng.choices("ab", k=rng.randint(1, 30)) for _ in range(100)]
    texts += [long_doc[:count] for count in (19, 20, 23, 24)]
    return [(1000 - n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus"])
def test_query_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = brute_force_similarity(
        read_rows(data_dir, "documents", "doc_id", "text"), 4, 85
    )
    assert_same_rows(similar_documents(spark, data_dir), expected)


def test_splits_large_blocks_without_double_counting_links(
    table, crowded_rows, as_if_large
):
    clusters = cluster_near_duplicates(
        table("documents", crowded_rows), 4, 0.85, elements_per_chunk=4000
    )
    assert_same_rows(clusters, brute_force_similarity(crowded_rows, 4, 85))


def test_clusters_are_unchanged_without_link_counting(table, crowded_rows):
    clusters = cluster_near_duplicates(
        table("documents", crowded_rows), count_links=False, elements_per_chunk=4000
    )
    assert_same_rows(
        clusters, [row[:3] for row in brute_force_similarity(crowded_rows, 5, 80)]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(table):
    documents = table("documents", EDGE_CASE_DOCUMENTS)
    deduplicated = deduplicate_by_similarity(documents)
    assert deduplicated.schema == documents.schema
    expected = [
        row[:2] for n, row in enumerate(EDGE_CASE_DOCUMENTS) if n not in (1, 7, 12)
    ]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


@given(st.lists(st.sets(st.integers(0, 15), min_size=1), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_naive_counts(posting_lists, threshold):
    values = [value for postings in posting_lists for value in sorted(postings)]
    ends = np.cumsum([len(postings) for postings in posting_lists], dtype=int).tolist()
    expected = sorted(
        entry for entry in Counter(values).items() if entry[1] >= threshold
    )
    assert list(merge_skip(values, zip([0, *ends], ends), threshold)) == expected


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 20)), min_size=2, max_size=40),
    st.sets(st.integers(0, 20)),
    st.integers(0, 9),
)
def test_inverted_index_finds_sets_within_hamming_distance(
    deltas, base_set, max_distance
):
    sets = [base_set ^ delta for delta in deltas]
    elements = np.array([element for members in sets for element in members], np.int64)
    index = InvertedIndex(elements, np.array(list(map(len, sets))))
    query_id = len(sets) - 1
    expected = [
        n for n in range(query_id) if len(sets[n] ^ sets[query_id]) <= max_distance
    ]
    assert (
        index.within(
            query_id, np.arange(query_id), np.full(query_id, max_distance)
        ).tolist()
        == expected
    )
