"""Tests that the Voronoi kNN join matches brute force and uses its distance bounds to limit replication."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightmart.llm.neighbours import nearest_neighbours, quantize
from flightmart.llm.queries import embedding_neighbours
from flightmart.llm.voronoi import TileSize, plan_routes
from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_matches_definition, write_corpus


def brute_force_neighbours(rows, is_query, k):
    for query_index, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            candidates = rows[:query_index] + rows[query_index + 1 :]
            scores = sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scores[:k], 1)
            )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_definition(embedding_neighbours, spark, sample_dir)


@pytest.mark.parametrize("lengths_vary", [False, True])
def test_small_tiles_match_brute_force_with_clusters_ties_and_skew(
    table, as_if_large, lengths_vary
):
    rng = np.random.default_rng(4)
    angles = rng.integers(0, 12, 600) * math.pi / 6 + rng.normal(0, 0.02, 600)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.uniform(
        100 - 90 * lengths_vary, 100, (600, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(np.floor(vectors).astype(int).tolist()))
    quantized = table("embeddings", rows).withColumn(
        "embedding", quantize("embedding", 1)
    )
    actual = nearest_neighbours(
        quantized, F.col("vec_id") % 2 == 0, 5, tile=TileSize(queries=30, candidates=60)
    )
    assert_same_rows(
        actual, brute_force_neighbours(rows, lambda vec_id: vec_id % 2 == 0, 5)
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark, tmp_path):
    valid = [
        (0, [1, 2]),
        (0, [1, 2]),
        (20, [0, 0]),
        (40, []),
        (-20, [3]),
        (1, [-1, 5, 7]),
    ]
    valid += [(60, [2**24, 1]), (3, [2**24, 2])]
    invalid = [
        (80, None),
        (100, [1, None]),
        (4, [math.nan, 1]),
        (5, [-math.inf, 1]),
        (None, [1, 1]),
        (6, [1e30, 1]),
    ]
    expected = brute_force_neighbours(
        [(n, [64 * x for x in vector]) for n, vector in valid],
        lambda vec_id: vec_id % 20 == 0,
        20,
    )
    assert_same_rows(
        embedding_neighbours(spark, write_corpus(tmp_path, embeddings=valid + invalid)),
        expected,
    )


def test_float_vectors_with_separate_candidate_set(table):
    vectors = table(
        "embeddings",
        [(1, [0.5, 0.25]), (2, [1.0, 1.0]), (3, [0.5, -1.0]), (4, [-0.5, 2.0])],
    )
    actual = nearest_neighbours(
        vectors, F.col("vec_id") < 3, 1, is_candidate=F.col("vec_id") >= 3
    )
    assert_same_rows(actual, [(1, 1, 4, 0.25), (2, 1, 4, 1.5)])


def test_distant_cells_are_not_replicated():
    cells = pa.table({"cell": [0, 1, 2], "count": [10, 10, 25], "radius": [0.1] * 3})
    nearest = pa.table({"cell": [0, 0, 1, 1, 2, 2], "distance": [0.0, 0.05] * 3})
    routes = plan_routes(np.eye(3), cells, cells, nearest, 2, TileSize(10, 10))
    assert (
        routes.of_candidates.sort_by("cell").drop("least_distance") == routes.of_queries
    )
    assert routes.of_queries["query_slices"].to_pylist() == [1, 1, 3]
