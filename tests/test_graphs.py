"""Tests for the graph algorithms and graph queries against brute-force reference implementations."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightmart.operators import graphs
from flightmart.plans.identity.queries import passenger_identity_clusters
from flightmart.plans.network.queries import airport_hub_rank, route_connections
from tests.comparison import assert_same_rows
from tests.odd_data import read_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *[component_by_node.get(node, ()) for node in edge]
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def compute_exact_page_rank(weights: dict, damping: float) -> list[tuple]:
    nodes = sorted({node for pair in weights for node in pair})
    adjacency = np.array([[weights.get((a, b), 0) for b in nodes] for a in nodes])
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    base_score = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, base_score
    )
    return list(
        zip(
            nodes,
            adjacency.sum(axis=1).tolist(),
            adjacency.sum(axis=0).tolist(),
            scores.tolist(),
        )
    )


def read_flights_with_routes(data_dir) -> list[dict]:
    unique_flights = {
        tuple(row.values())[1:]: row for row in read_rows(data_dir, "flights")
    }
    return [
        row
        for row in unique_flights.values()
        if None not in (row["source"], row["destination"])
    ]


def test_connected_components_on_long_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(-150, 150)] + list(
        itertools.pairwise(shuffled_nodes)
    )
    edges += [(5000, leaf) for leaf in range(4900, 5100)] + [(7001, 7000), (7000, 7001)]
    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, "source long, destination long")
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels_df.collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


def test_shortest_paths_minimises_hops_and_length_independently(spark):
    edges = [(str(n), str(n + 1), 0.5 * (n % 2)) for n in range(11)] + [
        ("0", "11", 8.0),
        ("1", "0", 0.0),
    ]
    paths_df = graphs.shortest_paths(
        spark.createDataFrame(edges, "source string, destination string, length double")
    )
    actual = {
        (row.source, row.destination): (row.hops, row.length)
        for row in paths_df.collect()
    }
    assert actual["0", "11"] == (1, 2.5)
    assert actual["1", "11"] == (2, 2.5)
    assert len(actual) == 12 * 11 // 2 + 1


def test_page_rank_handles_cycles_and_dangling_nodes_with_large_data_settings(
    spark, as_if_large
):
    weights = {
        ("a", "b"): 9,
        ("b", "a"): 1,
        ("b", "b"): 2,
        ("b", "end"): 3,
        ("c", "d"): 1,
        ("d", "c"): 1,
        ("", "a"): 4,
    }
    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()],
        [*graphs.ENDPOINT_COLUMNS, "weight"],
    )
    assert_same_rows(
        graphs.page_rank(edges_df, damping=0.85), compute_exact_page_rank(weights, 0.85)
    )


def test_airport_hub_rank(spark, data_dir):
    weights = Counter(
        (row["source"], row["destination"])
        for row in read_flights_with_routes(data_dir)
    )
    assert_same_rows(
        airport_hub_rank(spark, data_dir), compute_exact_page_rank(weights, 0.85)
    )


def test_route_connections(spark, data_dir):
    durations_by_route = defaultdict(list)
    for row in read_flights_with_routes(data_dir):
        if (
            row["source"] != row["destination"]
            and row["departure_time"]
            and row["arrival_time"]
        ):
            hours = (row["arrival_time"] - row["departure_time"]).total_seconds() / 3600
            if 0 <= hours <= 8:
                durations_by_route[row["source"], row["destination"]].append(hours)
    distances = defaultdict(
        lambda: (math.inf, math.inf),
        {route: (1, sum(h) / len(h)) for route, h in durations_by_route.items()},
    )
    for via, start, end in itertools.product(
        {airport for route in durations_by_route for airport in route}, repeat=3
    ):
        distances[start, end] = tuple(
            min(d, a + b)
            for d, a, b in zip(
                distances[start, end], distances[start, via], distances[via, end]
            )
        )
    expected = [
        (a, b, *path)
        for (a, b), path in distances.items()
        if a != b and path[0] < math.inf
    ]
    assert_same_rows(route_connections(spark, data_dir), expected)


def test_passenger_identity_clusters(spark, data_dir):
    rows_by_id = {row["row_id"]: row for row in read_rows(data_dir, "passengers")}
    edges = []
    for row_id, row in rows_by_id.items():
        email = (row["email"] or "").strip().lower()
        national_id = row["aadhaar_id"] or ""
        identifier_matches = [
            re.fullmatch("[^@]+@[^@]+", email),
            re.fullmatch("[0-9]{12}", national_id),
        ]
        edges.append((row_id, *[match[0] for match in identifier_matches if match]))
    expected = []
    for component in find_connected_components(edges):
        members = component & rows_by_id.keys()
        passenger_ids = {rows_by_id[member]["passenger_id"] for member in members} - {
            None
        }
        expected += [
            (
                m,
                rows_by_id[m]["passenger_id"],
                min(members),
                len(members),
                len(passenger_ids),
            )
            for m in members
        ]
    assert_same_rows(passenger_identity_clusters(spark, data_dir), expected)
