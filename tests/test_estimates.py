"""Tests that approximate queries stay within their error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest

from flightmart.catalog import QUERIES
from flightmart.operators.quantiles import estimated_quantiles
from flightmart.operators.sketches import distinct_estimates, frequent_values
from flightmart.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, create_duckdb_connection
from tests.odd_data import read_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_results(data_dir, sql, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in create_duckdb_connection(data_dir).execute(sql).fetchall()
    }


def get_estimated_results(spark, data_dir, query_name, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in QUERIES[query_name](spark, data_dir).collect()
    }


def assert_counts_and_close_estimates(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, (count, distinct_count) in exact.items():
        assert estimated[key][0] == count
        assert abs(estimated[key][1] - distinct_count) <= (
            max(2, 0.05 * distinct_count) if distinct_count else 0
        )


def assert_ranks_within(estimates, probabilities, values, relative_error):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (values < estimate).sum() <= (probability + relative_error) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (probability - relative_error) * len(
            values
        ) - 1


def test_distinct_profile(spark, data_dir):
    sql = f"""SELECT table_name, column_name, count(value), count(DISTINCT value)
              FROM ({load_sql_definition("raw_values")}) GROUP BY ALL"""
    estimated = get_estimated_results(spark, data_dir, "approx_distinct_profile", 2)
    assert_counts_and_close_estimates(estimated, get_exact_results(data_dir, sql, 2))


def test_route_passengers(spark, data_dir):
    sql = f"""SELECT CASE grouping(source, destination) WHEN 0 THEN 'route' WHEN 1 THEN 'source' ELSE 'all' END,
                     coalesce(source, ''), coalesce(destination, ''), count(*), count(DISTINCT passenger_id)
              FROM ({load_sql_definition("gold_fact_bookings")}) WHERE source || destination IS NOT NULL
              GROUP BY ROLLUP (source, destination)"""
    estimated = get_estimated_results(spark, data_dir, "approx_route_passengers", 3)
    assert_counts_and_close_estimates(estimated, get_exact_results(data_dir, sql, 3))


def test_amount_quartiles(spark, data_dir):
    sql = f"""SELECT payment_method, list(amount) FROM ({load_sql_definition("parsed_payments")})
              WHERE payment_method IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    estimated = get_estimated_results(spark, data_dir, "approx_amount_quartiles", 1)
    exact = get_exact_results(data_dir, sql, 1)
    assert estimated.keys() == exact.keys()
    for method, (amounts,) in exact.items():
        count, min_amount, *quartiles, max_amount = estimated[method]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        assert_ranks_within(quartiles, (0.25, 0.5, 0.75), amounts, 0.001)


def test_route_duration_quartiles(spark, data_dir):
    sql = f"""SELECT source, destination, list(duration_hours) FROM ({load_sql_definition("distinct_flights")})
              WHERE route IS NOT NULL AND duration_hours IS NOT NULL GROUP BY ALL"""
    estimated = get_estimated_results(
        spark, data_dir, "approx_route_duration_quartiles", 2
    )
    exact = get_exact_results(data_dir, sql, 2)
    assert estimated.keys() == exact.keys()
    for route, (hours,) in exact.items():
        assert estimated[route][0] == len(hours)
        assert_ranks_within(estimated[route][1:], (0.25, 0.5, 0.75, 0.95), hours, 0.01)


def test_frequent_keys(spark, data_dir):
    bookings = read_rows(data_dir, "bookings")
    counts = Counter(
        (column, row[column])
        for row in bookings
        for column in ("flight_id", "passenger_id")
    )
    row_count = len(bookings)
    expected = [
        (*key, n, row_count)
        for key, n in counts.items()
        if key[1] is not None and 100 * n >= row_count
    ]
    assert_same_rows(QUERIES["approx_frequent_keys"](spark, data_dir), expected)


def test_error_bounds_hold_when_sketches_reach_capacity(spark):
    row_count = 400_000
    df = spark.range(row_count, numPartitions=7).selectExpr(
        "IF(id < 4000, 'just enough', string(id)) AS key",
        "double(id * id) AS value",
        "'' AS blank",
    )
    estimated = {row[:1]: row[1:] for row in distinct_estimates(df).collect()}
    exact = {
        ("key",): (row_count, row_count - 3999),
        ("value",): (row_count, row_count),
        ("blank",): (row_count, 1),
    }
    assert_counts_and_close_estimates(estimated, exact)
    assert_same_rows(
        frequent_values(df, ["key"], 0.01), [("key", "just enough", 4000, row_count)]
    )
    median = (
        estimated_quantiles(df, ["blank"], "value", {"p50": 0.5}, 0.001).first().p50
    )
    assert_ranks_within([median], [0.5], np.arange(row_count, dtype=float) ** 2, 0.001)
