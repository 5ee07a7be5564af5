"""Test model accuracy on held-out data and check for data leakage."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from flightmart.plans.models.queries import (
    booking_cancellation_model,
    flight_duration_model,
)
from flightmart.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, create_duckdb_connection
from tests.odd_data import write_tables

DURATIONS_SQL = f"""SELECT row_id, [source, destination]::VARCHAR, CASE WHEN repair_status = 'ok' THEN duration_hours END
                FROM ({load_sql_definition("distinct_flights")}) WHERE route IS NOT NULL"""
OUTCOMES_SQL = f"""SELECT row_id, airline,
                      CASE upper(regexp_replace(raw.status, ({load_sql_definition("padding")}), '', 'g'))
                          WHEN 'CANCELLED' THEN 1 WHEN 'CONFIRMED' THEN 0 END
               FROM ({load_sql_definition("gold_fact_bookings")}) JOIN bookings raw USING (row_id)"""
MODELS = {
    "durations": (flight_duration_model, DURATIONS_SQL, "actual_hours", 8),
    "cancellations": (booking_cancellation_model, OUTCOMES_SQL, "label", 1),
}


def check_rows_and_get_error_ratio(spark, data_dir, model) -> float:
    """Validate the output rows and return the ratio of the model's test MSE to a group-mean baseline's."""
    query, sql, label_col, upper_bound = MODELS[model]
    examples = create_duckdb_connection(data_dir).execute(sql).fetchall()
    splits = {
        row_id: "unlabeled" if y is None else "train" if row_id % 7 else "test"
        for row_id, _, y in examples
    }
    result = query(spark, data_dir).collect()
    assert_same_rows(
        [(r.row_id, r.split, r[label_col]) for r in result],
        [(row_id, splits[row_id], y) for row_id, _, y in examples],
    )
    predictions = {row.row_id: row[-1] for row in result}
    assert all(0 <= prediction <= upper_bound for prediction in predictions.values())

    train_labels = defaultdict(list)
    for row_id, group, y in examples:
        if splits[row_id] == "train":
            for key in {group, None}:
                train_labels[key].append(y)
    group_means = {group: fmean(values) for group, values in train_labels.items()}
    test_examples = [example for example in examples if splits[example[0]] == "test"]
    baseline_mse = fmean(
        (group_means.get(group, group_means[None]) - y) ** 2
        for _, group, y in test_examples
    )
    return (
        fmean((predictions[row_id] - y) ** 2 for row_id, _, y in test_examples)
        / baseline_mse
    )


def test_duration_model_beats_route_mean_baseline(spark, sample_dir):
    assert check_rows_and_get_error_ratio(spark, sample_dir, "durations") < 1


def test_cancellation_model_matches_airline_rate_baseline(spark, sample_dir):
    assert check_rows_and_get_error_ratio(spark, sample_dir, "cancellations") < 1.01


@pytest.mark.parametrize("model", MODELS)
def test_models_do_not_overfit_noise(spark, odd_dir, as_if_large, model):
    assert check_rows_and_get_error_ratio(spark, odd_dir, model) < 1.03


def test_duration_model_ignores_held_out_rows_and_falls_back_to_reverse_route(
    spark, tmp_path
):
    rng = random.Random(5)
    start = datetime(2025, 1, 1)

    def make_flight(row_id, source, destination, hours):
        return (
            row_id,
            f"F{row_id}",
            "Aero",
            source,
            destination,
            start,
            start + timedelta(hours=hours),
            None,
        )

    base_hours = {"B": 1, "C": 4}
    flights = [
        make_flight(
            n,
            "A",
            destination,
            base_hours[destination] + rng.random() / 50 if n % 7 else 7.5,
        )
        for n, destination in enumerate("BC" * 100)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "flights": [
                *flights,
                make_flight(700, "C", "A", 7.5),
                make_flight(707, "X", "Y", 7.5),
            ]
        },
    )
    predictions = {
        row.row_id: row.predicted_hours
        for row in flight_duration_model(spark, data_dir).collect()
    }
    assert [predictions[row_id] for row_id in (14, 21, 700, 707)] == pytest.approx(
        [1, 4, 4, 2.5], abs=0.05
    )


def test_cancellation_model_ignores_held_out_rows(spark, tmp_path):
    def get_status(row_id):
        return ("CONFIRMED", "CANCELLED")[(row_id % 2) ^ (row_id % 7 == 0)]

    tables = {
        "flights_clock": [
            (n, f"F{n}", f"Line {n}", None, None, None, None, None) for n in range(2)
        ],
        "bookings": [
            (n, f"B{n}", f"F{n % 2}", None, get_status(n), None, None, None)
            for n in range(7000)
        ],
    }
    scored_df = booking_cancellation_model(spark, write_tables(tmp_path, tables))
    predictions = {row.row_id: row.cancel_probability for row in scored_df.collect()}
    assert predictions[14] < 0.05 and predictions[21] > 0.95
