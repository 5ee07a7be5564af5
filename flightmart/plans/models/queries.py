"""Queries that train and apply the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.dedup import drop_exact_duplicates
from flightmart.plans.layered.queries import gold_dim_flight
from flightmart.plans.models.cancellations import predict_cancellations
from flightmart.plans.models.durations import predict_durations
from flightmart.sources.tables import read_delivered


def flight_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's duration from its route, airline and departure hour."""
    return predict_durations(
        drop_exact_duplicates(read_delivered(spark, data_dir, "flights"))
    )


def booking_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of every booking, including those with a pending or unknown status."""
    return predict_cancellations(
        read_delivered(spark, data_dir, "bookings"), gold_dim_flight(spark, data_dir)
    )
