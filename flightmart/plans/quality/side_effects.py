"""Side effects of the layered job's cleaning rules: lost revenue, stale statuses and duration mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import canonical_status
from flightmart.functions.numbers import round_half_even
from flightmart.functions.text import normalize_id
from flightmart.operators.dedup import keep_first
from flightmart.operators.missing import drop_null_rows
from flightmart.plans.audited.flights import UNRESOLVED, repair_arrivals
from flightmart.plans.layered.silver import clean_flights, parse_payments
from flightmart.schemas import ROW_ID


def find_dropped_retries(payments: DataFrame) -> DataFrame:
    """Find payments that have a null amount in silver but a valid amount in a later row for the same booking.

    Returns the first valid retry. A later row for another booking is a different payment that reuses the id.
    """
    retry = F.struct(F.col(ROW_ID).alias("retry_row_id"), "amount", "payment_method")
    attempts = (
        drop_null_rows(parse_payments(payments), "payment_id")
        .groupBy("payment_id", "booking_id")
        .agg(
            F.min(ROW_ID).alias(ROW_ID),
            F.min(F.when(F.isnotnull("amount"), retry)).alias("first_valid"),
        )
    )
    deduped = keep_first(attempts, "payment_id").select(
        ROW_ID, "payment_id", "booking_id", "first_valid.*"
    )
    return deduped.filter(F.col("retry_row_id") > F.col(ROW_ID))


def status_changes(bookings: DataFrame) -> DataFrame:
    """Count bookings by the status retained in silver and the latest status in the raw data.

    A later row counts as an update only if it also has the same flight and passenger.
    """
    histories = (
        drop_null_rows(bookings, "booking_id")
        .groupBy("booking_id", "flight_id", "passenger_id")
        .agg(
            F.min(ROW_ID).alias(ROW_ID),
            F.min_by("status", ROW_ID).alias("kept_status"),
            F.max_by("status", ROW_ID).alias("latest_status"),
        )
    )
    status_cols = [
        canonical_status(F.col(name)).alias(name)
        for name in ("kept_status", "latest_status")
    ]
    return (
        keep_first(histories, "booking_id")
        .groupBy(*status_cols)
        .agg(F.count("*").alias("booking_count"))
    )


def feed_agreement(clock_flights: DataFrame, timestamp_flights: DataFrame) -> DataFrame:
    """Count the flights whose durations match in both feeds to two decimal places, and the rest by mismatch reason.

    Each feed is deduplicated to the first row per normalized id, so the join is one-to-one.
    """
    clock_feed = drop_null_rows(clean_flights(clock_flights), "flight_id").alias(
        "clock"
    )
    normalized = drop_null_rows(
        timestamp_flights.withColumn("flight_id", normalize_id(F.col("flight_id"))),
        "flight_id",
    )
    timestamp_feed = repair_arrivals(keep_first(normalized, "flight_id")).alias(
        "stamped"
    )
    match_status = (
        F.when(F.isnull("stamped.row_id"), "only_in_clock_feed")
        .when(F.isnull("clock.row_id"), "only_in_timestamp_feed")
        .when(F.isnull("calculated_duration_hours"), "clock_unreadable")
        .when(F.col("repair_status") == UNRESOLVED, "timestamps_unresolved")
        .when(
            F.col("calculated_duration_hours")
            == round_half_even(F.col("duration_hours")),
            "agrees",
        )
        .otherwise("differs")
    )
    joined = clock_feed.join(timestamp_feed, "flight_id", "full")
    return joined.groupBy(match_status.alias("verdict")).agg(
        F.count("*").alias("flight_count")
    )
