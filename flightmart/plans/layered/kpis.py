"""The four gold KPIs.

The booking KPIs take pre-aggregated counts rather than bookings. Counts are additive, so they can be computed from
the booking fact table, per flight before joining to flights, or per micro-batch of a stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import CANCELLED
from flightmart.functions.numbers import percent
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.ordering import sort_descending
from flightmart.schemas import ROUTE


def aggregate_bookings(
    bookings: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate cleaned bookings by ``keys`` into ``total_bookings``, ``cancelled_bookings`` and any ``extra_aggs``."""
    return bookings.groupBy(*keys).agg(
        F.count("*").alias("total_bookings"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_bookings"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def aggregate_bookings_by_flight(
    bookings: DataFrame, flights: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Return each booked flight with its booking counts. Aggregating before the join avoids skew from hot flights."""
    return aggregate_bookings(bookings, "flight_id", **extra_aggs).join(
        flights, "flight_id"
    )


def avg_duration(flights: DataFrame, *keys: str) -> DataFrame:
    """Return the mean flight duration per combination of non-null keys."""
    grouped = drop_null_rows(flights, *keys).groupBy(*keys)
    return grouped.agg(F.avg("calculated_duration_hours").alias("avg_duration_hours"))


def airline_flights(flights: DataFrame) -> DataFrame:
    """Count the flights operated per airline, in descending order."""
    counts = flights.groupBy("airline").agg(
        F.count("*").alias("total_flights_operated")
    )
    return sort_descending(counts, "total_flights_operated", "airline")


def route_bookings(booking_counts: DataFrame) -> DataFrame:
    """Return total bookings of any status per directed route."""
    return (
        drop_null_rows(booking_counts, *ROUTE)
        .groupBy(*ROUTE)
        .agg(F.sum("total_bookings").alias("total_bookings"))
    )


def cancellation_rate_pct() -> Column:
    """Aggregate booking counts into the percentage of cancelled bookings, or null if there are no bookings."""
    return percent(F.sum("cancelled_bookings"), F.sum("total_bookings")).alias(
        "cancellation_rate_pct"
    )


def cancellation_rate(booking_counts: DataFrame) -> DataFrame:
    """Return the percentage of cancelled bookings for each airline with bookings."""
    return (
        drop_null_rows(booking_counts, "airline")
        .groupBy("airline")
        .agg(cancellation_rate_pct())
    )
