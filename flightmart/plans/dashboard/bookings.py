"""Views of the booking facts: by slicer, by passenger and by regional manager."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.cube import cube_with_distinct_count
from flightmart.operators.joins import lookup_join
from flightmart.operators.missing import drop_null_rows
from flightmart.plans.layered.gold import is_long_haul
from flightmart.plans.layered.kpis import aggregate_bookings
from flightmart.schemas import ROUTE, ROW_ID

SLICERS = ("airline", "source", "destination", "status")


def slicer_cube(facts: DataFrame, raw_bookings: DataFrame | None = None) -> DataFrame:
    """Aggregate bookings, distinct passengers and revenue for every combination of slicer dimensions.

    ``facts`` are booking facts with ``revenue``. ``rolled_up`` is a bitmask of the dimensions rolled up in a row:
    8 for airline, 4 for source, 2 for destination and 1 for status.

    If ``facts`` is not materialized, pass ``raw_bookings`` to detect skewed passenger keys without joining twice.
    """
    measures = {"total_bookings": F.lit(1), "total_revenue": F.col("revenue")}
    cube = cube_with_distinct_count(
        facts, SLICERS, "passenger_id", measures, [ROW_ID], raw_bookings
    )
    passenger_count = F.col("distinct_count").alias("passenger_count")
    return cube.select(
        "rolled_up", *SLICERS, "total_bookings", passenger_count, "total_revenue"
    )


def activity_per_passenger(passengers: DataFrame, facts: DataFrame) -> DataFrame:
    """Return bookings, cancellations, long-haul trips, spend and most booked airline for each known passenger.

    ``facts`` are booking facts with ``revenue``. Both aggregations combine map-side before the shuffle,
    so a hot key, such as an agency account with millions of bookings, does not cause skew.
    """
    per_airline = aggregate_bookings(
        facts,
        "passenger_id",
        "airline",
        long_haul_bookings=F.count_if(is_long_haul()),
        total_spend=F.sum("revenue"),
    )
    measures = (
        "total_bookings",
        "cancelled_bookings",
        "long_haul_bookings",
        "total_spend",
    )
    sort_key = F.when(
        F.isnotnull("airline"), F.struct(-F.col("total_bookings"), "airline")
    )
    activity = per_airline.groupBy("passenger_id").agg(
        *[F.sum(name).alias(name) for name in measures],
        F.min_by("airline", sort_key).alias("top_airline"),
    )
    passenger_ids = drop_null_rows(passengers.select("passenger_id"), "passenger_id")
    return passenger_ids.join(activity, "passenger_id", "left").withColumns(
        {c: F.zeroifnull(c) for c in measures}
    )


def join_hub_managers(facts: DataFrame, hub_managers: DataFrame) -> DataFrame:
    """Return one row per booking fact and manager of its source or destination hub, excluding PII columns.

    This only selects rows; access control must be enforced by the storage layer.
    """
    managers_by_hub = (
        drop_null_rows(hub_managers, "hub").groupBy("hub").agg(F.collect_set("manager"))
    )
    for hub_col in ROUTE:
        facts = lookup_join(
            facts, managers_by_hub.toDF(hub_col, f"{hub_col}_managers"), hub_col
        )
    managers = F.array_union(
        *[F.coalesce(f"{hub_col}_managers", F.array()) for hub_col in ROUTE]
    )
    return facts.select(
        F.explode(managers).alias("manager"),
        ROW_ID,
        "booking_id",
        "flight_id",
        "status",
        "airline",
        *ROUTE,
    )
