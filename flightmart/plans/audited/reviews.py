"""Reports and baselines for manual review of anomalous flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.times import elapsed_seconds, seconds_between
from flightmart.operators.dedup import find_key_collisions
from flightmart.operators.outliers import sigma_clipped_baselines
from flightmart.operators.quantiles import QUARTILES, estimated_quantiles
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.audited.flights import INTACT, flag_route_outliers
from flightmart.plans.audited.kpis import load_by_flight
from flightmart.schemas import ROUTE, ROW_ID

CLIPPING_DEVIATIONS = 3


def id_collisions(deduped_flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """List distinct flights that share an id, their new ids, and the number of bookings orphaned by re-keying."""
    collisions_df = find_key_collisions(
        materialize_for_reuse(deduped_flights.select(ROW_ID, "flight_id")), "flight_id"
    )
    original_ids_df = materialize_for_reuse(
        collisions_df.withColumnRenamed("original_key", "flight_id")
    )
    return load_by_flight(original_ids_df, bookings).select(
        ROW_ID,
        F.col("flight_id").alias("original_flight_id"),
        F.col("new_key").alias("flight_id"),
        F.col("rows_sharing_key").alias("flights_sharing_id"),
        F.col("booking_count").alias("stranded_bookings"),
    )


def arrival_repairs(deduped_flights: DataFrame) -> DataFrame:
    """List flights with implausible timestamps, showing the original and shifted arrival and the repair status."""
    return deduped_flights.filter(F.col("repair_status") != INTACT).select(
        ROW_ID,
        "flight_id",
        "departure_time",
        "reported_arrival",
        "arrival_time",
        "days_added",
        "duration_hours",
        "repair_status",
    )


def duration_outliers(deduped_flights: DataFrame) -> DataFrame:
    """List flights whose duration is an outlier for their route, with their z-scores."""
    flagged_df = flag_route_outliers(
        materialize_for_reuse(
            deduped_flights.select(ROW_ID, "flight_id", "route", "duration_hours")
        )
    )
    z_score = F.try_divide(
        F.col("duration_hours") - F.col("route_mean_hours"), F.col("route_std_hours")
    )
    return (
        flagged_df.filter("duration_anomaly_flag")
        .drop("duration_anomaly_flag")
        .withColumn("z_score", z_score)
    )


def clipped_route_baselines(deduped_flights: DataFrame) -> DataFrame:
    """Compute sigma-clipped duration baselines per route, so an 80-hour outlier cannot mask real delays."""
    baselines_df = sigma_clipped_baselines(
        deduped_flights, ROUTE, "duration_hours", CLIPPING_DEVIATIONS
    )
    return baselines_df.withColumnsRenamed(
        {"passes": "rounds", "mean": "mean_hours", "std": "std_hours"}
    )


def route_duration_quartiles(deduped_flights: DataFrame) -> DataFrame:
    """Estimate the duration quartiles and 95th percentile per route, with at most 0.1% rank error."""
    levels = {**QUARTILES, "p95": 0.95}
    return estimated_quantiles(
        deduped_flights, ROUTE, "duration_hours", levels, rank_error=0.001
    ).drop("min", "max")


def compare_reported_durations(deduped_flights: DataFrame) -> DataFrame:
    """Reconcile reported and recomputed durations, counting the outcomes per airline."""
    reported_seconds = elapsed_seconds(F.col("duration"))
    recomputed_seconds = seconds_between(F.col("departure_time"), F.col("arrival_time"))
    match_status = (
        F.when(recomputed_seconds.isNull(), "no_times")
        .when(reported_seconds.isNull(), "unreadable")
        .when(F.abs(reported_seconds - recomputed_seconds) < 0.5, "agrees")
        .otherwise("differs")
    )
    return deduped_flights.groupBy("airline", match_status.alias("verdict")).agg(
        F.count("*").alias("flight_count")
    )
