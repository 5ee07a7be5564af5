"""Audited flights: deduplicate, resolve id collisions, repair arrival dates, and flag outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import UNKNOWN, route_label
from flightmart.functions.times import (
    add_days,
    min_valid_day_shift,
    hours_between,
    is_overnight,
)
from flightmart.operators.dedup import (
    COPIES,
    disambiguate_keys,
    drop_exact_duplicates,
    find_key_collisions,
)
from flightmart.operators.outliers import with_outlier_flags
from flightmart.operators.sizing import materialize_for_reuse

# Maximum plausible flight duration, maximum arrival date shift, and the outlier threshold in
# standard deviations from the route's mean duration.
MAX_PLAUSIBLE_HOURS = 8
MAX_REPAIR_DAYS = 3
OUTLIER_DEVIATIONS = 2

INTACT = "ok"
REPAIRED = "repaired"
UNRESOLVED = "unresolved"

# Columns the audit adds to the flights fact table, and columns used only for the log and review reports.
FACT_COLUMNS = (
    "airline_reported_missing",
    "duration_hours",
    "is_overnight",
    "route",
    "route_mean_hours",
    "route_std_hours",
    "duration_anomaly_flag",
)
INTERMEDIATE_COLUMNS = (
    "duration",
    "original_flight_id",
    "reported_arrival",
    "days_added",
    "repair_status",
    COPIES,
)


def reported_hours() -> Column:
    """Return the flight duration in hours, using the timestamps as is."""
    return hours_between(F.col("departure_time"), F.col("arrival_time"))


def plausible_hours() -> Column:
    """Return the flight duration in hours, or null if the timestamps need repair."""
    hours = reported_hours()
    return F.when(hours.between(0, MAX_PLAUSIBLE_HOURS), hours)


def flag_missing_airline(flights: DataFrame) -> DataFrame:
    """Fill missing airlines with ``UNKNOWN`` and flag them; imputing an airline would fabricate data."""
    airline = F.coalesce("airline", F.lit(UNKNOWN))
    return flights.withColumns(
        {"airline": airline, "airline_reported_missing": airline == UNKNOWN}
    )


def repair_arrivals(flights: DataFrame) -> DataFrame:
    """Shift implausible arrivals forward by whole days, and derive the duration and overnight flag.

    If no shift is valid or a timestamp is missing, the maximum shift is still applied, so a nine-hour
    flight shows 81 hours. ``repair_status`` marks those rows as unresolved.
    """
    min_shift = min_valid_day_shift(
        reported_hours(), MAX_PLAUSIBLE_HOURS, MAX_REPAIR_DAYS
    )
    valid_shift = F.col("days_added")
    applied_shift = F.coalesce(valid_shift, F.lit(MAX_REPAIR_DAYS))
    status = (
        F.when(valid_shift == 0, INTACT)
        .when(valid_shift > 0, REPAIRED)
        .otherwise(UNRESOLVED)
    )
    repaired_df = flights.withColumn("days_added", min_shift).withColumns(
        {
            "reported_arrival": F.col("arrival_time"),
            "arrival_time": add_days(F.col("arrival_time"), applied_shift),
            "days_added": applied_shift,
            "repair_status": status,
        }
    )
    overnight_flag = is_overnight(F.col("departure_time"), F.col("arrival_time"))
    return repaired_df.withColumns(
        {"duration_hours": reported_hours(), "is_overnight": overnight_flag}
    )


def standardize(flights: DataFrame) -> DataFrame:
    """Apply the row-level steps: fill missing airlines, repair arrivals and add the route. Supports streaming."""
    repaired_df = repair_arrivals(flag_missing_airline(flights))
    return repaired_df.withColumn(
        "route", route_label(F.col("source"), F.col("destination"))
    )


def distinct_flights(flights: DataFrame) -> DataFrame:
    """Drop exact duplicates and standardize the flights. Takes one shuffle and is sufficient for most KPIs."""
    return standardize(drop_exact_duplicates(flights, note_copies=True))


def flag_route_outliers(flights: DataFrame) -> DataFrame:
    """Add each route's mean and standard deviation and flag duration outliers. Scans ``flights`` twice.

    The data has no scheduled times, so duration outliers are the best available proxy for delays.
    """
    return with_outlier_flags(
        flights, "route", "duration_hours", OUTLIER_DEVIATIONS
    ).withColumnsRenamed(
        {
            "mean": "route_mean_hours",
            "std": "route_std_hours",
            "is_outlier": "duration_anomaly_flag",
        }
    )


def resolve_id_collisions(flights: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Assign new ids to distinct flights that share one, keeping the old id in ``original_flight_id``."""
    return disambiguate_keys(
        flights, "flight_id", collisions_df, original="original_flight_id"
    )


def assign_unique_flight_ids(flights: DataFrame) -> DataFrame:
    """Deduplicate flights and resolve id collisions."""
    deduped_flights = materialize_for_reuse(distinct_flights(flights))
    return resolve_id_collisions(
        deduped_flights, find_key_collisions(deduped_flights, "flight_id")
    )


def audit_flights(flights: DataFrame) -> DataFrame:
    """Apply all cleaning steps, keeping the intermediate columns needed for the anomaly log."""
    return annotate_flights(materialize_for_reuse(distinct_flights(flights)))


def annotate_flights(deduped_flights: DataFrame) -> DataFrame:
    """Flag outliers and resolve id collisions in deduplicated flights. Scans the input several times."""
    return resolve_id_collisions(
        flag_route_outliers(deduped_flights),
        find_key_collisions(deduped_flights, "flight_id"),
    )


def fact_flights(audited_df: DataFrame) -> DataFrame:
    """Select the published fact table columns, excluding the unreliable reported duration."""
    source_columns = [
        name
        for name in audited_df.columns
        if name not in FACT_COLUMNS + INTERMEDIATE_COLUMNS
    ]
    return audited_df.select(*source_columns, *FACT_COLUMNS)
