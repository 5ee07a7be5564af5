"""Silver layer: standardize values, mask PII and deduplicate by id.

When the id needs no normalization, deduplication runs first. This avoids cleaning rows that will be dropped
and shuffles raw values, which are shorter than their hashes. Extra columns pass through unchanged.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.errors import MissingInputError
from flightmart.functions.labels import canonical_airline, canonical_status
from flightmart.functions.numbers import parse_amount
from flightmart.functions.privacy import (
    hash_plain,
    mask_email_initial,
    mask_keep_last_four,
    mask_phone_fixed,
)
from flightmart.functions.text import normalize_id, tidy_name
from flightmart.functions.times import clock_duration_hours
from flightmart.operators.dedup import keep_first
from flightmart.operators.joins import merge_summaries
from flightmart.operators.profiling import row_counts
from flightmart.sources.tables import Tables, read_layer, write_tables


def clean_flights(flights: DataFrame, clock_formats: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by normalized flight id, standardize the airline and compute the duration from clock times.

    ``clock_formats`` lists datetime patterns to accept in addition to the 12-hour and 24-hour formats.
    """
    deduped = keep_first(
        flights.withColumn("flight_id", normalize_id(F.col("flight_id"))), "flight_id"
    )
    duration = clock_duration_hours(
        F.col("departure_time"), F.col("arrival_time"), clock_formats
    )
    return deduped.withColumns(
        {
            "airline": canonical_airline(F.col("airline")),
            "calculated_duration_hours": duration,
        }
    )


def mask_bookings(bookings: DataFrame) -> DataFrame:
    """Standardize the status and mask the passport and emergency phone. Supports streaming DataFrames."""
    return bookings.withColumns(
        {
            "status": canonical_status(F.col("status")),
            "passport_number": mask_keep_last_four(F.col("passport_number")),
            "emergency_contact_phone": mask_phone_fixed(
                F.col("emergency_contact_phone")
            ),
        }
    )


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Keep the first row per booking and mask its PII. Status changes in later rows are ignored."""
    return mask_bookings(keep_first(bookings, "booking_id"))


def parse_payments(payments: DataFrame) -> DataFrame:
    """Parse the amount as a number, setting invalid values to null. Supports streaming DataFrames."""
    return payments.withColumn("amount", parse_amount(F.col("amount")))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Keep and parse the first row per payment, even if only a later row has a valid amount."""
    return parse_payments(keep_first(payments, "payment_id"))


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """Keep the first row per passenger, normalize names, hash the national id, and mask the email and phone."""
    return keep_first(passengers, "passenger_id").withColumns(
        {
            "first_name": tidy_name(F.col("first_name")),
            "last_name": tidy_name(F.col("last_name")),
            "email": mask_email_initial(F.col("email")),
            "phone": mask_phone_fixed(F.col("phone")),
            "aadhaar_id": hash_plain(F.col("aadhaar_id")),
        }
    )


CLEANERS = {
    "flights": clean_flights,
    "bookings": clean_bookings,
    "payments": clean_payments,
    "passengers": clean_passengers,
}


def build_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    flights_table: str = "flights",
    clock_formats: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the silver tables from the stored bronze tables and return a row count reconciliation.

    A missing bronze table is skipped with a warning; a missing or empty bronze directory raises an error.
    """
    bronze = read_layer(
        spark, bronze_dir, require_all=False, flights_table=flights_table
    )
    if not bronze:
        raise MissingInputError(f"Folder {bronze_dir} holds no bronze table")
    cleaners = CLEANERS | {
        "flights": partial(clean_flights, clock_formats=clock_formats)
    }
    silver = write_tables(
        spark, {name: cleaners[name](df) for name, df in bronze.items()}, silver_dir
    )
    return reconcile_row_counts(bronze, silver)


def reconcile_row_counts(bronze: Tables, silver: Tables) -> DataFrame:
    """Count the input rows, output rows and removed duplicates for each table."""
    counts = merge_summaries(
        [row_counts(bronze, "rows_in"), row_counts(silver, "rows_out")], ["table_name"]
    )
    return counts.withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out"))
