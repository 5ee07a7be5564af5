"""Audited bookings, payments and passengers: flag missing or invalid values and mask PII."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import INVALID, UNKNOWN
from flightmart.functions.numbers import parse_amount
from flightmart.functions.privacy import hash_salted, mask_email_ends, mask_phone_middle
from flightmart.operators.dedup import keep_first, get_rows_after_first

NATIONAL_ID_LENGTH = 12


def status_is_missing() -> Column:
    """Return whether a raw booking's status is null or exactly ``INVALID``."""
    return F.isnull("status") | (F.col("status") == INVALID)


def national_id_length() -> Column:
    """Return the length of a raw passenger's national id, or 0 if it is null."""
    return F.coalesce(F.length("aadhaar_id"), F.lit(0))


def flag_missing_status(bookings: DataFrame) -> DataFrame:
    """Set missing or invalid statuses to ``UNKNOWN`` and flag them. The rows' foreign keys are still usable."""
    is_missing = status_is_missing()
    return bookings.withColumns(
        {
            "status": F.when(is_missing, UNKNOWN).otherwise(F.col("status")),
            "status_reported_missing": is_missing,
        }
    )


def dim_bookings(bookings: DataFrame, salt: str) -> DataFrame:
    """Return all booking rows, hashing the passport number and dropping the emergency contact, which no KPI needs."""
    return (
        flag_missing_status(bookings)
        .withColumn("passport_number_hash", hash_salted(F.col("passport_number"), salt))
        .drop("passport_number", "emergency_contact_name", "emergency_contact_phone")
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    """Return all payment rows with numeric amounts, flagging invalid amounts that cannot count as revenue."""
    parsed_df = payments.withColumn("amount", parse_amount(F.col("amount")))
    return parsed_df.withColumn("amount_reported_invalid", F.isnull("amount"))


def canonical_passengers(passengers: DataFrame) -> DataFrame:
    """Return the first raw row for each passenger id."""
    return keep_first(passengers, "passenger_id")


def passenger_conflicts(passengers: DataFrame) -> DataFrame:
    """Return the raw rows after the first per passenger id. They cannot be merged reliably and need manual review."""
    return get_rows_after_first(passengers, "passenger_id")


def mask_passengers(passengers: DataFrame, salt: str) -> DataFrame:
    """Hash the national id, mask the email and phone, and drop the original columns."""
    return passengers.withColumns(
        {
            "aadhaar_id_hash": hash_salted(F.col("aadhaar_id"), salt),
            "email_masked": mask_email_ends(F.col("email")),
            "phone_masked": mask_phone_middle(F.col("phone")),
        }
    ).drop("aadhaar_id", "email", "phone")


def dim_passengers(canonical_df: DataFrame, salt: str) -> DataFrame:
    """Build the passenger dimension: fill null last names, flag invalid national ids, and apply masking."""
    validated_df = canonical_df.withColumns(
        {
            "last_name": F.coalesce("last_name", F.lit(UNKNOWN)),
            "aadhaar_invalid_format": national_id_length() != NATIONAL_ID_LENGTH,
        }
    )
    return mask_passengers(validated_df, salt)
