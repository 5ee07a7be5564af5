"""PII audits. Results contain no raw personal data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import sum_or_zero
from flightmart.functions.privacy import (
    hash_salted,
    mask_email_initial,
    mask_keep_last_four,
    mask_phone_fixed,
)
from flightmart.functions.text import is_blank, is_full_match
from flightmart.operators.joins import union_labelled
from flightmart.schemas import ROW_ID
from flightmart.sources.tables import Tables

# Masked silver column -> (table, masking function, regex for the values that the mask leaves fully exposed).
SILVER_MASKS = {
    "passport_number": ("bookings", mask_keep_last_four, "(?s).{4}"),
    "emergency_contact_phone": ("bookings", mask_phone_fixed, "(?s).{4,8}"),
    "email": ("passengers", mask_email_initial, "[^@]?@[^@]*"),
    "phone": ("passengers", mask_phone_fixed, "(?s).{4,8}"),
}


def mask_exposure(raw: Tables) -> DataFrame:
    """Count the values in each masked column that remain fully exposed or uniquely identifiable."""
    return union_labelled(
        {column: _column_exposure(raw, column) for column in SILVER_MASKS},
        "column_name",
    )


def _column_exposure(raw: Tables, column: str) -> DataFrame:
    table_name, mask_fn, exposed_pattern = SILVER_MASKS[column]
    value = F.col(column)
    value_counts = raw[table_name].filter(~is_blank(value)).groupBy(value).count()
    masked_counts = value_counts.groupBy(mask_fn(value)).agg(
        F.sum("count").alias("values"),
        F.count("*").alias("distinct_values"),
        F.sum(F.when(is_full_match(value, exposed_pattern), F.col("count"))).alias(
            "shown"
        ),
    )
    return masked_counts.agg(
        sum_or_zero("values").alias("value_count"),
        sum_or_zero("distinct_values").alias("distinct_raw"),
        F.count("*").alias("distinct_masked"),
        F.count_if(F.col("distinct_values") == 1).alias("singled_out"),
        sum_or_zero("shown").alias("fully_shown"),
    )


def shared_passports(bookings: DataFrame, salt: str) -> DataFrame:
    """Find passports used by multiple passenger ids, identified by their salted hash.

    Distinct counts shuffle on both the passport and the counted value, which spreads hot keys across partitions.
    """
    passport = F.col("passport_number")
    return (
        bookings.filter(F.isnotnull("passenger_id") & ~is_blank(passport))
        .select(
            hash_salted(passport, salt).alias("passport_number_hash"),
            ROW_ID,
            "passenger_id",
            "booking_id",
        )
        .groupBy("passport_number_hash")
        .agg(
            F.count_distinct("passenger_id").alias("passenger_count"),
            F.count_distinct("booking_id").alias("booking_count"),
            F.min(ROW_ID).alias("first_row_id"),
        )
        .filter(F.col("passenger_count") > 1)
    )
