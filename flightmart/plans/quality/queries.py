"""Profiling and data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.profiling import describe_numeric, describe_table
from flightmart.operators.quantiles import QUARTILES, estimated_quantiles
from flightmart.operators.sketches import frequent_values
from flightmart.plans.audited.flights import audit_flights, fact_flights
from flightmart.plans.layered.silver import parse_payments
from flightmart.plans.quality import deliveries, privacy, profile, side_effects
from flightmart.settings import mask_salt
from flightmart.sources.scratch import materialize
from flightmart.sources.tables import read_delivered, read_sheets

SUSPICIOUS_SHARE = 0.01


def workbook_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook is readable and has the expected sheets and headers."""
    return deliveries.check_workbooks(read_delivered(spark, data_dir, "workbooks"))


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered files and report whether their content changed."""
    return deliveries.find_redelivered_files(
        read_delivered(spark, data_dir, "workbooks")
    )


def duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and duplicate key counts for each raw table."""
    return profile.key_profile(read_sheets(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column."""
    return profile.null_profile(read_sheets(spark, data_dir))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw bookings and payments that reference a missing flight, passenger or booking."""
    return profile.orphan_profile(read_sheets(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count for each raw column."""
    return profile.distinct_profile(read_sheets(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight and passenger ids that appear in at least 1% of bookings, such as open tickets and agency accounts."""
    bookings = read_delivered(spark, data_dir, "bookings")
    return frequent_values(bookings, ["flight_id", "passenger_id"], SUSPICIOUS_SHARE)


def dedup_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns differ in the rows dropped by keep-first deduplication."""
    return profile.dedup_loss_profile(
        read_sheets(spark, data_dir, ["bookings", "payments", "passengers"])
    )


def lost_payment_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid retries that silver drops in favour of a failed first attempt. Their revenue is missing from gold."""
    return side_effects.find_dropped_retries(
        read_delivered(spark, data_dir, "payments")
    )


def booking_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings by retained and latest status to show how stale the cancellation rate is."""
    return side_effects.status_changes(read_delivered(spark, data_dir, "bookings"))


def flight_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile flights and their durations between the clock-time feed and the timestamp feed."""
    feeds = read_sheets(spark, data_dir, ["flights_clock", "flights"])
    return side_effects.feed_agreement(feeds["flights_clock"], feeds["flights"])


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for valid payment amounts, including exact quartiles."""
    return describe_numeric(
        parse_payments(read_delivered(spark, data_dir, "payments")), "amount"
    )


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of valid amounts per payment method, with a rank error of at most 0.01%."""
    payments = parse_payments(read_delivered(spark, data_dir, "payments"))
    return estimated_quantiles(
        payments, ["payment_method"], "amount", QUARTILES, rank_error=0.0001
    )


def describe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for every column of the audited flights."""
    return describe_table(
        materialize(
            fact_flights(audit_flights(read_delivered(spark, data_dir, "flights")))
        )
    )


def flight_id_match_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bookings match a flight once symbols are stripped from the join key on both sides."""
    raw = read_sheets(spark, data_dir, ["bookings", "flights_clock"])
    return deliveries.recover_flight_matches(raw["bookings"], raw["flights_clock"])


def mask_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that silver masking would leave fully exposed or uniquely identifiable."""
    return privacy.mask_exposure(
        read_sheets(spark, data_dir, ["bookings", "passengers"])
    )


def shared_passport_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashed passport numbers used by multiple passenger ids."""
    return privacy.shared_passports(
        read_delivered(spark, data_dir, "bookings"), mask_salt(spark)
    )
