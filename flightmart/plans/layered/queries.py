"""Medallion pipeline jobs and queries over a directory of delivered tables.

Jobs that write accept an optional output directory, which defaults to a new one on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.missing import drop_empty_rows, replace_null_tokens
from flightmart.operators.profiling import row_counts
from flightmart.plans.layered import gold, kpis, silver
from flightmart.plans.layered.privacy_gate import publish_redacted_gold
from flightmart.plans.layered.run import run_layers
from flightmart.sources.scratch import output_folder
from flightmart.sources.storage import join_path
from flightmart.sources.tables import read_delivered, read_sheets


def bronze_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bronze null handling to extracted bookings: replace null tokens with null and drop empty rows."""
    return drop_empty_rows(
        replace_null_tokens(read_delivered(spark, data_dir, "bookings"))
    )


def silver_build(
    spark: SparkSession, data_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Write silver using the extracted string-typed tables as bronze, and return a row count reconciliation."""
    return silver.build_silver(
        spark, data_dir, output_folder(spark, "silver", silver_dir), "flights_clock"
    )


def gold_build(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write silver and then gold from the extracted tables, and return the row count of each gold table."""
    root = output_folder(spark, "gold", output_root)
    silver_build(spark, data_dir, join_path(root, "silver"))
    return row_counts(
        gold.build_gold(spark, join_path(root, "silver"), join_path(root, "gold"))
    )


def gold_privacy_gate(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Write the star schema with raw PII redacted, and return the redaction counts for each string column."""
    raw = read_sheets(spark, data_dir, ["bookings", "payments", "passengers"])
    raw["flights"] = read_delivered(spark, data_dir, "flights_clock")
    return publish_redacted_gold(raw, output_folder(spark, "cleared-gold", gold_dir))


def layered_run(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Process the workbooks through bronze, silver and gold, and return the gold KPIs."""
    workbooks = read_delivered(spark, data_dir, "workbooks")
    return gold.kpi_overview(
        run_layers(workbooks, output_folder(spark, "layers", output_root))
    )


def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight in ``flights_clock``, with a standardized id and airline, and its duration."""
    return silver.clean_flights(read_delivered(spark, data_dir, "flights_clock"))


def silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per booking, with a standardized status and masked passport and emergency phone numbers."""
    return silver.clean_bookings(read_delivered(spark, data_dir, "bookings"))


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment, with the amount parsed as a number."""
    return silver.clean_payments(read_delivered(spark, data_dir, "payments"))


def silver_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per passenger, with normalized names and masked PII. Also used as the passenger dimension."""
    return silver.clean_passengers(read_delivered(spark, data_dir, "passengers"))


def gold_dim_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight dimension: airline, route and duration per flight id."""
    return gold.dim_flight(silver_flights(spark, data_dir))


def gold_fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings enriched with flight attributes and the long-haul flag."""
    raw = read_delivered(spark, data_dir, "bookings")
    return gold.fact_bookings(
        silver.clean_bookings(raw), silver_flights(spark, data_dir), raw
    )


def gold_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a flag for whether each counts towards revenue."""
    return gold.fact_payments(silver_payments(spark, data_dir))


def kpi_avg_duration_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean flight duration per airline."""
    return kpis.avg_duration(silver_flights(spark, data_dir), "airline")


def kpi_airline_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights operated per airline, in descending order."""
    return kpis.airline_flights(silver_flights(spark, data_dir))


def kpi_route_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings per directed route."""
    return kpis.route_bookings(_flight_booking_counts(spark, data_dir))


def kpi_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of cancelled bookings per airline."""
    return kpis.cancellation_rate(_flight_booking_counts(spark, data_dir))


def _flight_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.aggregate_bookings_by_flight(
        silver_bookings(spark, data_dir), silver_flights(spark, data_dir)
    )
