"""KPIs over the audited tables. Groups with a null key are excluded, and averages ignore nulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import percent, round_half_even, sum_or_zero
from flightmart.operators.joins import lookup_join, merge_summaries
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.ordering import sort_descending, top_rows
from flightmart.operators.profiling import unpivot_metrics
from flightmart.operators.quantiles import exact_quantiles
from flightmart.schemas import ROUTE

# Metrics in the overall duration KPI, mapped to their dashboard labels.
OVERALL_METRICS = {
    "mean": "Average Flight Duration (hrs)",
    "median": "Median Flight Duration (hrs)",
    "shortest": "Min Duration (hrs)",
    "longest": "Max Duration (hrs)",
    "overnight": "Overnight Flights",
    "flights": "Total Flights",
}


def overall_duration(flights: DataFrame) -> DataFrame:
    """Compute duration statistics, including the exact median, and overnight and total flight counts."""
    summary_df = flights.agg(
        F.avg("duration_hours").alias("mean"),
        F.min("duration_hours").alias("shortest"),
        F.max("duration_hours").alias("longest"),
        F.count_if("is_overnight").alias("overnight"),
        F.count("*").alias("flights"),
    )
    metrics_df = merge_summaries(
        [summary_df, exact_quantiles(flights, [], "duration_hours", {"median": 0.5})]
    )
    return unpivot_metrics(
        metrics_df.select(
            *[F.col(name).alias(label) for name, label in OVERALL_METRICS.items()]
        )
    )


def duration_by_airline(flights: DataFrame) -> DataFrame:
    """Compute the mean and count of non-null durations per airline, sorted by count descending."""
    durations_df = flights.groupBy("airline").agg(
        F.avg("duration_hours").alias("avg_duration_hours"),
        F.count("duration_hours").alias("flight_count"),
    )
    return sort_descending(durations_df, "flight_count", "airline")


def route_traffic(flights: DataFrame) -> DataFrame:
    """Compute flight count (non-null ids), mean duration and outlier count per directed route, busiest first."""
    traffic_df = (
        drop_null_rows(flights, *ROUTE)
        .groupBy(*ROUTE, "route")
        .agg(
            F.count("flight_id").alias("flight_count"),
            F.avg("duration_hours").alias("avg_duration_hours"),
            F.count_if("duration_anomaly_flag").alias("anomaly_count"),
        )
    )
    return sort_descending(traffic_df, "flight_count", *ROUTE)


def busiest_routes(traffic_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` rows of ``route_traffic`` with their rank."""
    return top_rows(traffic_df, limit, "flight_count", *ROUTE)


def airline_share(flights: DataFrame) -> DataFrame:
    """Compute each airline's flight count and percentage of all flights (two decimals), in descending order."""
    counts_df = flights.groupBy("airline").agg(F.count("*").alias("flight_count"))
    share = percent(
        F.col("flight_count"), counts_df.agg(F.sum("flight_count")).scalar()
    )
    return sort_descending(
        counts_df.withColumn("pct_of_total", round_half_even(share)),
        "flight_count",
        "airline",
    )


def anomalies_summary(anomaly_log: DataFrame) -> DataFrame:
    """Count anomaly log entries per issue, in descending order."""
    return sort_descending(anomaly_log.groupBy("issue").count(), "count", "issue")


def booking_status(bookings: DataFrame) -> DataFrame:
    """Count bookings per cleaned status, in descending order."""
    counts_df = bookings.groupBy("status").agg(F.count("*").alias("booking_count"))
    return sort_descending(counts_df, "booking_count", "status")


def revenue_by_method(payments: DataFrame) -> DataFrame:
    """Compute the sum, mean and count of valid amounts per payment method. Supports streaming."""
    return (
        drop_null_rows(payments, "payment_method")
        .groupBy("payment_method")
        .agg(
            sum_or_zero("amount").alias("total_revenue"),
            F.avg("amount").alias("avg_amount"),
            F.count("amount").alias("tx_count"),
        )
    )


def bookings_per_flight(bookings: DataFrame) -> DataFrame:
    """Compute ``booking_count`` per referenced flight id, including all statuses and duplicate rows."""
    return (
        drop_null_rows(bookings, "flight_id")
        .groupBy("flight_id")
        .agg(F.count("*").alias("booking_count"))
    )


def load_by_flight(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``booking_count`` to every flight. Bookings that reference a colliding id match no re-keyed flight."""
    joined_df = lookup_join(flights, bookings_per_flight(bookings), "flight_id")
    return joined_df.withColumn("booking_count", F.zeroifnull("booking_count"))
