"""Tables for the dashboard's executive, duration and airline pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.numbers import percent, sum_or_zero
from flightmart.operators.joins import lookup_join, merge_summaries
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.layered.gold import is_long_haul
from flightmart.plans.layered.kpis import cancellation_rate_pct, aggregate_bookings


def executive_cards(
    flights: DataFrame, bookings: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row with total bookings, total valid revenue, mean flight duration and cancellation rate."""
    metrics = merge_summaries(
        [
            aggregate_bookings(bookings),
            payments.agg(sum_or_zero("amount").alias("total_revenue")),
            flights.agg(F.avg("calculated_duration_hours").alias("avg_duration_hours")),
        ]
    )
    cancellation_rate = percent(F.col("cancelled_bookings"), F.col("total_bookings"))
    return metrics.withColumn("cancellation_rate_pct", cancellation_rate).drop(
        "cancelled_bookings"
    )


def duration_bins(flights: DataFrame, width_hours: float = 0.5) -> DataFrame:
    """Count total and long-haul flights per duration bin, omitting empty bins."""
    bin_start = F.floor(F.col("calculated_duration_hours") / width_hours) * float(
        width_hours
    )
    bins = flights.groupBy(bin_start.alias("bin_start")).agg(
        F.count("*").alias("flight_count"),
        F.count_if(is_long_haul()).alias("long_haul_count"),
    )
    return drop_null_rows(bins, "bin_start")


def airline_comparison(flights: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute market share, mean duration, cancellation rate and revenue per airline; see ``flight_sales``."""
    flight_metrics = flights.groupBy("airline").agg(
        F.count("*").alias("flight_count"),
        F.avg("calculated_duration_hours").alias("avg_duration_hours"),
    )
    sales_metrics = sales.groupBy("airline").agg(
        F.sum("total_bookings").alias("total_bookings"),
        cancellation_rate_pct(),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return flight_metrics.join(sales_metrics, "airline", "left").select(
        "airline",
        "flight_count",
        percent(F.col("flight_count"), flights.agg(F.count("*")).scalar()).alias(
            "market_share_pct"
        ),
        "avg_duration_hours",
        F.zeroifnull("total_bookings").alias("total_bookings"),
        "cancellation_rate_pct",
        F.zeroifnull("total_revenue").alias("total_revenue"),
    )


def monthly_trends(deduped_flights: DataFrame) -> DataFrame:
    """Compute flight count, market share and month-over-month change per airline and departure month.

    A previous month without flights counts as 0. The change is null only for the earliest month in the dataset.
    """
    month = F.col("month_start")
    flight_count = F.col("flight_count")
    monthly = materialize_for_reuse(
        drop_null_rows(deduped_flights, "departure_time")
        .groupBy(
            "airline",
            F.trunc(F.col("departure_time").cast("date"), "month").alias("month_start"),
        )
        .agg(F.count("*").alias("flight_count"))
    )
    market_totals = monthly.groupBy(month).agg(
        F.sum(flight_count).alias("market_flights")
    )
    airline_window = Window.partitionBy("airline").orderBy(month)
    has_previous_month = F.lag(month).over(airline_window) == F.add_months(month, -1)
    change = flight_count - F.when(
        has_previous_month, F.lag(flight_count).over(airline_window)
    ).otherwise(0)
    trends = lookup_join(
        monthly, market_totals, "month_start", spread_by=["airline"]
    ).withColumn("change", change)
    return trends.select(
        "airline",
        month,
        flight_count,
        percent(flight_count, F.col("market_flights")).alias("market_share_pct"),
        F.when(month > monthly.agg(F.min(month)).scalar(), F.col("change")).alias(
            "flight_change"
        ),
    )
