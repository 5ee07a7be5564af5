"""Revenue per booking and per flight, and payment reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import sum_or_zero
from flightmart.operators.dedup import get_rows_after_first
from flightmart.operators.joins import union_all
from flightmart.operators.missing import drop_null_rows
from flightmart.plans.layered.kpis import aggregate_bookings_by_flight
from flightmart.plans.layered.silver import clean_payments, parse_payments

# Reconciliation buckets for payment rows, in order of precedence.
PAYMENT_BUCKETS = (
    "duplicate",
    "invalid_amount",
    "no_booking",
    "no_flight",
    "no_route",
    "routed",
)


def with_revenue(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``revenue`` to cleaned bookings: the sum of valid payments, or null if none. The join is one-to-one."""
    totals = (
        drop_null_rows(payments, "booking_id")
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    return bookings.join(totals, "booking_id", "left")


def flight_sales(bookings_with_revenue: DataFrame, flights: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_revenue`` into booking counts and ``total_revenue`` per booked flight."""
    return aggregate_bookings_by_flight(
        bookings_with_revenue, flights, total_revenue=sum_or_zero("revenue")
    )


def reconcile_payments(
    raw_payments: DataFrame, bookings: DataFrame, flights: DataFrame
) -> DataFrame:
    """Assign each raw payment row to one bucket to explain differences between raw, gold and route revenue.

    Rows are pre-aggregated before each join, first by booking and then by flight, to avoid skewed join keys.
    """

    def sum_by_bucket(df: DataFrame, *keys: str) -> DataFrame:
        agg_exprs = [
            sum_or_zero(name).alias(name) for name in ("payment_rows", "total_amount")
        ]
        return df.groupBy("bucket", *keys).agg(*agg_exprs)

    def join_parent(
        df: DataFrame, parent_df: DataFrame, join_key: str, unmatched_bucket: str
    ) -> DataFrame:
        joined = sum_by_bucket(df, join_key).join(
            parent_df.withColumn("found", F.lit(True)), join_key, "left"
        )
        fallback_bucket = F.when(F.isnull("found"), unmatched_bucket)
        return joined.withColumn("bucket", F.coalesce("bucket", fallback_bucket))

    measures = [F.lit(1).alias("payment_rows"), F.col("amount").alias("total_amount")]
    duplicates = parse_payments(get_rows_after_first(raw_payments, "payment_id"))
    deduped_payments = clean_payments(raw_payments).select(
        F.when(F.isnull("amount"), "invalid_amount").alias("bucket"),
        "booking_id",
        *measures
    )
    by_booking = join_parent(
        deduped_payments,
        bookings.select("booking_id", "flight_id"),
        "booking_id",
        "no_booking",
    )
    by_flight = join_parent(
        by_booking,
        flights.select("flight_id", "source", "destination"),
        "flight_id",
        "no_flight",
    )
    route_bucket = F.when(
        F.isnull("source") | F.isnull("destination"), "no_route"
    ).otherwise("routed")
    all_buckets = raw_payments.sparkSession.tvf.explode(
        F.lit(list(PAYMENT_BUCKETS))
    ).toDF("bucket")
    classified_dfs = [
        duplicates.select(F.lit("duplicate").alias("bucket"), *measures),
        by_flight.withColumn("bucket", F.coalesce("bucket", route_bucket)),
        all_buckets,
    ]
    return sum_by_bucket(union_all(classified_dfs))
