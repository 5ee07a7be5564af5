"""Dashboard queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.profiling import row_counts
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.audited.flights import distinct_flights
from flightmart.plans.dashboard import (
    bookings,
    cross_check,
    overview,
    revenue,
    routes,
    views,
)
from flightmart.plans.dashboard.run import build_dashboard
from flightmart.plans.layered.gold import EMERGENCY_CONTACT, fact_bookings
from flightmart.plans.layered.kpis import avg_duration
from flightmart.plans.layered.queries import (
    gold_build,
    gold_dim_flight,
    gold_fact_bookings,
    silver_bookings,
    silver_passengers,
    silver_payments,
)
from flightmart.schemas import ROUTE
from flightmart.sources.scratch import materialize, output_folder
from flightmart.sources.storage import join_path
from flightmart.sources.tables import (
    read_delivered,
    read_sheets,
    write_table,
    write_tables,
)


def dashboard_build(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the silver, gold and dashboard tables, and return the row count of each dashboard table."""
    root = output_folder(spark, "dashboard", output_root)
    gold_build(spark, data_dir, root)
    return row_counts(
        build_dashboard(
            spark, join_path(root, "gold"), join_path(root, "dashboard"), data_dir
        )
    )


def dashboard_views_publish(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the booking facts, manager views, outlier scatter and airline trends; return row counts per view slice."""
    root = output_folder(spark, "views", output_root)
    flights, managers = (
        read_delivered(spark, data_dir, name) for name in ("flights", "hub_managers")
    )
    write_table(
        gold_fact_bookings(spark, data_dir).drop(*EMERGENCY_CONTACT),
        join_path(root, "gold"),
        "fact_bookings",
    )
    published = views.publish_views(
        spark, join_path(root, "gold"), flights, managers, join_path(root, "dashboard")
    )
    return views.views_manifest(published, managers)


def kpi_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the audited KPIs with the same measures from the gold layer."""
    # The fact tables have the same rows as silver, and no compared measure needs their extra columns.
    gold_tables = {
        "dim_flight": materialize_for_reuse(gold_dim_flight(spark, data_dir)),
        "fact_bookings": silver_bookings(spark, data_dir),
        "fact_payments": silver_payments(spark, data_dir),
    }
    raw = read_sheets(spark, data_dir, ["flights", "bookings", "payments"])
    return cross_check.compare_kpis(cross_check.compute_kpis_from_raw(raw), gold_tables)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cards: total bookings, revenue, mean flight duration and cancellation rate."""
    return overview.executive_cards(
        gold_dim_flight(spark, data_dir),
        silver_bookings(spark, data_dir),
        silver_payments(spark, data_dir),
    )


def duration_by_airline_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean flight duration per airline and directed route."""
    return avg_duration(gold_dim_flight(spark, data_dir), "airline", *ROUTE)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and long-haul flights per half-hour duration bin."""
    return overview.duration_bins(gold_dim_flight(spark, data_dir))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market share, mean duration, cancellation rate and revenue per airline."""
    flights = materialize_for_reuse(gold_dim_flight(spark, data_dir))
    sales = revenue.flight_sales(_bookings_with_revenue(spark, data_dir), flights)
    return overview.airline_comparison(flights, sales)


def airline_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flight counts per airline, with market share and month-over-month change."""
    return overview.monthly_trends(
        distinct_flights(read_delivered(spark, data_dir, "flights"))
    )


def route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by bookings and by revenue."""
    return routes.rank_routes(_route_totals(spark, data_dir))


def route_matrix(
    spark: SparkSession, data_dir: str, matrix_dir: str | None = None
) -> DataFrame:
    """Write the source-by-destination matrices of bookings and revenue, and return them in long format."""
    totals = materialize(_route_totals(spark, data_dir))
    write_tables(
        spark,
        routes.pivot_route_matrices(totals),
        output_folder(spark, "matrix", matrix_dir),
    )
    return routes.matrix_cells(totals)


def approx_route_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct passenger counts per route, per departure airport and overall."""
    return routes.route_passengers(gold_fact_bookings(spark, data_dir))


def hub_scoped_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking facts departing from or arriving at each regional manager's hubs."""
    managers = read_delivered(spark, data_dir, "hub_managers")
    return bookings.join_hub_managers(gold_fact_bookings(spark, data_dir), managers)


def booking_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings, passengers and revenue for every combination of airline, source, destination and status."""
    return bookings.slicer_cube(
        _facts_with_revenue(spark, data_dir),
        read_delivered(spark, data_dir, "bookings"),
    )


def passenger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, cancellations, long-haul trips, spend and most booked airline per passenger."""
    return bookings.activity_per_passenger(
        silver_passengers(spark, data_dir), _facts_with_revenue(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all payment rows by reconciliation bucket, from duplicates to revenue attributed to a route."""
    payments = read_delivered(spark, data_dir, "payments")
    return revenue.reconcile_payments(
        payments, silver_bookings(spark, data_dir), gold_dim_flight(spark, data_dir)
    )


def _bookings_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.with_revenue(
        silver_bookings(spark, data_dir), silver_payments(spark, data_dir)
    )


def _route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = revenue.flight_sales(
        _bookings_with_revenue(spark, data_dir), gold_dim_flight(spark, data_dir)
    )
    return routes.route_totals(sales)


def _facts_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_bookings = read_delivered(spark, data_dir, "bookings")
    return fact_bookings(
        _bookings_with_revenue(spark, data_dir),
        gold_dim_flight(spark, data_dir),
        raw_bookings,
    )
