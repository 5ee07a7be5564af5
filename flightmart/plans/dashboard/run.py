"""Build and publish the dashboard tables from the stored gold layer."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.dashboard import bookings, overview, revenue, routes
from flightmart.plans.dashboard.views import publish_views
from flightmart.plans.layered.gold import FLIGHT_ATTRIBUTES, read_star
from flightmart.plans.layered.kpis import avg_duration
from flightmart.schemas import ROUTE, ROW_ID
from flightmart.sources.scratch import materialize
from flightmart.sources.tables import Tables, read_delivered, write_tables


def dashboard_tables(gold_tables: Tables) -> Tables:
    """Build the table for each dashboard visual, reusing a single join of bookings to payments."""
    flights = gold_tables["dim_flight"]
    facts = gold_tables["fact_bookings"]
    payments = gold_tables["fact_payments"]
    required_cols = (
        ROW_ID,
        "flight_id",
        "passenger_id",
        "status",
        *FLIGHT_ATTRIBUTES,
        "revenue",
    )
    facts_with_revenue = materialize_for_reuse(
        revenue.with_revenue(facts, payments).select(*required_cols)
    )
    sales = materialize_for_reuse(revenue.flight_sales(facts_with_revenue, flights))
    totals = materialize(routes.route_totals(sales))
    return {
        "executive_summary": overview.executive_cards(flights, facts, payments),
        "duration_histogram": overview.duration_bins(flights),
        "duration_by_airline_route": avg_duration(flights, "airline", *ROUTE),
        "airline_scorecard": overview.airline_comparison(flights, sales),
        "route_revenue": routes.rank_routes(totals),
        **routes.pivot_route_matrices(totals),
        "route_passengers": routes.route_passengers(facts),
        "booking_slicer_cube": bookings.slicer_cube(facts_with_revenue),
        "passenger_activity": bookings.activity_per_passenger(
            gold_tables["dim_passenger"], facts_with_revenue
        ),
    }


def build_dashboard(
    spark: SparkSession, gold_dir: str, dashboard_dir: str, data_dir: str | None = None
) -> Tables:
    """Overwrite the dashboard tables from the stored star schema, and publish the views if ``data_dir`` is given."""
    published = write_tables(
        spark, dashboard_tables(read_star(spark, gold_dir)), dashboard_dir
    )
    if data_dir:
        flights, hub_managers = (
            read_delivered(spark, data_dir, name)
            for name in ("flights", "hub_managers")
        )
        published |= publish_views(
            spark, gold_dir, flights, hub_managers, dashboard_dir
        )
    return published
