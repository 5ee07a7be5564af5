"""Gold layer: a star schema with two dimensions and two fact tables, plus four KPI tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.joins import find_hot_keys, lookup_join, union_labelled
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.layered import kpis
from flightmart.schemas import ROUTE
from flightmart.sources.tables import Tables, read_layer, read_table, write_tables
from flightmart.sources.workbooks import EXTRA_COLUMNS

LONG_HAUL_HOURS = 4.0

STAR_TABLES = ("dim_flight", "dim_passenger", "fact_bookings", "fact_payments")
FLIGHT_ATTRIBUTES = ("airline", "source", "destination", "calculated_duration_hours")
EMERGENCY_CONTACT = ("emergency_contact_name", "emergency_contact_phone")


def is_long_haul() -> Column:
    """Return whether a flight is unusually long for the network, or null if its duration is unknown."""
    return F.col("calculated_duration_hours") > LONG_HAUL_HOURS


def dim_flight(flights: DataFrame) -> DataFrame:
    """Build the flight dimension. Silver is already deduplicated by id, so no shuffle is needed."""
    return flights.select("flight_id", *FLIGHT_ATTRIBUTES)


def flag_long_haul(facts: DataFrame) -> DataFrame:
    """Set ``is_long_haul_anomaly`` to Yes or No, the values the dashboard filters on."""
    return facts.withColumn(
        "is_long_haul_anomaly", F.when(is_long_haul(), "Yes").otherwise("No")
    )


def fact_bookings(
    bookings: DataFrame, flights: DataFrame, raw_bookings: DataFrame | None = None
) -> DataFrame:
    """Enrich cleaned bookings with flight attributes (null if no flight matches) and the long-haul flag.

    If ``bookings`` is not materialized, pass ``raw_bookings`` to detect hot flight ids without cleaning twice.
    """
    hot_keys = (
        None if raw_bookings is None else find_hot_keys(raw_bookings, ["flight_id"])
    )
    return flag_long_haul(
        lookup_join(bookings, dim_flight(flights), "flight_id", hot=hot_keys)
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    """Flag each cleaned payment as valid if its amount is not null. Zero amounts and refunds are valid."""
    return payments.withColumn("is_valid_payment", F.isnotnull("amount"))


def redacted_columns(redact: bool) -> list[str]:
    """Return the emergency contact columns if redacting. Names are unmasked and short phone numbers not fully masked."""
    return list(EMERGENCY_CONTACT) if redact else []


def star_schema(silver: Tables, redact: bool = False) -> Tables:
    """Build the dimension and fact tables. ``redact`` also drops the emergency contact columns.

    Unexpected source columns are not propagated past silver, as they are unmasked and may contain PII.
    """
    excluded_cols = [EXTRA_COLUMNS, *redacted_columns(redact)]
    clean = {name: table.drop(*excluded_cols) for name, table in silver.items()}
    return {
        "dim_flight": dim_flight(clean["flights"]),
        "dim_passenger": clean["passengers"],
        "fact_bookings": fact_bookings(clean["bookings"], clean["flights"]),
        "fact_payments": fact_payments(clean["payments"]),
    }


def kpi_tables(star: Tables) -> Tables:
    """Build the four KPI tables with a single pass over the booking facts."""
    booking_counts = materialize_for_reuse(
        kpis.aggregate_bookings(star["fact_bookings"], "airline", *ROUTE)
    )
    return {
        "kpi_avg_duration_by_airline": kpis.avg_duration(star["dim_flight"], "airline"),
        "kpi_route_traffic": kpis.route_bookings(booking_counts),
        "kpi_airline_distribution": kpis.airline_flights(star["dim_flight"]),
        "kpi_cancellation_rate": kpis.cancellation_rate(booking_counts),
    }


def build_gold(
    spark: SparkSession, silver_dir: str, gold_dir: str, redact: bool = False
) -> Tables:
    """Rebuild and overwrite the eight gold tables from silver. All four silver tables must exist."""
    star = write_tables(
        spark, star_schema(read_layer(spark, silver_dir), redact), gold_dir
    )
    return star | write_tables(spark, kpi_tables(star), gold_dir)


def read_star(spark: SparkSession, gold_dir: str) -> Tables:
    """Read the dimension and fact tables written by the batch or streaming job."""
    return {name: read_table(spark, gold_dir, name) for name in STAR_TABLES}


def kpi_overview(gold: Tables) -> DataFrame:
    """Union all KPI tables in long format: ``kpi``, up to two grouping values, and ``value``."""
    kpi_dfs = {}
    for name, table in gold.items():
        if name.startswith("kpi_"):
            *group_cols, measure = table.columns
            group_1, group_2 = [*map(F.col, group_cols), F.lit("")][:2]
            value = F.col(measure).cast("double")
            kpi_dfs[measure] = table.select(
                group_1.alias("group_1"), group_2.alias("group_2"), value.alias("value")
            )
    return union_labelled(kpi_dfs, "kpi")
