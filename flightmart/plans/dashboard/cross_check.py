"""Reconciliation of the audited KPIs against the same measures from the gold layer.

The two pipelines apply different cleaning rules, so their results are not expected to match. This report surfaces
the discrepancies before dashboard users run into them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import normalize_label, route_label
from flightmart.operators.joins import merge_summaries, union_labelled
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.profiling import unpivot_metrics
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.audited import kpis, records
from flightmart.plans.audited.flights import distinct_flights
from flightmart.schemas import ROUTE
from flightmart.sources.tables import Tables

# Half a unit in the last decimal place displayed on the dashboard.
TOLERANCE = 0.005

COMPARED_KPIS = (
    "airline_distribution",
    "route_traffic",
    "booking_status",
    "revenue_by_payment_method",
    "overall_duration",
)
MEAN_DURATION = kpis.OVERALL_METRICS["mean"]

# (source table, grouping key, value to sum)
Measure = tuple[DataFrame, Column | str, Column | str]


def compare_kpis(
    audited_kpis: Tables, gold_tables: Tables, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per ``measure`` and ``group_key`` in either input, with both values and a ``verdict``.

    Group keys are trimmed and uppercased before comparison, because labels are standardized in ``gold_tables`` but
    not in ``audited_kpis``. Null keys are dropped. The verdict is ``missing`` if either value is null, ``agrees``
    if the absolute difference is less than ``tolerance``, and ``differs`` otherwise.
    """
    summaries = [
        _aggregate_measures(_audited_measures(audited_kpis), "audited_value"),
        _aggregate_measures(_gold_measures(gold_tables), "gold_value"),
    ]
    abs_diff = F.abs(F.col("audited_value") - F.col("gold_value"))
    verdict = (
        F.when(abs_diff.isNull(), "missing")
        .when(abs_diff < tolerance, "agrees")
        .otherwise("differs")
    )
    return merge_summaries(summaries, ["measure", "group_key"]).withColumn(
        "verdict", verdict
    )


def compute_kpis_from_raw(raw: Tables) -> Tables:
    """Compute the audited KPIs for comparison directly from raw tables, without a masking salt or blocking checks.

    Medians and outliers are not compared, so the extra passes over the flights are skipped.
    """
    flights = materialize_for_reuse(
        distinct_flights(raw["flights"]).select(
            "flight_id", "airline", *ROUTE, "route", "duration_hours"
        )
    )
    return {
        "airline_distribution": kpis.airline_share(flights),
        "route_traffic": kpis.route_traffic(
            flights.withColumn("duration_anomaly_flag", F.lit(False))
        ),
        "booking_status": kpis.booking_status(
            records.flag_missing_status(raw["bookings"])
        ),
        "revenue_by_payment_method": kpis.revenue_by_method(
            records.fact_payments(raw["payments"])
        ),
        "overall_duration": unpivot_metrics(
            flights.agg(F.avg("duration_hours").alias(MEAN_DURATION))
        ),
    }


def _audited_measures(audited_kpis: Tables) -> dict[str, Measure]:
    airlines, routes, statuses, methods, durations = (
        audited_kpis[name] for name in COMPARED_KPIS
    )
    return {
        "flights_by_airline": (airlines, "airline", "flight_count"),
        "flights_by_route": (routes, "route", "flight_count"),
        "bookings_by_status": (statuses, "status", "booking_count"),
        "revenue_by_method": (methods, "payment_method", "total_revenue"),
        "avg_duration_hours": (
            durations.filter(F.col("metric") == MEAN_DURATION),
            F.lit(""),
            "value",
        ),
    }


def _gold_measures(gold_tables: Tables) -> dict[str, Measure]:
    flights = gold_tables["dim_flight"]
    return {
        "flights_by_airline": (flights, "airline", F.lit(1)),
        "flights_by_route": (flights, route_label(*map(F.col, ROUTE)), F.lit(1)),
        "bookings_by_status": (gold_tables["fact_bookings"], "status", F.lit(1)),
        "revenue_by_method": (
            gold_tables["fact_payments"],
            "payment_method",
            F.zeroifnull("amount"),
        ),
        "avg_duration_hours": (
            flights.agg(F.avg("calculated_duration_hours").alias("mean")),
            F.lit(""),
            "mean",
        ),
    }


def _aggregate_measures(measures: dict[str, Measure], value_col: str) -> DataFrame:
    """Sum each measure by normalized key, pre-aggregating by raw key to normalize once per key instead of per row."""
    by_raw_key = {
        name: df.groupBy(group_key)
        .agg(F.sum(value).cast("double"))
        .toDF("group_key", value_col)
        for name, (df, group_key, value) in measures.items()
    }
    normalized = union_labelled(by_raw_key, "measure").withColumn(
        "group_key", normalize_label(F.col("group_key"))
    )
    return (
        drop_null_rows(normalized, "group_key")
        .groupBy("measure", "group_key")
        .agg(F.sum(value_col).alias(value_col))
    )
