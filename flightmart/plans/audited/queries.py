"""Entry points that run the audited job and build its tables from a directory of source tables.

Jobs that write take an optional output root, defaulting to a new directory on shared storage. Jobs that
hash PII require the masking salt; see ``flightmart.settings``.
"""

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import run_concurrently
from flightmart.operators.dedup import disambiguate_first_rows
from flightmart.operators.ordering import sort_descending, preview
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.audited import (
    anomalies,
    flights,
    gates,
    kpis,
    records,
    reviews,
    run,
)
from flightmart.schemas import ROUTE, ROW_ID
from flightmart.settings import mask_salt
from flightmart.sources.scratch import materialize, output_folder
from flightmart.sources.tables import (
    Tables,
    read_delivered,
    read_layer,
    read_sheets,
    write_tables,
)


def audited_run(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the full audit on the four extracted tables and return its summary."""
    return run.run_audit(
        read_layer(spark, data_dir), output_folder(spark, "audit", output_root)
    ).summary()


def audited_run_from_workbooks(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the full audit on the complete workbooks and return its output manifest."""
    workbooks = read_delivered(spark, data_dir, "workbooks")
    return run.run_audit_on_workbooks(
        workbooks, output_folder(spark, "audit", output_root)
    ).manifest()


def workbook_ingest_typed(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest the complete workbooks into four typed tables, report rejected files, and return the flights."""
    output_dir = output_folder(spark, "typed", output_root)
    ingested_tables = run.ingest_valid_workbooks(
        read_delivered(spark, data_dir, "workbooks"), output_dir
    )
    return write_tables(spark, ingested_tables, output_dir)["flights"].drop(ROW_ID)


def audited_flights(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean the flights, run the quality checks, export the anomalies, and return the fact table."""
    raw_df = read_delivered(spark, data_dir, "flights")
    audited_df = materialize(flights.audit_flights(raw_df))
    run_concurrently(
        spark,
        lambda: gates.report_checks(gates.count_violations(audited_df)),
        lambda: _export(
            spark,
            {"flight_anomalies": anomalies.flight_findings(raw_df, audited_df)},
            output_root,
        ),
    )
    return flights.fact_flights(audited_df)


def audited_bookings(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return all bookings with missing statuses flagged and logged, passports hashed and no emergency contacts."""
    raw_df = read_delivered(spark, data_dir, "bookings")
    salt = mask_salt(spark)
    _export(
        spark, {"booking_anomalies": anomalies.status_findings(raw_df)}, output_root
    )
    return records.dim_bookings(raw_df, salt)


def audited_payments(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return all payments, flagging and logging invalid amounts that cannot count as revenue."""
    raw_df = read_delivered(spark, data_dir, "payments")
    _export(
        spark, {"payment_anomalies": anomalies.amount_findings(raw_df)}, output_root
    )
    return records.fact_payments(raw_df)


def audited_passengers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return one masked row per passenger id. Quarantine later rows, and log them and invalid national ids."""
    raw_df = read_delivered(spark, data_dir, "passengers")
    salt = mask_salt(spark)
    canonical_df = materialize_for_reuse(records.canonical_passengers(raw_df))
    conflicts_df = materialize_for_reuse(records.passenger_conflicts(raw_df))
    findings_df = anomalies.passenger_findings(canonical_df, conflicts_df)
    _export(
        spark,
        {"passenger_anomalies": findings_df, run.CONFLICTS_TABLE: conflicts_df},
        output_root,
    )
    return records.dim_passengers(canonical_df, salt)


def passenger_conflicts_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export and return the unmasked passenger rows that reuse an earlier row's id."""
    conflicts_df = materialize_for_reuse(
        records.passenger_conflicts(read_delivered(spark, data_dir, "passengers"))
    )
    _export(spark, {run.CONFLICTS_TABLE: conflicts_df}, output_root)
    return conflicts_df


def anomaly_log(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export and return the log of all cleaning decisions across the four tables."""
    log_df = materialize(_build_anomaly_log(spark, data_dir))
    _export(spark, {run.LOG_TABLE: log_df}, output_root)
    return log_df


def flight_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two blocking quality checks on the flights, before and after cleaning."""
    return gates.checks_before_and_after(read_delivered(spark, data_dir, "flights"))


def flight_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct flights that share an id, their new ids, and the number of bookings orphaned by re-keying."""
    return reviews.id_collisions(
        _load_distinct_flights(spark, data_dir),
        read_delivered(spark, data_dir, "bookings"),
    )


def arrival_repair_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights with implausible timestamps and whether shifting the arrival date repaired them."""
    return reviews.arrival_repairs(_load_distinct_flights(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights whose duration is an outlier for their route."""
    return reviews.duration_outliers(_load_distinct_flights(spark, data_dir))


def route_outliers_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust duration baselines per route by sigma clipping until no outliers remain."""
    return reviews.clipped_route_baselines(_load_distinct_flights(spark, data_dir))


def approx_route_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duration quartiles and 95th percentile per route."""
    return reviews.route_duration_quartiles(_load_distinct_flights(spark, data_dir))


def reported_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and recomputed durations, counting the outcomes per airline."""
    return reviews.compare_reported_durations(_load_distinct_flights(spark, data_dir))


def preview_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned flights in source order as a deterministic spot check."""
    time_columns = ["departure_time", "arrival_time", "duration_hours", "is_overnight"]
    deduped_flights = _load_distinct_flights(spark, data_dir)
    preview_df = materialize(
        preview(deduped_flights, ["flight_id", "airline", *ROUTE, *time_columns])
    )
    return disambiguate_first_rows(preview_df, deduped_flights, "flight_id").orderBy(
        ROW_ID
    )


def preview_masked_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five published passengers in source order to spot-check PII masking."""
    masked_columns = ["email_masked", "phone_masked", "aadhaar_id_hash"]
    canonical_df = records.canonical_passengers(
        read_delivered(spark, data_dir, "passengers")
    )
    masked_df = records.dim_passengers(canonical_df, mask_salt(spark))
    return preview(
        masked_df, ["passenger_id", "first_name", "last_name", *masked_columns]
    )


def kpi_overall_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall duration statistics, plus overnight and total flight counts."""
    durations_df = _load_distinct_flights(spark, data_dir).select(
        "duration_hours", "is_overnight"
    )
    return kpis.overall_duration(materialize_for_reuse(durations_df))


def kpi_duration_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean repaired duration and the count of flights with a duration per airline."""
    return kpis.duration_by_airline(_load_distinct_flights(spark, data_dir))


def kpi_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count, mean duration and outlier count per directed route, busiest first."""
    route_durations_df = _load_distinct_flights(spark, data_dir).select(
        ROW_ID, "flight_id", *ROUTE, "route", "duration_hours"
    )
    return kpis.route_traffic(
        flights.flag_route_outliers(materialize_for_reuse(route_durations_df))
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest directed routes."""
    return kpis.busiest_routes(kpi_route_traffic(spark, data_dir))


def kpi_airline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's flight count and percentage of all flights."""
    return kpis.airline_share(_load_distinct_flights(spark, data_dir))


def kpi_anomalies_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomaly log entries per issue."""
    return sort_descending(
        anomalies.issue_counts(read_sheets(spark, data_dir)), "count", "issue"
    )


def kpi_booking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per cleaned status."""
    return kpis.booking_status(
        records.flag_missing_status(read_delivered(spark, data_dir, "bookings"))
    )


def kpi_revenue_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, mean amount and valid transaction count per payment method."""
    return kpis.revenue_by_method(
        records.fact_payments(read_delivered(spark, data_dir, "payments"))
    )


def kpi_load_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned flight with its booking count."""
    clean_flights = materialize_for_reuse(
        flights.fact_flights(
            flights.audit_flights(read_delivered(spark, data_dir, "flights"))
        )
    )
    return kpis.load_by_flight(
        clean_flights, read_delivered(spark, data_dir, "bookings")
    )


def _export(spark: SparkSession, tables: Tables, output_root: str | None) -> None:
    run.export_for_governance(spark, tables, output_folder(spark, "audit", output_root))


def _load_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.distinct_flights(read_delivered(spark, data_dir, "flights"))


def _build_anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_tables = read_sheets(spark, data_dir)
    return anomalies.anomaly_log(
        raw_tables,
        flights.assign_unique_flight_ids(raw_tables["flights"]),
        records.canonical_passengers(raw_tables["passengers"]),
        records.passenger_conflicts(raw_tables["passengers"]),
    )
