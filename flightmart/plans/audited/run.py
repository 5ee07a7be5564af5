"""End-to-end orchestration of the audited job.

::

    <output root>/cleaned_dataset/<table>.parquet   masked tables for analysts
    <output root>/kpi_summary/<table>.parquet       KPIs for validating the dashboard
    <output root>/anomaly_logs/<table>/             CSV for data governance; contains PII
    <output root>/rejected_workbooks.parquet        rejected files (workbook input only)
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import map_concurrently, run_concurrently
from flightmart.errors import MissingInputError
from flightmart.functions.numbers import sum_or_zero
from flightmart.functions.privacy import mask_email_ends
from flightmart.operators.joins import merge_summaries, union_labelled
from flightmart.operators.profiling import unpivot_metrics, row_counts
from flightmart.plans.audited import anomalies, gates, kpis, records
from flightmart.plans.audited.flights import audit_flights, fact_flights
from flightmart.plans.quality.profile import log_profile
from flightmart.reporting import log_shapes
from flightmart.schemas import SHEETS
from flightmart.settings import mask_salt
from flightmart.sources.csv_export import write_csv
from flightmart.sources.scratch import materialize
from flightmart.sources.storage import join_path
from flightmart.sources.tables import Tables, write_table, write_tables
from flightmart.sources.workbooks import (
    decode,
    delivery_problems,
    log_problems,
    typed_tables,
)

CLEANED_DATASET = "cleaned_dataset"
KPI_SUMMARY = "kpi_summary"
ANOMALY_LOGS = "anomaly_logs"
LOG_TABLE = "anomaly_log"
CONFLICTS_TABLE = "passenger_id_conflicts"
REJECTIONS_TABLE = "rejected_workbooks"

# Output table name for each sheet, and summary metric name for each check.
CLEANED_TABLES = {
    "flights": "fact_flights",
    "bookings": "dim_bookings",
    "payments": "fact_payments",
    "passengers": "dim_passengers",
}
CHECK_METRICS = {
    gates.UNIQUE_FLIGHT_ID: "repeated_flight_ids",
    gates.NON_NEGATIVE_DURATION: "negative_durations",
}


@dataclass(frozen=True)
class AuditRun:
    """Inputs and outputs of an audit run. The tables can be inspected even if nothing was published."""

    raw: Tables
    bundles: dict[str, Tables]
    violations: dict[str, int]
    published: bool

    def manifest(self) -> DataFrame:
        """Return one row per output table with its bundle, row count and publication status."""
        counts_df = union_labelled(
            {bundle: row_counts(tables) for bundle, tables in self.bundles.items()},
            "bundle",
        )
        return counts_df.withColumn("published", F.lit(self.published))

    def summary(self) -> DataFrame:
        """Return the run's key metrics as ``scope``, ``metric`` and ``value`` columns."""
        clean = {
            sheet: self.bundles[CLEANED_DATASET][name]
            for sheet, name in CLEANED_TABLES.items()
        }
        counts = merge_summaries(
            [row_counts(self.raw, "raw_rows"), row_counts(clean, "clean_rows")],
            ["table_name"],
        )
        row_metrics = counts.withColumn(
            "removed_rows", F.col("raw_rows") - F.col("clean_rows")
        )
        duration_metrics = clean["flights"].agg(
            F.avg("duration_hours").alias("avg_duration_hours"),
            F.count_if("duration_anomaly_flag").alias("duration_outliers"),
        )
        anomaly_counts = self.bundles[KPI_SUMMARY]["anomalies_summary"]
        check_cols = [
            F.lit(count).alias(CHECK_METRICS[check])
            for check, count in self.violations.items()
        ]
        metrics_by_scope = {
            "flights": unpivot_metrics(duration_metrics),
            "anomalies": unpivot_metrics(
                anomaly_counts.agg(sum_or_zero("count").alias("total"))
            ).union(anomaly_counts),
            "checks": unpivot_metrics(
                anomaly_counts.sparkSession.range(1, numPartitions=1).select(
                    *check_cols
                )
            ),
        }
        return union_labelled(metrics_by_scope, "scope").union(
            unpivot_metrics(row_metrics, ["table_name"])
        )


def run_audit(raw: Tables, output_root: str, redact: bool = False) -> AuditRun:
    """Profile, clean and mask the four tables, log their anomalies, and publish them with their KPIs.

    If the cleaned flights fail a check, the failure is logged and nothing is written; pass the result's
    ``violations`` to ``gates.enforce_checks`` to fail the job. ``redact`` also masks the governance exports.
    """
    if missing := [sheet for sheet in SHEETS if sheet not in raw]:
        raise MissingInputError(f"The audit also needs {', '.join(missing)}")
    spark = raw["flights"].sparkSession
    salt = mask_salt(spark)

    # Materialize each shuffled result once; all thirteen outputs derive from these and the input.
    _, flights, canonical, conflicts = run_concurrently(
        spark,
        lambda: log_profile(raw),
        lambda: materialize(audit_flights(raw["flights"])),
        lambda: materialize(records.canonical_passengers(raw["passengers"])),
        lambda: materialize(records.passenger_conflicts(raw["passengers"])),
    )
    logged_conflicts = (
        conflicts.withColumn("email", mask_email_ends(F.col("email")))
        if redact
        else conflicts
    )
    violations, anomaly_log = run_concurrently(
        spark,
        lambda: gates.count_violations(flights),
        lambda: materialize(
            anomalies.anomaly_log(raw, flights, canonical, logged_conflicts)
        ),
    )
    cleaned = {
        "fact_flights": fact_flights(flights),
        "dim_bookings": records.dim_bookings(raw["bookings"], salt),
        "fact_payments": records.fact_payments(raw["payments"]),
        "dim_passengers": records.dim_passengers(canonical, salt),
    }
    exported_conflicts = (
        records.mask_passengers(conflicts, salt) if redact else conflicts
    )
    logs = {LOG_TABLE: anomaly_log, CONFLICTS_TABLE: exported_conflicts}
    if gates.report_checks(violations):
        return AuditRun(
            raw, _publish(spark, cleaned, logs, output_root), violations, published=True
        )
    bundles = {
        CLEANED_DATASET: cleaned,
        KPI_SUMMARY: kpi_summary(cleaned, anomaly_log),
        ANOMALY_LOGS: logs,
    }
    return AuditRun(raw, bundles, violations, published=False)


def kpi_summary(cleaned: Tables, anomaly_log: DataFrame) -> Tables:
    """Build the seven exported KPI tables."""
    flights = cleaned["fact_flights"]
    return {
        "overall_duration": kpis.overall_duration(flights),
        "duration_by_airline": kpis.duration_by_airline(flights),
        "route_traffic": kpis.route_traffic(flights),
        "airline_distribution": kpis.airline_share(flights),
        "anomalies_summary": kpis.anomalies_summary(anomaly_log),
        "booking_status": kpis.booking_status(cleaned["dim_bookings"]),
        "revenue_by_payment_method": kpis.revenue_by_method(cleaned["fact_payments"]),
    }


def export_for_governance(
    spark: SparkSession, tables: Tables, output_root: str
) -> Tables:
    """Overwrite the CSV exports in the governance directory, which is separate from the analytics outputs."""
    map_concurrently(
        spark,
        tables,
        lambda name: write_csv(
            tables[name], join_path(output_root, ANOMALY_LOGS, name)
        ),
    )
    return tables


def _publish(
    spark: SparkSession, cleaned: Tables, logs: Tables, output_root: str
) -> dict[str, Tables]:
    """Write all outputs. KPIs are computed last, from the published tables, to avoid repeating the cleaning."""
    published, _ = run_concurrently(
        spark,
        lambda: write_tables(spark, cleaned, join_path(output_root, CLEANED_DATASET)),
        lambda: export_for_governance(spark, logs, output_root),
    )
    kpi_tables = write_tables(
        spark,
        kpi_summary(published, logs[LOG_TABLE]),
        join_path(output_root, KPI_SUMMARY),
    )
    return {CLEANED_DATASET: published, KPI_SUMMARY: kpi_tables, ANOMALY_LOGS: logs}


def ingest_valid_workbooks(workbooks: DataFrame, report_dir: str) -> Tables:
    """Load the four typed tables from complete workbooks and write a rejection report for the other files."""
    decoded = materialize(decode(workbooks), partition_by=["sheet"])
    log_problems(write_table(delivery_problems(decoded), report_dir, REJECTIONS_TABLE))
    tables = typed_tables(decoded)
    log_shapes("Accepted", tables)
    return tables


def run_audit_on_workbooks(
    workbooks: DataFrame, output_root: str, redact: bool = False
) -> AuditRun:
    """Audit all complete workbooks as one dataset, in delivery order."""
    # The masking salt is required, so fail fast before decoding if it is missing.
    mask_salt(workbooks.sparkSession)
    return run_audit(
        ingest_valid_workbooks(workbooks, output_root), output_root, redact
    )
