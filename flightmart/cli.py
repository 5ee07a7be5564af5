"""Command-line interface with one subcommand per job. Failed jobs exit with status 1."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from flightmart.catalog import QUERIES
from flightmart.errors import FlightmartError
from flightmart.operators.profiling import row_counts
from flightmart.plans.audited import gates
from flightmart.plans.audited.run import (
    KPI_SUMMARY,
    AuditRun,
    run_audit,
    run_audit_on_workbooks,
)
from flightmart.plans.dashboard.cross_check import COMPARED_KPIS, compare_kpis
from flightmart.plans.dashboard.run import build_dashboard
from flightmart.plans.dashboard.views import publish_views, views_manifest
from flightmart.plans.incremental.gold import BookingMart
from flightmart.plans.incremental.silver import merge_delivery
from flightmart.plans.layered.bronze import build_bronze
from flightmart.plans.layered.gold import build_gold, read_star
from flightmart.plans.layered.privacy_gate import publish_redacted_gold
from flightmart.plans.layered.run import STAGES, run_layers
from flightmart.plans.layered.silver import build_silver
from flightmart.reporting import log_report
from flightmart.schemas import SHEETS
from flightmart.session import build_session
from flightmart.sources.tables import (
    read_delivered,
    read_layer,
    read_table,
    write_table,
)
from flightmart.sources.versioned import VersionedTable
from flightmart.sources.workbooks import read_workbooks
from flightmart.streaming.kpis import (
    CancellationRate,
    DailyRouteTraffic,
    RevenueByMethod,
)
from flightmart.streaming.layers import LayeredStream, SilverBookings, WorkbookIngest
from flightmart.streaming.monitors import AnomalyCounts, OrphanPayments

log = logging.getLogger("flightmart")

STREAMING_JOBS = {
    "layers": LayeredStream,
    "workbook-ingest": WorkbookIngest,
    "silver-bookings": SilverBookings,
    "revenue-by-method": RevenueByMethod,
    "daily-route-traffic": DailyRouteTraffic,
    "cancellation-rate": CancellationRate,
    "anomaly-counts": AnomalyCounts,
    "orphan-payments": OrphanPayments,
}

ARGUMENTS = {
    "workbooks": {
        "help": "an .xlsx file, a folder of them, or a .parquet table of workbooks"
    },
    "data_dir": {"help": "folder of delivered tables, each at <name>.parquet"},
    "delivery": {"help": "Parquet file or folder with new raw rows"},
    "sheet": {"choices": SHEETS},
    "feed": {"choices": ("flights", "bookings")},
    "job": {"choices": STREAMING_JOBS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the list command"},
    "--data-dir": {
        "help": "folder of delivered tables, for the trends, outliers and managers' view"
    },
    "--flights-table": {
        "default": "flights",
        "help": "name of the all-text flights table",
    },
    "--clock-format": {
        "action": "append",
        "default": [],
        "help": "further pattern for flight times, such as H:mm",
    },
    "--start-at": {
        "choices": STAGES,
        "default": STAGES[0],
        "help": "stage at which to restart",
    },
    "--redact": {
        "action": "store_true",
        "help": "also withhold or mask what is otherwise left readable",
    },
    "--interval": {
        "help": 'keep running, with a batch every so often, such as "5 minutes"'
    },
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
}


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest workbooks into bronze tables with all columns as strings."""
    build_bronze(read_workbooks(spark, args.workbooks), args.bronze_dir)


def silver(spark: SparkSession, args: Namespace) -> None:
    """Clean, mask and deduplicate bronze into silver."""
    log_report(
        "Silver",
        build_silver(
            spark,
            args.bronze_dir,
            args.silver_dir,
            args.flights_table,
            args.clock_format,
        ),
    )


def gold(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema and its KPIs from silver."""
    log_report(
        "Gold",
        row_counts(build_gold(spark, args.silver_dir, args.gold_dir, args.redact)),
    )


def cleared_gold(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from raw tables with all PII redacted."""
    raw_tables = read_layer(spark, args.data_dir, flights_table=args.flights_table)
    log_report("Privacy gate", publish_redacted_gold(raw_tables, args.gold_dir))


def layers(spark: SparkSession, args: Namespace) -> None:
    """Run bronze, silver and gold in order."""
    workbooks = read_workbooks(spark, args.workbooks)
    tables = run_layers(
        workbooks, args.output_root, args.start_at, args.redact, args.clock_format
    )
    log_report("Gold", row_counts(tables))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's tables from gold."""
    log_report(
        "Dashboard",
        row_counts(
            build_dashboard(spark, args.gold_dir, args.dashboard_dir, args.data_dir)
        ),
    )


def views(spark: SparkSession, args: Namespace) -> None:
    """Publish the managers' views, the outlier scatter and the airline trends, with their manifest."""
    flights, managers = (
        read_delivered(spark, args.data_dir, name)
        for name in ("flights", "hub_managers")
    )
    published_views = publish_views(
        spark, args.gold_dir, flights, managers, args.dashboard_dir
    )
    write_table(
        views_manifest(published_views, managers), args.dashboard_dir, "views_manifest"
    )
    log_report("Views", row_counts(published_views))


def cross_check(spark: SparkSession, args: Namespace) -> None:
    """Compare a published audit's KPIs with gold."""
    summary = {
        name: read_table(spark, args.audit_root, f"{KPI_SUMMARY}/{name}")
        for name in COMPARED_KPIS
    }
    report = write_table(
        compare_kpis(summary, read_star(spark, args.gold_dir)),
        args.report_dir,
        "kpi_cross_check",
    )
    log_report(
        "Cross-check",
        report.groupBy("measure", "verdict").count().orderBy("measure", "verdict"),
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Run the audited job on four extracted tables."""
    _enforce_quality_gates(
        run_audit(read_layer(spark, args.data_dir), args.output_root, args.redact)
    )


def audit_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Run the audited job on workbooks."""
    _enforce_quality_gates(
        run_audit_on_workbooks(
            read_workbooks(spark, args.workbooks), args.output_root, args.redact
        )
    )


def _enforce_quality_gates(audit_run: AuditRun) -> None:
    log_report("Audit", audit_run.summary())
    gates.enforce_checks(audit_run.violations)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of raw rows into a silver table."""
    table = merge_delivery(
        args.sheet, spark.read.parquet(args.delivery), args.table_dir
    )
    log.info("%s is at version %s", args.table_dir, table.version())


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of flights or bookings into the booking mart."""
    mart = BookingMart(spark, args.mart_dir, args.redact)
    upsert_batch = mart.add_flights if args.feed == "flights" else mart.add_bookings
    upsert_batch(spark.read.parquet(args.delivery))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMING_JOBS[args.job](
        spark, args.data_dir, args.output_root, redact=args.redact
    )
    if args.interval:
        job.start(args.interval).awaitTermination()
    else:
        job.catch_up()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of a merged or streamed table to a new directory as plain Parquet."""
    VersionedTable.open(spark, args.table_dir).read().write.parquet(args.export_dir)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a directory of source tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    bronze: ("workbooks", "bronze_dir"),
    silver: ("bronze_dir", "silver_dir", "--flights-table", "--clock-format"),
    gold: ("silver_dir", "gold_dir", "--redact"),
    cleared_gold: ("data_dir", "gold_dir", "--flights-table"),
    layers: ("workbooks", "output_root", "--start-at", "--redact", "--clock-format"),
    dashboard: ("gold_dir", "dashboard_dir", "--data-dir"),
    views: ("gold_dir", "data_dir", "dashboard_dir"),
    cross_check: ("audit_root", "gold_dir", "report_dir"),
    audit: ("data_dir", "output_root", "--redact"),
    audit_workbooks: ("workbooks", "output_root", "--redact"),
    merge: ("sheet", "delivery", "table_dir"),
    upsert: ("feed", "delivery", "mart_dir", "--redact"),
    stream: ("job", "data_dir", "output_root", "--interval", "--redact"),
    export: ("table_dir", "export_dir"),
    query: ("name", "data_dir", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="flightmart", description="Jobs for airline operations data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(run=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS.get(argument, {}))
    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:32} {query_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"flightmart {args.run.__name__}"), args)
    except FlightmartError as exc:
        log.error("%s", exc)
        return 1
    except Exception:
        log.exception("The %s job failed", args.run.__name__)
        return 1
    return 0
