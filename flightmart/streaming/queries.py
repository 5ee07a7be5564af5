"""Entry points that run each streaming job until it has processed all available source files.

Pass the ``output_root`` of an earlier run to resume from its checkpoint; otherwise a new run starts on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.scratch import output_folder
from flightmart.streaming.job import StreamingJob
from flightmart.streaming.kpis import (
    CancellationRate,
    DailyRouteTraffic,
    RevenueByMethod,
)
from flightmart.streaming.monitors import AnomalyCounts, OrphanPayments


def stream_revenue_by_method(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Update revenue per payment method with new payments."""
    return _catch_up(RevenueByMethod, spark, data_dir, output_root)


def stream_daily_route_traffic(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Update traffic per day and route with new flights, handling late and duplicate records."""
    return _catch_up(DailyRouteTraffic, spark, data_dir, output_root)


def stream_cancellation_rate(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Update each airline's cancellation rate with new bookings."""
    return _catch_up(CancellationRate, spark, data_dir, output_root)


def stream_anomaly_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Log anomalies in new bookings, payments and passengers, and return the counts per issue."""
    return _catch_up(AnomalyCounts, spark, data_dir, output_root)


def stream_orphan_payments(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Match incoming payments and bookings, and return the payments that are still unmatched."""
    return _catch_up(OrphanPayments, spark, data_dir, output_root)


def _catch_up(
    job: type[StreamingJob], spark: SparkSession, data_dir: str, output_root: str | None
) -> DataFrame:
    return job(
        spark, data_dir, output_folder(spark, job.__name__, output_root)
    ).catch_up()
