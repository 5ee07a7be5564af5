"""Dashboard tables that need data outside the gold layer: full flight timestamps and the hub-to-manager mapping.

::

    <folder>/hub_bookings.parquet/manager_key=<key>/   bookings visible to one manager
    <folder>/duration_scatter.parquet                  flight durations compared with the route mean
    <folder>/airline_trends.parquet                    flights and market share per airline and month

Bookings are partitioned by manager so that storage access can be granted per directory. The partition key is the
SHA-256 of the account name, since raw names may be empty, too long for a directory name, or differ only in case.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.operators.joins import union_labelled
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import materialize_for_reuse, task_count_by_rows
from flightmart.plans.audited.flights import annotate_flights, distinct_flights
from flightmart.plans.dashboard.bookings import join_hub_managers
from flightmart.plans.dashboard.overview import monthly_trends
from flightmart.schemas import ROW_ID
from flightmart.sources.scratch import release
from flightmart.sources.storage import join_path
from flightmart.sources.tables import Tables, read_table, table_path, write_table

HUB_BOOKINGS, DURATION_SCATTER, AIRLINE_TRENDS = VIEWS = (
    "hub_bookings",
    "duration_scatter",
    "airline_trends",
)
MANAGER_KEY = "manager_key"
OUTLIER, NORMAL = "outlier", "normal"

# Each task sorts all its rows by partition key before writing, at a few hundred bytes per row.
WRITTEN_ROWS_PER_TASK = 500_000

SCATTER_COLUMNS = (
    ROW_ID,
    "flight_id",
    "airline",
    "route",
    "departure_time",
    "duration_hours",
    "route_mean_hours",
    "route_std_hours",
    "duration_anomaly_flag",
)


def publish_views(
    spark: SparkSession,
    gold_dir: str,
    flights: DataFrame,
    hub_managers: DataFrame,
    views_dir: str,
) -> Tables:
    """Overwrite the three views from the stored booking facts and raw flights, and return the written tables.

    The audit's blocking checks are not applied, because the scatter plot is meant to show anomalous flights.
    """
    manager_bookings = join_hub_managers(
        read_table(spark, gold_dir, "fact_bookings"), hub_managers
    )
    deduped_flights = materialize_for_reuse(distinct_flights(flights))
    published = run_concurrently(
        spark,
        lambda: _write_per_manager(manager_bookings, views_dir),
        lambda: write_table(
            duration_scatter(deduped_flights), views_dir, DURATION_SCATTER
        ),
        lambda: write_table(monthly_trends(deduped_flights), views_dir, AIRLINE_TRENDS),
    )
    release(deduped_flights)
    return dict(zip(VIEWS, published))


def duration_scatter(deduped_flights: DataFrame) -> DataFrame:
    """Return flights with a route and duration, including outliers, with the route mean and standard deviation."""
    return drop_null_rows(
        annotate_flights(deduped_flights), "route", "duration_hours"
    ).select(*SCATTER_COLUMNS)


def manager_folder(views_dir: str, manager: str) -> str:
    """Return the Parquet partition path for one manager. The path does not exist if they have no bookings."""
    partition_key = hashlib.sha256(manager.encode()).hexdigest()
    return join_path(
        table_path(views_dir, HUB_BOOKINGS), f"{MANAGER_KEY}={partition_key}"
    )


def views_manifest(views: Tables, hub_managers: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``slice`` of the views: by manager, by outlier status and by airline.

    All managers and both flight categories (outlier and normal) are listed, even if their count is zero.
    """

    def label_rows(df: DataFrame, label: Column | str, weight: int) -> DataFrame:
        return df.select(label, F.lit(weight)).toDF("slice", "row_count")

    category = F.when(F.col("duration_anomaly_flag"), OUTLIER).otherwise(NORMAL)
    categories = label_rows(
        hub_managers.sparkSession.range(1, numPartitions=1),
        F.explode(F.lit([OUTLIER, NORMAL])),
        0,
    )
    managers = label_rows(drop_null_rows(hub_managers, "manager"), "manager", 0)
    slices = {
        HUB_BOOKINGS: label_rows(views[HUB_BOOKINGS], "manager", 1).union(managers),
        DURATION_SCATTER: label_rows(views[DURATION_SCATTER], category, 1).union(
            categories
        ),
        AIRLINE_TRENDS: label_rows(views[AIRLINE_TRENDS], "airline", 1),
    }
    grouped = union_labelled(slices, "table_name").groupBy("table_name", "slice")
    return grouped.agg(F.sum("row_count").alias("row_count"))


def _write_per_manager(bookings: DataFrame, views_dir: str) -> DataFrame:
    """Write bookings partitioned by manager, scaling the number of tasks with the row count.

    Range partitioning by manager and row ID avoids skew from large hubs and from hubs with many managers.
    """
    path = table_path(views_dir, HUB_BOOKINGS)
    repartitioned = bookings.repartitionByRange(
        task_count_by_rows(bookings, WRITTEN_ROWS_PER_TASK), "manager", ROW_ID
    )
    writer = repartitioned.withColumn(
        MANAGER_KEY, F.sha2("manager", 256)
    ).write.partitionBy(MANAGER_KEY)
    # Force static overwrite regardless of the session config, to delete partitions of managers with no hubs left.
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return (
        bookings.sparkSession.read.schema(bookings.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
