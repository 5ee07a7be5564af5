"""Streaming jobs that maintain KPI tables."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import canonical_status
from flightmart.functions.numbers import percent, sum_or_zero
from flightmart.operators.dedup import keep_first
from flightmart.operators.joins import find_hot_keys, bloom_prefilter, lookup_join
from flightmart.operators.merge import add_to_totals, merge_first, upsert
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import cached, materialize_for_reuse
from flightmart.plans.audited.flights import repair_arrivals
from flightmart.plans.audited.kpis import revenue_by_method
from flightmart.plans.layered.kpis import aggregate_bookings
from flightmart.plans.layered.silver import clean_flights, parse_payments
from flightmart.schemas import ROUTE, ROW_ID, data_columns
from flightmart.sources.tables import read_delivered
from flightmart.sources.versioned import VersionedTable
from flightmart.streaming.job import StreamingJob

DAY_AND_ROUTE = ["departure_date", *ROUTE]

# Keep unbounded state on disk rather than on the heap, and checkpoint only each batch's changelog.
# Row count tracking for progress metrics is disabled because it costs a read per write.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StatefulKpi(StreamingJob):
    """Base class for jobs that aggregate in Spark's state store and write the result to the ``kpi`` table."""

    kpi: VersionedTable

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the table's next version from a micro-batch that is not yet committed."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.kpi.version():
            self.update(batch_df, batch_id)
        else:
            # This replayed batch is already committed, but Spark must still evaluate it to advance the state store.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.kpi.read()


class RevenueByMethod(StatefulKpi):
    """Maintains revenue per payment method. The state store holds one running sum per method."""

    output_mode = "complete"

    def declare(self) -> DataFrame:
        revenue = revenue_by_method(parse_payments(self.feed("payments")))
        self.kpi = self.table(
            "revenue_by_method", revenue.schema, identity=["payment_method"]
        )
        return revenue

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.kpi.replace(batch_df, batch_id)


class DailyRouteTraffic(StatefulKpi):
    """Maintains flight totals per day and route. Late-arriving records update the totals for their departure date.

    The state store tracks every distinct flight, since a duplicate can arrive at any time. A flight is new if all its
    occurrences share one batch timestamp. Unlike ``dropDuplicates``, this aggregation deduplicates map-side before
    the shuffle, so a heavily duplicated row does not skew one task. New flights are added to the stored totals, and
    only the affected days are upserted.
    """

    output_mode = "update"
    default_settings = ROCKSDB_STATE_SETTINGS

    def declare(self) -> DataFrame:
        flights = drop_null_rows(self.feed("flights"), "departure_time", *ROUTE)
        distinct_flights = (
            flights.withColumn("batch_time", F.current_timestamp())
            .groupBy(*data_columns(flights))
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        schema = _with_mean_duration(_daily_totals(flights)).schema
        self.kpi = self.table("daily_route_traffic", schema, identity=DAY_AND_ROUTE)
        return distinct_flights.filter("is_new")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_daily_totals(batch_df)) as increments:
            stored_totals = self.kpi.matching(increments, "departure_date").join(
                increments, DAY_AND_ROUTE, "left_semi"
            )
            upsert(
                self.kpi,
                _with_mean_duration(
                    add_to_totals(stored_totals, DAY_AND_ROUTE, increments)
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.kpi.read().drop("timed_flights", "total_hours")


class CancellationRate(StreamingJob):
    """Maintains the cancellation rate per airline, using the flights table as of job start.

    A state table holds the first row for each booking. When an earlier row arrives, the superseded row is
    subtracted from the totals, so they are updated incrementally and never recomputed.
    """

    def declare(self) -> DataFrame:
        flights = clean_flights(
            read_delivered(self.spark, self.data_dir, "flights_clock")
        )
        self.airlines = materialize_for_reuse(flights.select("flight_id", "airline"))
        status = canonical_status(F.col("status")).alias("status")
        bookings = self.feed("bookings").select(
            ROW_ID, "booking_id", "flight_id", status
        )
        template_df = bookings.withColumn("airline", F.lit(None).cast("string"))
        self.counted = self.table(
            "counted_bookings", template_df.schema, keys=["booking_id"]
        )
        self.kpi = self.table(
            "cancellation_rate",
            _with_rate(_aggregate_by_airline(template_df)).schema,
            identity=["airline"],
        )
        return bookings

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = keep_first(batch_df, "booking_id")
        airlines = bloom_prefilter(self.airlines, batch_df, "flight_id")
        enriched_df = lookup_join(
            deduplicated_df,
            airlines,
            "flight_id",
            hot=find_hot_keys(batch_df, ["flight_id"]),
        )
        merge_first(
            self.counted,
            enriched_df,
            "booking_id",
            batch_id,
            remember=["airline", "status"],
        )
        increments = _aggregate_by_airline(self.counted.added(batch_id))
        decrements = _aggregate_by_airline(self.counted.removed(batch_id))
        totals = add_to_totals(
            self.kpi.read(as_of=batch_id - 1), ["airline"], increments, decrements
        )
        self.kpi.replace(_with_rate(totals), batch_id)

    def result(self) -> DataFrame:
        return self.kpi.read()


def _daily_totals(flights: DataFrame) -> DataFrame:
    return (
        repair_arrivals(flights)
        .groupBy(F.col("departure_time").cast("date").alias("departure_date"), *ROUTE)
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if("is_overnight").alias("overnight_count"),
            F.count("duration_hours").alias("timed_flights"),
            sum_or_zero("duration_hours").alias("total_hours"),
        )
    )


def _with_mean_duration(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_duration_hours", F.try_divide("total_hours", "timed_flights")
    )


def _aggregate_by_airline(bookings: DataFrame) -> DataFrame:
    return aggregate_bookings(drop_null_rows(bookings, "airline"), "airline")


def _with_rate(totals: DataFrame) -> DataFrame:
    rate = percent(F.col("cancelled_bookings"), F.col("total_bookings"))
    return totals.filter(F.col("total_bookings") > 0).withColumn(
        "cancellation_rate_pct", rate
    )
