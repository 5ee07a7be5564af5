"""Incremental booking facts with a late-arriving flight dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join
from flightmart.operators.merge import merge_first
from flightmart.operators.sizing import cached
from flightmart.plans.layered.gold import (
    FLIGHT_ATTRIBUTES,
    fact_bookings,
    flag_long_haul,
    redacted_columns,
)
from flightmart.plans.layered.silver import clean_bookings, clean_flights
from flightmart.schemas import ROW_ID, TABLE_SCHEMAS
from flightmart.sources.storage import join_path
from flightmart.sources.versioned import VersionedTable


class BookingMart:
    """The flight dimension and booking fact tables under ``base_dir``. ``redact`` drops emergency contacts."""

    def __init__(self, spark: SparkSession, base_dir: str, redact: bool = False):
        def create_empty_df(table_name: str) -> DataFrame:
            return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet()

        flights = _dimension_rows(create_empty_df("flights_clock"))
        facts = fact_bookings(create_empty_df("bookings"), flights).drop(
            *redacted_columns(redact)
        )
        self.dim_flight = VersionedTable(
            spark, join_path(base_dir, "dim_flight"), flights.schema, keys=["flight_id"]
        )
        self.fact_bookings = VersionedTable(
            spark,
            join_path(base_dir, "fact_bookings"),
            facts.schema,
            keys=["booking_id", "flight_id"],
        )

    def add_bookings(self, delivery: DataFrame) -> None:
        """Merge raw bookings into the fact table, enriched with the flight attributes loaded so far."""
        facts = fact_bookings(
            clean_bookings(delivery),
            self.dim_flight.matching(delivery, "flight_id"),
            delivery,
        )
        merge_first(
            self.fact_bookings,
            facts.select(*self.fact_bookings.schema.names),
            "booking_id",
        )

    def add_flights(self, delivery: DataFrame) -> None:
        """Merge raw flights into the dimension and rewrite only the facts that become stale.

        Facts are compared with the current dimension rather than the rows changed by the merge. If a run
        fails between the two writes, replaying the delivery therefore completes the update.
        """
        with cached(_dimension_rows(delivery)) as incoming:
            merge_first(self.dim_flight, incoming, "flight_id")
            flights = self.dim_flight.matching(incoming, "flight_id")
            facts = self.fact_bookings.matching(incoming, "flight_id")
            self.fact_bookings.rewrite(
                _refreshed_facts(
                    facts, flights.join(incoming, "flight_id", "left_semi")
                )
            )


def _dimension_rows(raw_flights: DataFrame) -> DataFrame:
    return clean_flights(raw_flights).select(ROW_ID, "flight_id", *FLIGHT_ATTRIBUTES)


def _refreshed_facts(facts: DataFrame, flights: DataFrame) -> DataFrame:
    attributes = F.struct(*FLIGHT_ATTRIBUTES)
    joined = lookup_join(
        facts,
        flights.select("flight_id", attributes.alias("current")),
        "flight_id",
        "inner",
    )
    stale = joined.filter(attributes != F.col("current"))
    return flag_long_haul(
        stale.withColumns({name: F.col("current")[name] for name in FLIGHT_ATTRIBUTES})
    )
