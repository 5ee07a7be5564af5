"""Tables for the dashboard's route page."""

import re
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import sum_or_zero
from flightmart.operators.joins import union_labelled
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.ordering import with_ranks
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.operators.sketches import distinct_sketch
from flightmart.schemas import ROUTE
from flightmart.sources.tables import Tables

MEASURES = ("total_bookings", "total_revenue")
DESTINATIONS_PER_TABLE = 1000

# Grouping columns for each level at which passengers are counted.
PASSENGER_SCOPES = {"route": ROUTE, "source": ("source",), "all": ()}


def route_totals(sales: DataFrame) -> DataFrame:
    """Sum bookings and revenue for each directed route with bookings; see ``flight_sales``."""
    return (
        drop_null_rows(sales, *ROUTE)
        .groupBy(*ROUTE)
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
    )


def rank_routes(totals: DataFrame) -> DataFrame:
    """Add each route's rank by bookings and by revenue rounded to two decimal places."""
    measures = {
        "traffic_rank": F.col("total_bookings"),
        "revenue_rank": F.round("total_revenue", 2),
    }
    return with_ranks(totals, ROUTE, measures)


def pivot_route_matrices(
    totals: DataFrame, width: int = DESTINATIONS_PER_TABLE
) -> Tables:
    """Pivot each measure to one row per source and one ``column_name`` per destination, filling nulls with zero.

    To limit table width, each table holds at most ``width`` destinations; the rest go to tables suffixed ``_2``,
    ``_3`` and so on. Only destination names are collected to the driver, since they define the schemas.
    """
    destinations = (
        totals.select("destination").distinct().orderBy("destination").toLocalIterator()
    )
    tables = {}
    for page in count(1):
        pivot_values = [row.destination for row in islice(destinations, width)]
        if tables and not pivot_values:
            return tables
        pivoted = totals.groupBy("source").pivot("destination", pivot_values)
        for measure in MEASURES:
            name = f"route_matrix_{measure}" + (f"_{page}" if page > 1 else "")
            tables[name] = (
                pivoted.sum(measure)
                .toDF("source", *map(column_name, pivot_values))
                .fillna(0)
            )


def matrix_cells(totals: DataFrame) -> DataFrame:
    """Return one row per matrix cell with both measures, parallelized by hash-bucketing the destinations."""
    buckets = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sources = (
        totals.select("source")
        .distinct()
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    )
    destinations = totals.select(
        "destination", F.pmod(F.hash("destination"), F.lit(buckets)).alias("band")
    ).distinct()
    return (
        sources.join(destinations, "band")
        .drop("band")
        .join(totals, list(ROUTE), "left")
        .fillna(0)
    )


def column_name(destination: str) -> str:
    """Encode a destination as a column name that ``destination_of`` can decode, even if names are case-insensitive.

    Uppercase letters and digits are unchanged. Lowercase letters are prefixed with ``_``, and any other byte is
    hex-encoded and prefixed with ``__``: ``jro`` becomes ``_j_r_o`` and ``A-B`` becomes ``A__2dB``.
    A name that would be empty or ``SOURCE`` gets a trailing underscore.
    """

    def escape(match: re.Match) -> bytes:
        return b"_" + match[0] if match[0].islower() else b"__%02x" % ord(match[0])

    name = re.sub(rb"[^A-Z0-9]", escape, destination.encode()).decode()
    return name + "_" if name in ("", "SOURCE") else name


def destination_of(name: str) -> str:
    """Decode a name produced by ``column_name`` back to its destination."""

    def unescape(match: re.Match) -> bytes:
        return bytes([int(match[1], 16)]) if match[1] else match[2].lower()

    return re.sub(rb"__(..)|_(.?)", unescape, name.upper().encode()).decode()


def route_passengers(facts: DataFrame) -> DataFrame:
    """Return booking counts and approximate distinct passenger counts per route, per source and overall.

    One HLL sketch is built per route and merged for the coarser levels, so passengers are not double-counted.
    """
    sketches = materialize_for_reuse(
        drop_null_rows(facts, *ROUTE)
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("bookings"),
            distinct_sketch("passenger_id").alias("passengers"),
        )
    )
    measures = [
        sum_or_zero("bookings").alias("total_bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("passengers")).alias("approx_passengers"),
    ]
    metrics_by_scope = {
        scope: sketches.groupBy(*keys).agg(*measures)
        for scope, keys in PASSENGER_SCOPES.items()
    }
    return union_labelled(metrics_by_scope, "scope").fillna("")
