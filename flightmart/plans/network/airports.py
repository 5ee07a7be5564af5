"""Airport connectivity and hub scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.graphs import page_rank, shortest_paths
from flightmart.operators.missing import drop_null_rows
from flightmart.plans.audited.flights import plausible_hours
from flightmart.schemas import ROUTE


def connections(flights: DataFrame) -> DataFrame:
    """Return the minimum leg count and minimum flight time, excluding layovers, for each connected airport pair.

    Each leg is weighted by the mean duration of its flights, using only those with plausible raw times.
    """
    legs = (
        flights.filter(F.col("source") != F.col("destination"))
        .groupBy(*ROUTE)
        .agg(F.avg(plausible_hours()).alias("length"))
    )
    return shortest_paths(drop_null_rows(legs, "length")).withColumnsRenamed(
        {"hops": "min_legs", "length": "min_hours"}
    )


def hub_scores(flights: DataFrame) -> DataFrame:
    """Return each airport's departures, arrivals and PageRank, with routes weighted by flight count."""
    routes = (
        drop_null_rows(flights, *ROUTE)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(routes).withColumnsRenamed(
        {
            "node": "airport",
            "out_weight": "departures",
            "in_weight": "arrivals",
            "score": "hub_score",
        }
    )
