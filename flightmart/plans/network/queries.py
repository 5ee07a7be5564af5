"""Route network queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.dedup import drop_exact_duplicates
from flightmart.plans.network import airports
from flightmart.sources.tables import read_delivered


def route_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected airport pairs with their minimum leg count and minimum flight time."""
    return airports.connections(
        drop_exact_duplicates(read_delivered(spark, data_dir, "flights"))
    )


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by weighted PageRank to distinguish hubs from spokes."""
    return airports.hub_scores(
        drop_exact_duplicates(read_delivered(spark, data_dir, "flights"))
    )
