"""Identity resolution queries over a directory of delivered tables."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.identity.clusters import identity_clusters
from flightmart.plans.identity.linkage import link_passengers
from flightmart.sources.tables import read_delivered


def passenger_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passenger records that are transitively linked by a shared national id or email."""
    return identity_clusters(read_delivered(spark, data_dir, "passengers"))


def passenger_fuzzy_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger record pairs with a match probability based on their names and contact fields."""
    return link_passengers(
        read_delivered(spark, data_dir, "passengers"),
        read_delivered(spark, data_dir, "bookings"),
    )
