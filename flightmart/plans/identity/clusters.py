"""Clusters of records transitively linked by shared national IDs or emails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.text import is_full_match, strip
from flightmart.operators.dedup import FIRST_ROW_ID, get_duplicate_key_rows
from flightmart.operators.graphs import connected_components
from flightmart.operators.joins import lookup_join
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.schemas import ROW_ID


def valid_national_id() -> Column:
    """Return the national ID if it is exactly twelve digits, otherwise null."""
    return F.when(is_full_match(F.col("aadhaar_id"), r"\d{12}"), F.col("aadhaar_id"))


def valid_email() -> Column:
    """Return the trimmed, lowercased email if it has text on both sides of a single ``@``, otherwise null."""
    email = F.lower(strip(F.col("email")))
    return F.when(is_full_match(email, "[^@]+@[^@]+"), email)


def identity_clusters(passengers: DataFrame) -> DataFrame:
    """Return each record with its cluster's ID (the lowest ``row_id``), size and distinct passenger ID count."""
    # Emails contain an @ and national IDs do not, so both can share one column without collisions.
    match_keys = passengers.select(
        ROW_ID, F.explode(F.array(valid_national_id(), valid_email())).alias("link")
    )
    matches = get_duplicate_key_rows(
        materialize_for_reuse(drop_null_rows(match_keys, "link")), "link"
    )
    components = connected_components(
        matches.select(ROW_ID, FIRST_ROW_ID).toDF("source", "destination")
    )

    records = materialize_for_reuse(
        passengers.select(ROW_ID, "passenger_id").join(
            components.toDF(ROW_ID, "component"), ROW_ID, "left"
        )
    )
    clusters = (
        drop_null_rows(records, "component")
        .groupBy("component")
        .agg(
            F.min(ROW_ID).alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.count_distinct("passenger_id").alias("passenger_id_count"),
        )
    )
    singleton_defaults = {
        "cluster_id": F.col(ROW_ID),
        "cluster_size": F.lit(1),
        "passenger_id_count": F.isnotnull("passenger_id").cast("long"),
    }
    return lookup_join(records, materialize_for_reuse(clusters), "component").select(
        ROW_ID,
        "passenger_id",
        *[
            F.coalesce(name, default).alias(name)
            for name, default in singleton_defaults.items()
        ]
    )
