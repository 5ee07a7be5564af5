"""Predict flight durations, as a proxy for the missing schedule and for flights with invalid times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import normalize_label
from flightmart.operators.effects import PREDICTION, fit_effects
from flightmart.operators.missing import drop_null_rows
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.audited.flights import MAX_PLAUSIBLE_HOURS, plausible_hours
from flightmart.plans.models.splits import training_rows, with_split
from flightmart.schemas import ROUTE, ROW_ID

# Ordered from strongest to weakest effect. The terms capture distance, direction, fleet and peak hours.
TERMS = (("airport_pair",), ROUTE, ("airline",), ("departure_hour",))


def predict_durations(flights: DataFrame) -> DataFrame:
    """Return ``predicted_hours`` and, where plausible, ``actual_hours`` for every flight that has a route.

    An unseen route falls back to its reverse route, then to the global mean.
    """
    source, destination = (normalize_label(F.col(column)) for column in ROUTE)
    examples = drop_null_rows(flights, *ROUTE).select(
        ROW_ID,
        plausible_hours().alias("actual_hours"),
        F.concat_ws(
            "-", F.least(source, destination), F.greatest(source, destination)
        ).alias("airport_pair"),
        source.alias("source"),
        destination.alias("destination"),
        normalize_label(F.col("airline")).alias("airline"),
        F.hour("departure_time").alias("departure_hour"),
    )
    examples = materialize_for_reuse(with_split(examples, "actual_hours"))
    model = fit_effects(
        training_rows(examples), "actual_hours", TERMS, default=MAX_PLAUSIBLE_HOURS / 2
    )
    clipped_hours = F.least(
        F.greatest(PREDICTION, F.lit(0)), F.lit(MAX_PLAUSIBLE_HOURS)
    )
    return model.predict(examples).select(
        ROW_ID, "split", "actual_hours", clipped_hours.alias("predicted_hours")
    )
