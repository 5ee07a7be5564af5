"""Predict each booking's cancellation probability from its flight's features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.labels import CANCELLED, CONFIRMED, normalize_label
from flightmart.functions.numbers import sum_or_zero
from flightmart.operators.dedup import keep_first
from flightmart.operators.joins import lookup_join
from flightmart.operators.sizing import materialize_for_reuse
from flightmart.plans.layered.gold import fact_bookings
from flightmart.plans.models.splits import training_rows, with_split
from flightmart.schemas import ROUTE, ROW_ID
from flightmart.sources.scratch import materialize

HASHED_FEATURES = 2**14

# L2 penalty, expressed as prior strength: a feature value needs about 100 bookings to reach half its unpenalized effect.
PRIOR_STRENGTH = 20.0


def predict_cancellations(raw_bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each booking's ``cancel_probability`` and, where the outcome is known, its ``label``.

    Only explicitly cancelled or confirmed bookings are labeled; invalid statuses are excluded from training.
    The logistic regression is fitted on count-weighted feature combinations, which is equivalent to fitting on
    individual bookings but avoids scanning them on every iteration. Each combination is scored once.
    """
    status = normalize_label(F.col("status"))
    duration_band = (
        F.floor("calculated_duration_hours").cast("string").alias("duration_band")
    )
    facts = fact_bookings(
        keep_first(raw_bookings, "booking_id"), flights, raw_bookings
    ).select(
        ROW_ID,
        "booking_id",
        F.when(status == CANCELLED, 1).when(status == CONFIRMED, 0).alias("label"),
        F.struct("airline", *ROUTE, duration_band).alias("flight"),
    )
    examples = materialize_for_reuse(with_split(facts, "label"))
    counts = materialize(examples.groupBy("flight", "split", "label").count())
    scored = lookup_join(examples, materialize(_score_combinations(counts)), "flight")
    return scored.drop("flight")


def _score_combinations(counts: DataFrame) -> DataFrame:
    training = training_rows(counts).select("flight.*", "label", "count")
    combinations = counts.select("flight").distinct()
    n_labeled, n_cancelled = training.agg(
        sum_or_zero("count"), sum_or_zero(F.col("count") * F.col("label"))
    ).first()
    if n_cancelled in (0, n_labeled):
        # A classifier needs both classes; fall back to the Laplace-smoothed base rate (rule of succession).
        return combinations.withColumn(
            "cancel_probability", F.lit((n_cancelled + 1) / (n_labeled + 2))
        )
    feature_cols = training.drop("label", "count").columns
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=PRIOR_STRENGTH / n_labeled, standardization=False
    )
    model = regression.fit(hasher.transform(training))
    scored = model.transform(
        hasher.transform(combinations.select("flight", "flight.*"))
    )
    return scored.select(
        "flight", vector_to_array(F.col("probability"))[1].alias("cancel_probability")
    )
