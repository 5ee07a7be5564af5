"""An additive model of categorical effects, fitted by aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join
from flightmart.operators.missing import drop_null_rows
from flightmart.schemas import ROW_ID
from flightmart.sources.scratch import materialize

PREDICTION = "prediction"


@dataclass(frozen=True)
class EffectsModel:
    """Model that predicts the global ``mean`` plus one ``effect`` per lookup table, joined on its other columns.

    Effects are stored as DataFrames, so features can have any cardinality.
    """

    mean: float
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame, spread_by: Sequence[str] = (ROW_ID,)) -> DataFrame:
        """Add a ``prediction`` column. Null or unseen feature values contribute zero."""
        df = df.withColumn(PREDICTION, F.lit(self.mean))
        for effects_df in self.effects:
            joined_df = lookup_join(
                df, effects_df, effects_df.drop("effect").columns, spread_by=spread_by
            )
            df = joined_df.withColumn(
                PREDICTION, F.col(PREDICTION) + F.zeroifnull("effect")
            ).drop("effect")
        return df


def fit_effects(
    df: DataFrame, label: str, terms: Sequence[Sequence[str]], default: float
) -> EffectsModel:
    """Fit one effect per level of each term (a group of columns) to the residuals of the preceding terms.

    Effects are shrunk towards zero by the share of their variance due to sampling noise (empirical Bayes).
    Rare levels therefore fall back on earlier terms, and uninformative terms do not degrade the fit. The input
    is scanned once and aggregated by all features. If it is empty, the model predicts ``default``.
    """
    features = list(dict.fromkeys(column for term in terms for column in term))
    label_stats = materialize(
        df.groupBy(*features).agg(
            F.count(label).alias("n"),
            F.avg(label).alias("mean"),
            F.var_pop(label).alias("variance"),
        )
    )
    n = F.col("n")
    global_mean = label_stats.agg(
        F.try_divide(F.sum(n * F.col("mean")), F.sum(n))
    ).first()[0]
    model = EffectsModel(default if global_mean is None else global_mean)
    for term in terms:
        effects_df = _shrunk_effects(
            model.predict(label_stats, spread_by=features), term
        )
        model = EffectsModel(model.mean, (*model.effects, effects_df))
    return model


def _shrunk_effects(label_stats: DataFrame, term: Sequence[str]) -> DataFrame:
    n = F.col("n")
    residual = F.col("mean") - F.col(PREDICTION)
    raw_effect = F.col("offset")
    level_stats = materialize(
        drop_null_rows(label_stats, *term)
        .groupBy(*term)
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * residual) / F.sum(n)).alias("offset"),
            F.sum(n * (F.col("variance") + residual**2)).alias("squares"),
        )
    )
    noise_var, total_var, mean_inverse_n = level_stats.agg(
        F.try_divide(F.sum(F.col("squares") - n * raw_effect**2), F.sum(n - 1)),
        F.avg(raw_effect**2),
        F.avg(1 / n),
    ).first()
    # If no level occurs more than once, the noise variance cannot be estimated and all effects are zero.
    signal_var = 0.0 if noise_var is None else total_var - noise_var * mean_inverse_n
    reliability = (
        signal_var / (signal_var + max(noise_var, 0.0) / n) if signal_var > 0 else 0.0
    )
    return level_stats.select(*term, (raw_effect * reliability).alias("effect"))
