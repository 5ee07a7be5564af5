"""Text quality classifier: logistic regression over document-level text statistics.

The features need no word lists, so one model works for any language with whitespace-separated words.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.llm.shingles import shingle_sets, word_hashes
from flightmart.llm.texts import (
    WHITESPACE,
    byte_set,
    clean_text,
    sliced_arrow_udf,
    in_byte_set,
    filter_offsets,
    to_bytes,
    to_lists,
)

FEATURES = (
    "log_words",
    "log_words_per_line",
    "log_word_length",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "vocabulary_growth",
    "doubled_word_share",
    "fresh_trigram_share",
)
# ASCII symbols that are rare in ordinary prose.
SYMBOLS = "!#$%&*+/<=>@[\\]^_`{|}~"

# Spline knots for each feature. The fit is piecewise linear because both low and high values can indicate poor quality.
KNOT_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.98)
RIDGE_PENALTY = 0.3
MAX_NEWTON_STEPS = 100


def text_features(text: Column | str) -> Column:
    """Compute ``FEATURES`` as an array column. The first feature is 0 if and only if the text has no words."""
    return sliced_arrow_udf(_compute_features, "array<float>")(clean_text(text))


def _compute_features(texts: pa.Array) -> pa.Array:
    data, byte_offsets = to_bytes(texts)
    words, offsets = word_hashes(texts)

    def count_chars(characters: str) -> np.ndarray:
        return np.diff(
            filter_offsets(in_byte_set(data, byte_set(characters)), byte_offsets)
        )

    def count_distinct_ngrams(width: int) -> np.ndarray:
        return np.diff(shingle_sets(words, offsets, width)[1])

    repeats_previous = np.zeros(len(words) + 1, bool)
    repeats_previous[1:-1] = words[1:] == words[:-1]
    repeats_previous[offsets] = False
    word_count = np.maximum(np.diff(offsets), 1)
    non_space_bytes = np.maximum(np.diff(byte_offsets) - count_chars(WHITESPACE), 1)
    features = {
        "log_words": np.log1p(np.diff(offsets)),
        "log_words_per_line": np.log(word_count / (count_chars("\n") + 1)),
        "log_word_length": np.log(non_space_bytes / word_count),
        "capital_share": count_chars(string.ascii_uppercase) / non_space_bytes,
        "digit_share": count_chars(string.digits) / non_space_bytes,
        "symbol_share": count_chars(SYMBOLS) / non_space_bytes,
        "stops_per_word": np.minimum(count_chars(".,") / word_count, 1),
        "vocabulary_growth": np.log1p(count_distinct_ngrams(1)) / np.log1p(word_count),
        "doubled_word_share": np.diff(filter_offsets(repeats_previous, offsets))
        / word_count,
        "fresh_trigram_share": count_distinct_ngrams(3) / np.maximum(word_count - 2, 1),
    }
    matrix = np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
    return to_lists(matrix.ravel(), len(FEATURES) * np.arange(len(texts) + 1))


def _feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)


@dataclass(frozen=True)
class TextClassifier:
    """Additive logistic model, piecewise linear in each standardized feature with breakpoints at ``knots``."""

    centre: np.ndarray
    spread: np.ndarray
    knots: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(cls, features: pa.ListArray, labels: np.ndarray) -> "TextClassifier":
        """Fit the model to labels between 0 (bad) and 1 (good). All weights are zero unless both classes occur."""
        base_rate = float((labels.sum() + 1) / (len(labels) + 2))
        values = (
            _feature_matrix(features) if len(labels) else np.zeros((1, len(FEATURES)))
        )
        # Floor the standard deviation so a near-constant training feature cannot dominate scores on unseen texts.
        mean = values.mean(axis=0)
        std = np.maximum(values.std(axis=0), 0.02)
        standardized = (values - mean) / std
        knots = np.quantile(standardized, KNOT_QUANTILES, axis=0)
        basis = _design_matrix(standardized, knots)
        has_both_classes = 0 < labels.sum() < len(labels)
        weights = (
            _fit_logistic_regression(basis, labels, base_rate)
            if has_both_classes
            else np.zeros(basis.shape[1])
        )
        return cls(mean, std, knots, weights, base_rate)

    def evidence(self, features_col: str) -> Column:
        """Return the log-likelihood ratio of good versus bad text for the features in ``features_col``.

        Reimplements ``_design_matrix`` as a native Spark expression so scoring does not need a second Python worker.
        """
        slopes, *hinge_weights = self.weights[1:].reshape(-1, len(FEATURES)).tolist()
        score = F.lit(float(self.weights[0]))
        for i, slope in enumerate(slopes):
            value = (
                F.col(features_col)[i].cast("double") - float(self.centre[i])
            ) / float(self.spread[i])
            deltas = [
                math.copysign(1, knot) * (value - knot)
                for knot in self.knots[:, i].tolist()
            ]
            score += sum(
                (
                    w[i] * F.greatest(d, F.lit(0.0))
                    for w, d in zip(hinge_weights, deltas)
                ),
                slope * value,
            )
        return score


def _design_matrix(standardized: np.ndarray, knots: np.ndarray) -> np.ndarray:
    hinges = [
        np.maximum(np.copysign(1, knot) * (standardized - knot), 0) for knot in knots
    ]
    return np.hstack([np.ones((len(standardized), 1)), standardized, *hinges])


def _fit_logistic_regression(
    basis: np.ndarray, labels: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit ridge logistic regression with a base-rate offset, using Newton's method with step halving."""
    offset = np.log(base_rate / (1 - base_rate))

    def loss(weights: np.ndarray) -> float:
        log_odds = offset + basis @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(basis.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh((offset + basis @ weights) / 2)) / 2
        hessian = (basis.T * (probs * (1 - probs))) @ basis + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, basis.T @ (labels - probs) - RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
