"""Feeding MLlib, and scoring its linear models as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_vector(features: Sequence[Column]) -> Column:
    """The ``features`` column that MLlib fits on."""
    return array_to_vector(
        F.array([feature.cast("double") for feature in features])
    ).alias("features")


def log_scale(value: Column | str) -> Column:
    """``ln(1 + x)`` with negative values as 0, which tames counts and amounts with long tails."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


def linear_score(
    model: LogisticRegressionModel | GeneralizedLinearRegressionModel,
    features: Sequence[Column],
) -> Column:
    """The model's output before its link function. Unlike ``transform``, this stays in generated code."""
    terms = [
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients, features)
    ]
    return sum(terms, F.lit(model.intercept))
