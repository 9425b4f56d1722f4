"""Linear and logistic regression models, fitted with MLlib and returned as column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _prepare_training_data(
    training: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame | None:
    """Return the training data in MLlib format, or None if it is empty or has only one distinct label."""
    examples = training.select(
        array_to_vector(F.array(*features)), label.cast("double")
    ).toDF("features", "label")
    (has_multiple_labels,) = examples.agg(F.min("label") < F.max("label")).first()
    return examples if has_multiple_labels else None


def _impute_non_finite(features: Sequence[Column]) -> list[Column]:
    """Replace null, NaN and infinite feature values with 0."""
    return [
        F.when(F.abs(feature) < float("inf"), feature).otherwise(0.0)
        for feature in features
    ]


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        weight * feature
        for weight, feature in zip(
            model.coefficients.toArray().tolist(), features, strict=True
        )
    )
    return sum(terms, start=F.lit(model.intercept))


def fit_linear(
    training: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a linear regression and return the predicted `label`, or `fallback` if no model can be fitted."""
    features = _impute_non_finite(features)
    examples = _prepare_training_data(training, features, label)
    if examples is None:
        return fallback
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=1e-4).fit(examples), features
    )


def fit_logistic(
    training: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return the probability of `label`, or `fallback` if no model can be fitted."""
    features = _impute_non_finite(features)
    examples = _prepare_training_data(training, features, label)
    if examples is None:
        return fallback
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))
