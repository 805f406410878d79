"""Linear models that are fitted in a few passes and returned as column expressions for scoring."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import cached

# Just enough L2 regularization to keep the fit well defined with collinear or constant features.
_RIDGE_PENALTY = 1e-4


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a least-squares model of ``label`` and return its prediction expression, or 0 without training data."""
    return _fit_glm(examples, features, label, "gaussian")


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic model and return the probability that ``label`` is true, or 0.5 without training data."""
    return 1 / (1 + F.exp(-_fit_glm(examples, features, label, "binomial")))


def _fit_glm(
    examples: DataFrame, features: Sequence[str], label: Column, family: str
) -> Column:
    """Fit a GLM and return its linear predictor.

    Features must be finite or null. Nulls are imputed with 0, and each feature gets a missing-value indicator.
    """
    terms = [
        term
        for name in features
        for term in (f"coalesce(double({name}), 0)", f"double({name} IS NULL)")
    ]
    vectors = array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features")
    with cached(
        examples.filter(label.isNotNull()).select(
            vectors, label.cast("double").alias("label")
        )
    ) as training:
        if training.isEmpty():
            return F.lit(0.0)
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-2, maxIter=12
        ).fit(training)
    weighted_terms = [
        f"{float(weight)!r}D * {term}"
        for weight, term in zip(model.coefficients, terms)
    ]
    return F.expr(" + ".join(weighted_terms)) + model.intercept
