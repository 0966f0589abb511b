"""Logistic regression fitted with MLlib and applied as a plain column expression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, ln

from footfall.sinks.scratch import cached

# Task completion order is non-deterministic, which adds floating-point noise to the fitted weights. Rounding
# to this many decimals keeps the probabilities reproducible.
WEIGHT_DECIMALS = 5


def logit(probability: Column) -> Column:
    """Convert a probability to log-odds."""
    return ln(probability / (1 - probability))


def sigmoid(score: Column) -> Column:
    """Convert log-odds to a probability; the inverse of :func:`logit`."""
    return 1 / (1 + exp(-score))


def fit_logistic_regression(
    examples: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    reg_param: float = 0.001,
) -> Column:
    """Fit a model to a boolean label and return its predicted probability as a column expression.

    The expression applies to any DataFrame with the feature columns. If either class has no examples, no model
    can be fitted and the Laplace-smoothed positive rate is returned instead.
    """
    feature_vector = array_to_vector(
        array(*[feature.cast("double") for feature in features.values()])
    )
    with cached(
        examples.select(
            col(label_col).cast("double").alias("label"),
            feature_vector.alias("features"),
        )
    ) as train_df:
        num_examples, num_positives = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            return lit((num_positives + 1) / (num_examples + 2))
        model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-5).fit(
            train_df
        )

    score = lit(round(model.intercept, WEIGHT_DECIMALS))
    for weight, feature in zip(model.coefficients, features.values()):
        score += round(float(weight), WEIGHT_DECIMALS) * feature.cast("double")
    return sigmoid(score)
