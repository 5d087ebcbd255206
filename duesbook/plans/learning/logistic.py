"""Logistic regression on low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.runtime import materialize_with_metrics

REGULARIZATION = 1e-3
# Task completion order adds floating-point noise to the coefficients. Rounding keeps scores deterministic.
_WEIGHT_DIGITS = 6


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model of the boolean ``label_col`` on ``train_df`` and return its probability as a column expression.

    Identical examples are aggregated into weighted rows, so the cost per iteration doesn't grow with the table.
    Null features are treated as 0. The probability is a constant unless both classes are present.
    """
    values = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    names = [f"x{index}" for index in range(len(values))]
    grouped = (
        train_df.select(*values, F.col(label_col).cast("double"))
        .toDF(*names, "label")
        .groupBy(*names, "label")
    )
    weighted_examples, metrics = materialize_with_metrics(
        grouped.agg(F.count("*").alias("weight")),
        examples=F.sum("weight"),
        positives=F.sum(F.col("weight") * F.col("label")),
    )
    total = metrics["examples"] or 0
    positives = metrics["positives"] or 0
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))

    estimator = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, maxIter=25
    )
    model = estimator.fit(
        weighted_examples.select(
            array_to_vector(F.array(*names)).alias("features"), "label", "weight"
        )
    )
    intercept, *weights = [
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    ]
    log_odds = sum(
        (weight * value for weight, value in zip(weights, values)), F.lit(intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def threshold_features(value: Column, *thresholds: float) -> list[Column]:
    """Return a ``value >= threshold`` indicator per threshold, so a linear model can fit nonlinear effects."""
    return [value >= threshold for threshold in thresholds]
