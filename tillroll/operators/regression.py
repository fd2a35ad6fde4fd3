"""Linear models fitted with MLlib and returned as plain column expressions.

Fitting takes a few passes, each of which reduces the data to a small matrix. Coefficients are
rounded to keep predictions deterministic, as their last bits depend on task completion order.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit

log = logging.getLogger(__name__)

L2_PENALTY = 1e-3
COEFFICIENT_DIGITS = 6


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    untrained: Column,
    weight: Column | None = None,
    intercept: bool = True,
) -> Column:
    """Return the least-squares prediction of ``label``, or ``untrained`` on insufficient data."""
    estimator = GeneralizedLinearRegression(family="gaussian", fitIntercept=intercept)
    prediction = _fit_linear_predictor(estimator, train_df, features, label, weight)
    return untrained if prediction is None else prediction


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column, untrained: Column
) -> Column:
    """Return the predicted probability of ``label``, or ``untrained`` on insufficient data."""
    estimator = GeneralizedLinearRegression(family="binomial", tol=1e-4)
    log_odds = _fit_linear_predictor(estimator, train_df, features, label, None)
    return untrained if log_odds is None else 1 / (1 + exp(-log_odds))


def _fit_linear_predictor(
    estimator: GeneralizedLinearRegression,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None,
) -> Column | None:
    assembled_df = train_df.select(
        array_to_vector(array(*[col.cast("double") for col in features])).alias(
            "features"
        ),
        label.cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )
    row_count, min_label, max_label = assembled_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if row_count <= len(features) or min_label == max_label:
        log.warning(
            "no model can be fitted to %d examples with outcomes from %s to %s; "
            "the estimates follow a fixed rule instead",
            *(row_count, min_label, max_label),
        )
        return None
    model = estimator.setParams(regParam=L2_PENALTY, weightCol="weight").fit(
        assembled_df
    )
    terms = [
        feature * round(float(coefficient), COEFFICIENT_DIGITS)
        for feature, coefficient in zip(features, model.coefficients)
    ]
    return sum(terms, lit(round(model.intercept, COEFFICIENT_DIGITS)))
