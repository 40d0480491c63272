"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Column:
    """Fit a model of the boolean ``label_col`` on numeric ``feature_cols`` and return its probability expression.

    If either class is absent, no model can be fitted and the Laplace-smoothed positive rate is returned instead.
    """
    num_rows, num_positive = df.agg(count("*"), count_if(label_col)).first()
    if num_positive in (0, num_rows):
        return lit((num_positive + 1) / (num_rows + 2))
    feature_vector = array_to_vector(array(*feature_cols).cast("array<double>"))
    train_df = df.select(
        feature_vector.alias("features"), col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4).fit(train_df)
    log_odds = sum(
        (
            col(name) * float(coef)
            for name, coef in zip(feature_cols, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))
