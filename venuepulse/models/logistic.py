"""Logistic regression with a fallback for empty training data."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Scorer = Callable[[DataFrame], DataFrame]


def fit_scorer(
    train_df: DataFrame, output_col: str, regularization: float, iterations: int
) -> Scorer:
    """Fit on ``features`` and a binary ``label``, and return a function that adds P(label = 1) as ``output_col``."""
    if train_df.isEmpty():
        return lambda df: df.withColumn(output_col, lit(0.5))
    estimator = LogisticRegression(
        family="binomial", regParam=regularization, maxIter=iterations
    )
    model = estimator.fit(train_df)
    return lambda df: model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
