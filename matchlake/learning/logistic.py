"""Logistic regression for the binary classifiers, fitted on all labelled rows."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, exp, lit, zip_with

REGULARIZATION = 0.001


def with_probability(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` (features, label) and add the ``probability`` of label 1, or 0.5 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return df.withColumn("probability", lit(0.5))
    model = LogisticRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-4
    ).fit(train_df)
    # Send only the coefficients to the executors. The fitted model references its session, which Spark cannot
    # serialize once any job in that session has collected observed metrics during a write.
    terms = zip_with(
        vector_to_array("features"),
        lit(model.coefficients.toArray().tolist()),
        lambda x, w: x * w,
    )
    margin = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return df.withColumn("probability", 1 / (1 + exp(-margin)))
