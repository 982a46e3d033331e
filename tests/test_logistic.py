"""Test that probabilities computed from the coefficients match the fitted model's predictions."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from matchlake.learning.logistic import REGULARIZATION, with_probability
from matchlake.operators.joins import measured
from tests.support import values


def make_training_df(spark, label_expr):
    features = array_to_vector(expr("array(id / 10, double(id % 3), 0D)")).alias(
        "features"
    )
    return spark.range(30, numPartitions=1).select(
        features, expr(f"double({label_expr}) AS label")
    )


def test_probabilities_match_fitted_model_after_observed_write(spark):
    measured(spark.range(1))
    training_df = make_training_df(spark, "id + id % 7 > 15")
    model = LogisticRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-4
    ).fit(training_df)
    for row in with_probability(training_df, training_df).collect():
        assert row.probability == pytest.approx(
            model.predictProbability(row.features)[1]
        )


@pytest.mark.parametrize("label", [0, 1])
def test_probability_equals_label_for_single_class_training_data(spark, label):
    training_df = make_training_df(spark, label)
    assert {*values(with_probability(training_df, training_df), "probability")} == {
        label
    }
