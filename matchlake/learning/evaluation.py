"""Results and metrics for evaluating models on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, try_divide

from matchlake.operators.frames import literal_frame
from matchlake.storage.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions and its metrics on held-out rows. A metric is None if there is no data to compute it."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def report(self, model: str, store: Store) -> None:
        """Log the metrics and add them to the ``model_metrics`` report."""
        logger.info("%s: %s", model, self.metrics)
        rows = [
            {"model": model, "metric": name, "value": value}
            for name, value in self.metrics.items()
        ]
        transaction = store.begin()
        transaction.report(
            "model_metrics",
            literal_frame(
                store.spark, rows, "model string, metric string, value double"
            ),
        )
        transaction.commit(f"evaluate {model}")


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of ``probability`` for the non-null boolean ``label_col``, or None if a class is missing."""
    if predictions.select(label_col).distinct().count() < 2:
        return None
    labelled = predictions.withColumn("label", col(label_col).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )


def precision_and_recall(
    predictions: DataFrame, prediction_col: str, label_col: str
) -> dict[str, float | None]:
    """Compute precision and recall from two boolean columns, ignoring rows where either is null."""
    true_positives = count_if(col(prediction_col) & col(label_col))
    precision, recall = (
        try_divide(true_positives, count_if(column))
        for column in (prediction_col, label_col)
    )
    non_null_df = predictions.dropna(subset=[prediction_col, label_col])
    return (
        non_null_df.agg(precision.alias("precision"), recall.alias("recall"))
        .first()
        .asDict()
    )
