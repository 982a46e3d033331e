"""Train a classifier on moderator verdicts to detect abusive behaviour in unreported accounts."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, crc32, log1p, max_by

from matchlake.learning.abuse import SIGNALS, compute_account_signals
from matchlake.learning.evaluation import (
    Evaluation,
    area_under_roc,
    precision_and_recall,
)
from matchlake.learning.logistic import with_probability
from matchlake.model import Tables
from matchlake.storage.scratch import materialize

ABUSIVE, CLEARED = "abusive", "cleared"
# Include the total action count so the model can distinguish high activity from unwanted contact.
FEATURES = (*SIGNALS, "actions")
NUM_FOLDS = 5


def evaluate_verdicts(tables: Tables, decisions: DataFrame) -> Evaluation:
    """Score every user, with or without a verdict, giving (nutzer_id, abusive, held_out, probability, flagged).

    ``abusive`` reflects the latest abusive or cleared verdict, and is null if there is none. One fifth of the users are
    held out: their verdicts are excluded from training and used to compute the metrics. Only reported accounts have
    verdicts, so ``probability`` is the probability of an abusive verdict conditional on being reported.
    """
    resolved_decisions = decisions.filter(col("verdict").isin(ABUSIVE, CLEARED))
    latest_verdicts = resolved_decisions.groupBy("nutzer_id").agg(
        (max_by("verdict", "decision_id") == ABUSIVE).alias("abusive")
    )
    accounts = compute_account_signals(tables).select(
        col("id").alias("nutzer_id"),
        (crc32(col("id").cast("string")) % NUM_FOLDS == 0).alias("held_out"),
        array_to_vector(array(*map(log1p, FEATURES))).alias("features"),
    )
    accounts = materialize(accounts.join(latest_verdicts, "nutzer_id", "left"))

    train_df = accounts.filter("abusive IS NOT NULL AND NOT held_out").selectExpr(
        "features", "double(abusive) AS label"
    )
    predictions = with_probability(accounts, train_df).selectExpr(
        "nutzer_id",
        "abusive",
        "held_out",
        "probability",
        "probability > 0.5 AS flagged",
    )
    test_df = predictions.filter("held_out AND abusive IS NOT NULL")
    metrics = precision_and_recall(test_df, "flagged", "abusive")
    return Evaluation(
        predictions, metrics | {"area_under_roc": area_under_roc(test_df, "abusive")}
    )
