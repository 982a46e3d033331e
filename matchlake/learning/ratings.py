"""Predict how a user would rate a hobby.

A rating is modelled as the global mean plus a few additive effects, fitted sequentially. Each effect is the mean
residual within a group, shrunk towards zero for small groups. Users have only a handful of ratings each, which is
too sparse for a latent factor model. An unseen user or hobby contributes no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from matchlake.analytics.tastes import get_valid_ratings, with_owner_counts
from matchlake.learning.evaluation import Evaluation
from matchlake.model import MAX_RATING, MIN_RATING, Tables
from matchlake.operators.joins import broadcast_if_small, lookup_join
from matchlake.storage.scratch import materialize

# Each effect's grouping columns and the pseudocount that shrinks it towards zero.
EFFECTS = (
    (("hobby_id",), 1),
    (("owned",), 1),
    (("main_hobby", "hobby_id"), 4),
    (("nutzer_id",), 3),
)
NUM_FOLDS = 5


def evaluate_ratings(tables: Tables) -> Evaluation:
    """Evaluate the model on an 80/20 train/test split. The baseline predicts each hobby's mean rating."""
    fold = pmod(
        pmod("nutzer_id", lit(NUM_FOLDS)) + pmod("hobby_id", lit(NUM_FOLDS)),
        lit(NUM_FOLDS),
    )
    ratings = get_valid_ratings(tables).withColumnRenamed("praeferenz", "actual")
    examples = ratings.withColumn("known", when(fold != 0, col("actual")))

    predictions = materialize(
        predict_ratings(examples, tables["nutzer_hobby"]).filter("known IS NULL")
    )
    hobby_means = examples.groupBy("hobby_id").agg(avg("known").alias("hobby_mean"))
    baseline = coalesce("hobby_mean", _global_mean(examples))
    metrics = (
        lookup_join(predictions, broadcast_if_small(hobby_means), "hobby_id")
        .withColumn("baseline", baseline)
        .agg(_rmse("predicted").alias("rmse"), _rmse("baseline").alias("baseline_rmse"))
    )
    return Evaluation(
        predictions.select("nutzer_id", "hobby_id", "actual", "predicted"),
        metrics.first().asDict(),
    )


def predict_ratings(df: DataFrame, user_hobbies: DataFrame) -> DataFrame:
    """Add ``predicted`` to (nutzer_id, hobby_id, known) rows, training on those where ``known`` is not null."""
    fitted = materialize(
        _with_features(df, user_hobbies).withColumn("predicted", _global_mean(df))
    )
    for group_cols, prior_weight in EFFECTS:
        effect = F.sum(col("known") - col("predicted")) / (
            count("known") + prior_weight
        )
        effects = broadcast_if_small(
            materialize(fitted.groupBy(*group_cols).agg(effect.alias("effect")))
        )
        adjusted = col("predicted") + zeroifnull("effect")
        fitted = (
            lookup_join(fitted, effects, group_cols)
            .withColumn("predicted", adjusted)
            .drop("effect")
        )
    clipped = least(greatest("predicted", lit(MIN_RATING)), lit(MAX_RATING))
    return fitted.select(*df.columns, clipped.alias("predicted"))


def _with_features(df: DataFrame, user_hobbies: DataFrame) -> DataFrame:
    """Add ``owned`` (whether the user has the hobby) and ``main_hobby`` (their most popular one, a proxy for taste)."""
    main_hobby = max_by("hobby_id", struct("owners", "hobby_id")).alias("main_hobby")
    user_features = (
        with_owner_counts(user_hobbies)
        .groupBy("nutzer_id")
        .agg(main_hobby, collect_set("hobby_id").alias("own"))
    )
    has_hobby = coalesce(array_contains("own", col("hobby_id")), lit(False))
    return (
        lookup_join(df, user_features, "nutzer_id")
        .withColumn("owned", has_hobby)
        .drop("own")
    )


def _global_mean(df: DataFrame) -> Column:
    return df.agg(zeroifnull(avg("known"))).scalar()


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg((col(prediction_col) - col("actual")) ** 2))
