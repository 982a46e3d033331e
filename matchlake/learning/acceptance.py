"""Predict whether a like will be accepted, using logistic regression on profile compatibility features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from matchlake.analytics.tastes import with_preferences
from matchlake.functions.times import timestamp_literal
from matchlake.learning.evaluation import Evaluation, area_under_roc
from matchlake.learning.logistic import with_probability
from matchlake.model import ACCEPTED, DECLINED, Tables
from matchlake.operators.joins import lookup_join, filter_existing_parents
from matchlake.storage.scratch import materialize

# SQL expressions over the ``giver`` and ``receiver`` structs. Null features are imputed with 0.
FEATURES = {
    "wanted_by_receiver": "array_contains(receiver.interests, giver.geschlecht_id)",
    "wanted_by_giver": "array_contains(giver.interests, receiver.geschlecht_id)",
    "same_town": "giver.ort = receiver.ort",
    "town_unknown": "giver.ort IS NULL OR receiver.ort IS NULL",
    "age_gap": "abs(datediff(giver.geburtsdatum, receiver.geburtsdatum)) / 365.25",
    "age_unknown": "giver.geburtsdatum IS NULL OR receiver.geburtsdatum IS NULL",
    "shared_hobbies": "size(array_intersect(giver.hobbies, receiver.hobbies))",
    "rating_of_hobbies": """
        aggregate(receiver.ratings, 0, (sum, r) -> sum + if(array_contains(giver.hobbies, r.hobby_id), r.praeferenz, 0))
    """,
    "giver_record": "giver_record",
    "receiver_record": "receiver_record",
}
# Number of pseudo-observations, half of them acceptances, used to smooth each user's acceptance rate.
PRIOR_PSEUDOCOUNT = 8


def evaluate_acceptance(tables: Tables, train_until: datetime) -> Evaluation:
    """Train on answered likes before ``train_until`` and predict a ``probability`` for the remaining ones.

    To prevent leakage, test likes contribute only their user pair to the predictions.
    """
    examples = materialize(_build_examples(tables, train_until))
    train_df = examples.filter("label IS NOT NULL")
    test_df = examples.filter("label IS NULL")
    predictions = with_probability(test_df, train_df).select(
        "liker_id", "liked_nutzer_id", "accepted", "probability"
    )
    return Evaluation(
        predictions, {"area_under_roc": area_under_roc(predictions, "accepted")}
    )


def _build_examples(tables: Tables, train_until: datetime) -> DataFrame:
    """Return answered likes with ``features`` and a ``label`` that is null outside the training period."""
    accepted = col("zustand") == ACCEPTED
    answered = tables["likes"].filter(
        col("zustand").isin(ACCEPTED, DECLINED)
        & expr("liker_id <> liked_nutzer_id AND zeitstempel IS NOT NULL")
    )
    label = when(
        col("zeitstempel") < timestamp_literal(train_until), accepted.cast("double")
    )
    likes = answered.select(
        "liker_id", "liked_nutzer_id", accepted.alias("accepted"), label.alias("label")
    )
    likes = materialize(
        filter_existing_parents(likes, tables["nutzer"], "liker_id", "liked_nutzer_id")
    )
    profiles = materialize(
        with_preferences(
            tables["nutzer"].select("id", "geschlecht_id", "ort", "geburtsdatum"),
            tables,
        )
    )

    df = likes
    for role, join_key in (("giver", "liker_id"), ("receiver", "liked_nutzer_id")):
        df = lookup_join(
            df,
            profiles.select("id", struct(*profiles.columns).alias(role)),
            {join_key: "id"},
        )
        df = _with_acceptance_rate(df, likes, join_key, f"{role}_record")
    feature_values = array(
        *(expr(f"coalesce(double({feature}), 0)") for feature in FEATURES.values())
    )
    return df.select(*likes.columns, array_to_vector(feature_values).alias("features"))


def _with_acceptance_rate(
    df: DataFrame, likes: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add the smoothed training acceptance rate per ``join_key``, excluding each row's own label (leave-one-out)."""
    counts = likes.groupBy(join_key).agg(
        zeroifnull(F.sum("label")).alias("yes"), count("label").alias("answers")
    )
    num_accepted = col("yes") - zeroifnull("label")
    num_answered = col("answers") - isnotnull("label").cast("int")
    smoothed_rate = (num_accepted + PRIOR_PSEUDOCOUNT / 2) / (
        num_answered + PRIOR_PSEUDOCOUNT
    )
    return (
        lookup_join(df, counts, join_key)
        .withColumn(output_col, smoothed_rate)
        .drop("yes", "answers")
    )
