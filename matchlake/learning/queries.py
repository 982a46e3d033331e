"""Predefined queries that train a model on a data folder and return its predictions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from matchlake.learning import (
    abuse,
    acceptance,
    identities,
    link_reviews,
    moderation,
    ratings,
    segments,
)
from matchlake.sources.data_folder import DataFolder

TRAIN_UNTIL = datetime(2025, 1, 1, tzinfo=timezone.utc)


def predict_hobby_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted value of each held-out hobby rating."""
    data = DataFolder(spark, data_dir)
    evaluation = ratings.evaluate_ratings(data)
    evaluation.report("hobby_ratings", data.sandbox())
    return evaluation.predictions


def predict_like_acceptance(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the outcome and predicted acceptance probability of each answered like from ``train_until`` onwards."""
    data = DataFolder(spark, data_dir)
    evaluation = acceptance.evaluate_acceptance(data, train_until)
    evaluation.report("like_acceptance", data.sandbox())
    return evaluation.predictions


def segment_users_by_hobby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by hobby similarity."""
    return segments.segment_users(DataFolder(spark, data_dir))


def link_similar_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export record and stored user with its resolved ``person_id``."""
    return identities.link_identities(DataFolder(spark, data_dir))


def detect_abusive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's abuse score and the reasons for it."""
    return abuse.score_accounts(DataFolder(spark, data_dir))


def predict_moderation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability of an abusive verdict, using a model trained on past moderator verdicts."""
    data = DataFolder(spark, data_dir)
    evaluation = moderation.evaluate_verdicts(data, data["moderation_decisions"])
    evaluation.report("moderation_verdicts", data.sandbox())
    return evaluation.predictions


def review_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manually reviewed record pair and whether the automatic linkage agrees with the review."""
    data = DataFolder(spark, data_dir)
    evaluation = link_reviews.evaluate_links(
        identities.link_identities(data), data["identity_reviews"]
    )
    evaluation.report("identity_links", data.sandbox())
    return evaluation.predictions
