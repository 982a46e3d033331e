"""Predefined queries that run the verification reports on a data folder's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.defaults import SPOT_CHECK_PATTERN
from matchlake.reports import verification
from matchlake.sources.data_folder import DataFolder


def verify_migration(
    spark: SparkSession, data_dir: str, pattern: str = SPOT_CHECK_PATTERN
) -> DataFrame:
    """Write all verification reports and return the summary of row counts and check results."""
    data = DataFolder(spark, data_dir)
    return verification.verify(data, pattern, data.sandbox())["summary"]


def find_users(
    spark: SparkSession, data_dir: str, pattern: str = SPOT_CHECK_PATTERN
) -> DataFrame:
    """Return users whose email matches the pattern."""
    return verification.filter_users_by_email(DataFolder(spark, data_dir), pattern)


def users_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by gender."""
    return verification.count_users_by_gender(DataFolder(spark, data_dir))


def hobbies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's own hobbies, sorted by count descending."""
    return verification.count_hobbies_by_user(DataFolder(spark, data_dir))


def user_hobby_ratings(
    spark: SparkSession, data_dir: str, pattern: str = SPOT_CHECK_PATTERN
) -> DataFrame:
    """Return each matching user's own hobbies with that user's ratings."""
    return verification.get_own_hobby_ratings(DataFolder(spark, data_dir), pattern)


def likes_by_user(
    spark: SparkSession, data_dir: str, pattern: str = SPOT_CHECK_PATTERN
) -> DataFrame:
    """Return likes sent by matching users, with sender and receiver emails."""
    return verification.get_sent_likes(DataFolder(spark, data_dir), pattern)


def messages_by_sender(
    spark: SparkSession, data_dir: str, pattern: str = SPOT_CHECK_PATTERN
) -> DataFrame:
    """Return messages sent by matching users, with sender and receiver emails."""
    return verification.get_sent_messages(DataFolder(spark, data_dir), pattern)


def interest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genders each user is interested in, sorted by email."""
    return verification.list_user_interests(DataFolder(spark, data_dir))


def multi_interest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users interested in two or more genders."""
    return verification.find_users_with_multiple_interests(DataFolder(spark, data_dir))
