"""Predefined analytical queries over a data folder's stored tables and friend requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import (
    conversations,
    engagement,
    friends,
    likes,
    pages,
    partners,
    similarity,
)
from matchlake.plans.friendships import first_request_per_pair, validate_friend_requests
from matchlake.sources.data_folder import DataFolder


def mutual_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who like each other, with the time of each match."""
    data = DataFolder(spark, data_dir)
    return likes.matches(data["likes"], data["nutzer"])


def like_to_chat_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of likes that were reciprocated, led to a message and received a reply.

    Shows where users drop off in the funnel from like to conversation.
    """
    data = DataFolder(spark, data_dir)
    return likes.compute_like_funnel(data["likes"], data["messages"])


def like_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank score, which gives more weight to likes from popular, selective users."""
    data = DataFolder(spark, data_dir)
    return likes.compute_pagerank(data["likes"], data["nutzer"])


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's message counts, initiator and mean reply delay."""
    return conversations.summarize_conversations(
        DataFolder(spark, data_dir)["messages"]
    )


def approx_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of reply delay per month."""
    return conversations.compute_reply_quantiles(
        DataFolder(spark, data_dir)["messages"]
    )


def message_burst_alerts(
    spark: SparkSession, data_dir: str, min_receivers: int = 15
) -> DataFrame:
    """Return senders who message at least ``min_receivers`` distinct users within one hour.

    Few users reach that rate manually, so it is a spam signal.
    """
    return conversations.detect_message_bursts(
        DataFolder(spark, data_dir)["messages"], min_receivers
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return like, match, message and chat partner counts per user."""
    return engagement.summarize_users(DataFolder(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and rolling 30-day active user counts."""
    data = DataFolder(spark, data_dir)
    return engagement.estimate_active_users(data["likes"], data["messages"])


def approx_dominant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters in likes or messages, with approximate counts.

    These accounts warrant moderator review and are the hot keys in every join on users.
    """
    return engagement.find_heavy_hitters(DataFolder(spark, data_dir))


def hobby_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many users have each hobby and how users rate it in others."""
    return engagement.summarize_hobbies(DataFolder(spark, data_dir))


def partner_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five nearby partners per user, based on mutual gender preference and hobby ratings."""
    return partners.suggest_partners(DataFolder(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three users with nearly the same hobbies as each user, regardless of location.

    Similarity scores are exact, and no nearer neighbour is missed.
    """
    return similarity.find_similar_users(DataFolder(spark, data_dir)["nutzer_hobby"])


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three new friends per user, ranked by mutual friend count."""
    return friends.suggest_friends(
        _get_requested_friendships(DataFolder(spark, data_dir))
    )


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component in the graph of accepted friendships."""
    data = DataFolder(spark, data_dir)
    return friends.find_friend_components(
        _get_requested_friendships(data), data["nutzer"]
    )


def build_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the profile serving table: pictures, friends, hobbies, likes and dislikes."""
    data = DataFolder(spark, data_dir)
    return pages.publish_pages(data.whole_model(), data.sandbox())[pages.PROFILE_PAGES]


def _get_requested_friendships(data: DataFolder) -> DataFrame:
    return first_request_per_pair(
        validate_friend_requests(data["account_requests"], data["nutzer"])
    )
