"""Matches, popularity ranking and the like-to-conversation funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from matchlake.analytics.conversations import get_message_events
from matchlake.functions.times import MICROS_PER_SECOND, micros_between, utc_month
from matchlake.operators.graph import page_rank
from matchlake.operators.joins import lookup_join, filter_existing_parents, with_totals
from matchlake.operators.keys import USER_PAIR_COLUMNS, unordered_pair
from matchlake.storage.scratch import materialize


def likes_by_pair(likes: DataFrame, how: str = "inner") -> DataFrame:
    """Return pairs of distinct users with the status and timestamp of each user's like in ``like_1`` and ``like_2``.

    An inner join keeps only mutual likes and also supports streaming input.
    """
    like_struct = struct("zustand", "zeitstempel")
    pair_cols = unordered_pair("liker_id", "liked_nutzer_id")
    first_user_likes = likes.filter("liker_id < liked_nutzer_id").select(
        *pair_cols, like_struct.alias("like_1")
    )
    second_user_likes = likes.filter("liker_id > liked_nutzer_id").select(
        *pair_cols, like_struct.alias("like_2")
    )
    return first_user_likes.join(second_user_likes, list(USER_PAIR_COLUMNS), how)


def matches(likes: DataFrame, users: DataFrame) -> DataFrame:
    """Return mutual likes between existing users, with the first liker and the time between the two likes."""
    liked_at_1 = col("like_1.zeitstempel")
    liked_at_2 = col("like_2.zeitstempel")
    wait_micros = F.abs(micros_between(liked_at_1, liked_at_2))
    return filter_existing_parents(
        likes_by_pair(likes), users, *USER_PAIR_COLUMNS
    ).select(
        *USER_PAIR_COLUMNS,
        col("like_1.zustand").alias("zustand_1"),
        col("like_2.zustand").alias("zustand_2"),
        when(wait_micros.isNotNull(), greatest(liked_at_1, liked_at_2)).alias(
            "matched_at"
        ),
        call_function("div", wait_micros, lit(MICROS_PER_SECOND)).alias("wait_seconds"),
        when(liked_at_1 < liked_at_2, col(USER_PAIR_COLUMNS[0]))
        .when(liked_at_2 < liked_at_1, col(USER_PAIR_COLUMNS[1]))
        .alias("first_liker_id"),
    )


def compute_like_funnel(likes: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the likes sent each month and how many were reciprocated, led to a message and received a reply."""
    pairs = materialize(likes_by_pair(likes, "full"))

    def build_message_aggs(side: int) -> list[Column]:
        sent_at = when(col("sender") == col(f"nutzer_id_{side}"), col("zeitstempel"))
        first_sent_after_like = F.min(
            when(sent_at >= col(f"like_{side}.zeitstempel"), sent_at)
        )
        return [
            first_sent_after_like.alias(f"opening_{side}"),
            F.max(sent_at).alias(f"latest_{side}"),
        ]

    def build_outcome(liker_side: int, liked_side: int) -> Column:
        return struct(
            utc_month(f"like_{liker_side}.zeitstempel").alias("like_month"),
            isnotnull(f"like_{liked_side}").alias("returned"),
            isnotnull(f"opening_{liker_side}").alias("wrote"),
            (col(f"latest_{liked_side}") > col(f"opening_{liker_side}")).alias(
                "answered"
            ),
        )

    message_times = (
        lookup_join(get_message_events(messages), pairs, USER_PAIR_COLUMNS, "inner")
        .groupBy(*USER_PAIR_COLUMNS)
        .agg(*build_message_aggs(1), *build_message_aggs(2))
    )
    outcomes = pairs.join(message_times, list(USER_PAIR_COLUMNS), "left").select(
        inline(array(build_outcome(1, 2), build_outcome(2, 1)))
    )
    return (
        outcomes.filter("like_month IS NOT NULL")
        .groupBy("like_month")
        .agg(
            count("*").alias("like_count"),
            *(
                count_if(stage).alias(stage)
                for stage in ("returned", "wrote", "answered")
            ),
        )
    )


def compute_pagerank(
    likes: DataFrame, users: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank on the like graph. Likes from high-rank users with low out-degree weigh most."""
    non_self_likes = likes.filter("liker_id <> liked_nutzer_id").select(
        "liker_id", "liked_nutzer_id"
    )
    edges = materialize(
        filter_existing_parents(non_self_likes, users, *non_self_likes.columns)
    )
    scores = page_rank(users, edges, iterations, damping)
    scores_with_counts = with_totals(
        scores, {"likes_received": edges.selectExpr("liked_nutzer_id", "1")}
    )
    return scores_with_counts.withColumnRenamed("id", "nutzer_id")
