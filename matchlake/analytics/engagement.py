"""User activity metrics and hobby statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    inline,
    lit,
    sequence,
    when,
)

from matchlake.analytics.tastes import get_valid_ratings
from matchlake.functions.sketches import estimate_union_cardinality, distinct_sketch
from matchlake.functions.times import utc_day
from matchlake.model import DECLINED, Tables
from matchlake.operators.frames import union_all
from matchlake.operators.joins import filter_existing_parents

CONTACT_COUNTS = ("likes_given", "likes_received", "messages_sent", "messages_received")
ROLES = {
    "liker": ("likes", "liker_id"),
    "liked": ("likes", "liked_nutzer_id"),
    "sender": ("messages", "sending_nutzer_id"),
    "receiver": ("messages", "receiving_nutzer_id"),
}


def aggregate_contacts(likes: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate likes and messages per (``id``, ``other``) pair, from the perspective of ``id``.

    Returns the ``CONTACT_COUNTS`` columns, ``declined`` (whether ``other`` declined a like) and ``last_active_at``.
    """

    def split_by_direction(
        df: DataFrame,
        actor_col: str,
        target_col: str,
        sent_col: str,
        received_col: str,
        *extra_exprs: str,
    ) -> list[DataFrame]:
        return [
            df.selectExpr(
                f"{actor_col} AS id",
                f"{target_col} AS other",
                f"1 AS {sent_col}",
                "zeitstempel",
                *extra_exprs,
            ),
            df.selectExpr(
                f"{target_col} AS id", f"{actor_col} AS other", f"1 AS {received_col}"
            ),
        ]

    declined_expr = f"zustand = '{DECLINED}' AS declined"
    events = [
        *split_by_direction(
            likes,
            "liker_id",
            "liked_nutzer_id",
            "likes_given",
            "likes_received",
            declined_expr,
        ),
        *split_by_direction(
            messages,
            "sending_nutzer_id",
            "receiving_nutzer_id",
            "messages_sent",
            "messages_received",
        ),
    ]
    return (
        union_all(events, fill_missing=True)
        .filter("id IS NOT NULL")
        .groupBy("id", "other")
        .agg(
            *(count(name).alias(name) for name in CONTACT_COUNTS),
            bool_or("declined").alias("declined"),
            F.max("zeitstempel").alias("last_active_at"),
        )
    )


def summarize_users(tables: Tables) -> DataFrame:
    """Return one row per user with like, match, message and chat partner counts and the last activity time."""
    is_other_user = col("other") != col("id")
    totals = (
        aggregate_contacts(tables["likes"], tables["messages"])
        .groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in CONTACT_COUNTS),
            count_if(
                is_other_user & F.expr("likes_given > 0 AND likes_received > 0")
            ).alias("match_count"),
            count_if(
                is_other_user & F.expr("messages_sent + messages_received > 0")
            ).alias("chat_partners"),
            F.max("last_active_at").alias("last_active_at"),
        )
    )
    count_cols = [
        "likes_given",
        "likes_received",
        "match_count",
        "messages_sent",
        "messages_received",
        "chat_partners",
    ]
    users = (
        tables["nutzer"].select("id").join(totals, "id", "left").fillna(0, count_cols)
    )
    return users.select(col("id").alias("nutzer_id"), *count_cols, "last_active_at")


def estimate_active_users(
    likes: DataFrame, messages: DataFrame, days: int = 30
) -> DataFrame:
    """Return the action count and approximate daily and rolling ``days``-day active users for each day with activity.

    Actions are scanned once to build a HyperLogLog sketch per day. The rolling count only merges those sketches.
    """
    actions = likes.select("liker_id", "zeitstempel").union(
        messages.select("sending_nutzer_id", "zeitstempel")
    )
    daily_sketches = (
        actions.toDF("actor", "time")
        .dropna()
        .groupBy(utc_day("time").alias("day"))
        .agg(count("*").alias("actions"), distinct_sketch("actor").alias("actors"))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "age").alias("active_day"))
        .agg(
            F.max(when(is_same_day, col("actions"))).alias("action_count"),
            F.max(when(is_same_day, hll_sketch_estimate("actors"))).alias(
                "daily_users"
            ),
            estimate_union_cardinality("actors").alias(f"users_{days}_days"),
        )
        .filter("action_count IS NOT NULL")
    )


def find_heavy_hitters(tables: Tables, min_share: float = 0.005) -> DataFrame:
    """Return ids that account for at least ``min_share`` of a role's rows. Ids above half that share may also appear.

    Each task keeps one fixed-size frequent-items sketch per role, so no ids are shuffled.
    """
    ids = union_all(
        tables[table].select(lit(role).alias("role"), col(column).alias("id")).dropna()
        for role, (table, column) in ROLES.items()
    )
    # These sizes keep the sketch's count error below a tenth of min_share.
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    role_stats = ids.groupBy("role").agg(
        count("*").alias("role_rows"),
        F.expr(f"approx_top_k(id, {top_k}, {max_items_tracked}) AS frequent"),
    )
    estimates = role_stats.select(
        "role", inline("frequent").alias("nutzer_id", "approx_rows"), "role_rows"
    )
    return estimates.filter(col("approx_rows") >= 0.75 * min_share * col("role_rows"))


def summarize_hobbies(tables: Tables) -> DataFrame:
    """Return the owner count and rating statistics for each hobby, counting only existing users."""
    user_hobbies = tables["nutzer_hobby"].distinct().withColumn("owned", lit(True))
    hobbies_with_ratings = user_hobbies.join(
        get_valid_ratings(tables), ["nutzer_id", "hobby_id"], "full"
    )
    rating = col("praeferenz")
    count_exprs = {
        "owners": count("owned"),
        "raters": count(rating),
        "fans": count_if(rating > 0),
        "critics": count_if(rating < 0),
        "owning_raters": count_if(col("owned") & rating.isNotNull()),
    }
    hobby_stats = (
        filter_existing_parents(hobbies_with_ratings, tables["nutzer"], "nutzer_id")
        .groupBy("hobby_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            avg(rating).alias("mean_rating"),
        )
    )
    return (
        tables["hobby"]
        .withColumnRenamed("id", "hobby_id")
        .join(hobby_stats, "hobby_id", "left")
        .fillna(0, [*count_exprs])
    )
