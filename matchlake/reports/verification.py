"""Row counts, distributions, spot checks and validation results for the stored tables.

A ``pattern`` is a case-insensitive SQL LIKE pattern matched against a user's full email: ``%`` matches any string
and ``_`` matches a single character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    when,
)

from matchlake.model import Tables
from matchlake.operators.frames import union_all
from matchlake.operators.joins import broadcast_if_small, filter_existing_parents
from matchlake.operators.keys import with_email, with_label
from matchlake.storage.store import Snapshot, Store

# (pass message, fail message) for each check.
VERDICTS = {
    "multi_interessen_ok": (
        "OK: Mehrfach-Interessen vorhanden",
        "WARN: Keine Person mit mehreren Interessen gefunden",
    ),
    "keine_duplikate_ok": (
        "OK",
        "FEHLER: Duplikate in interessiert_an (gleiche Person/Geschlecht mehrfach)",
    ),
    "abdeckung_ok": ("OK", "WARN: Es gibt Nutzer ohne Eintrag in interessiert_an"),
}
COUNT_TABLES = {
    "user_count": "nutzer",
    "hobby_count": "hobby",
    "like_count": "likes",
    "message_count": "messages",
}


def verify(tables: Tables, pattern: str, report_store: Store) -> Snapshot:
    """Write all verification reports to ``report_store``, one dataset per report."""
    return report_store.save(
        "verify",
        summary=summary(tables),
        find_users=filter_users_by_email(tables, pattern),
        users_per_gender=count_users_by_gender(tables),
        hobbies_per_user=count_hobbies_by_user(tables),
        user_hobby_ratings=get_own_hobby_ratings(tables, pattern),
        likes_by_user=get_sent_likes(tables, pattern),
        messages_by_sender=get_sent_messages(tables, pattern),
        interest_listing=list_user_interests(tables),
        multi_interest_users=find_users_with_multiple_interests(tables),
    )


def summary(tables: Tables) -> DataFrame:
    """Return one row with the four table counts and the results of the three checks on the interest table."""
    link_counts = tables["interessiert_an"].groupBy("nutzer_id", "interesse").count()
    interest_stats = link_counts.groupBy(col("nutzer_id").alias("id")).agg(
        count("interesse").alias("interests"), F.max("count").alias("copies")
    )
    user_stats = tables["nutzer"].select("id").join(interest_stats, "id", "full")
    flags = user_stats.selectExpr(
        "interests > 1 AS several",
        "copies > 1 AS doubled",
        "interests IS NULL AS unlinked",
    )
    row_markers = [
        tables[name].select(lit(True).alias(metric))
        for metric, name in COUNT_TABLES.items()
    ]
    pass_conditions = [
        count_if("several") > 0,
        count_if("doubled") == 0,
        count_if("unlinked") == 0,
    ]
    return union_all([flags, *row_markers], fill_missing=True).agg(
        *(count(metric).alias(metric) for metric in COUNT_TABLES),
        *(
            when(condition, pass_message).otherwise(fail_message).alias(name)
            for condition, (name, (pass_message, fail_message)) in zip(
                pass_conditions, VERDICTS.items(), strict=True
            )
        ),
    )


def filter_users_by_email(tables: Tables, pattern: str) -> DataFrame:
    """Return users whose email matches the pattern."""
    return tables["nutzer"].filter(col("email").ilike(pattern))


def count_users_by_gender(tables: Tables) -> DataFrame:
    """Count users by gender label. Users with no known gender are grouped under null."""
    counts_by_id = tables["nutzer"].groupBy("geschlecht_id").count()
    labeled_counts = with_label(
        counts_by_id, tables["geschlecht"], "geschlecht_id", "geschlechtsidentitaet"
    )
    return labeled_counts.groupBy("geschlechtsidentitaet").agg(
        F.sum("count").alias("user_count")
    )


def count_hobbies_by_user(tables: Tables) -> DataFrame:
    """Count each user's own hobbies, sorted by count descending. Users without hobbies are omitted."""
    counts = (
        tables["nutzer_hobby"]
        .groupBy(col("nutzer_id").alias("id"))
        .agg(count("*").alias("hobby_count"))
    )
    return (
        tables["nutzer"]
        .join(counts, "id")
        .select("email", "hobby_count")
        .orderBy(desc("hobby_count"), "email")
    )


def get_own_hobby_ratings(tables: Tables, pattern: str) -> DataFrame:
    """Return each matching user's own hobbies with that user's rating, or null if unrated."""
    users = _select_users(tables, pattern)
    user_hobbies = with_email(
        tables["nutzer_hobby"], users, "nutzer_id"
    ).dropDuplicates(["nutzer_id", "hobby_id"])
    ratings = filter_existing_parents(
        tables["nutzer_hobby_praeferenz"], users, "nutzer_id"
    )
    hobby_ratings = user_hobbies.join(ratings, ["nutzer_id", "hobby_id"], "left")
    labeled_ratings = with_label(
        hobby_ratings, tables["hobby"], "hobby_id", "hobby_name", "inner"
    )
    return labeled_ratings.select("email", "hobby_name", "praeferenz")


def get_sent_likes(tables: Tables, pattern: str) -> DataFrame:
    """Return likes sent by matching users to existing users."""
    sent_likes = with_email(
        tables["likes"], _select_users(tables, pattern), "liker_id", "liker"
    )
    enriched_likes = with_email(
        sent_likes, tables["nutzer"], "liked_nutzer_id", "liked"
    )
    return enriched_likes.select("liker", "liked", "zustand", "zeitstempel")


def get_sent_messages(tables: Tables, pattern: str) -> DataFrame:
    """Return messages sent by matching users to existing users."""
    sent_messages = with_email(
        tables["messages"],
        _select_users(tables, pattern),
        "sending_nutzer_id",
        "sender",
    )
    enriched_messages = with_email(
        sent_messages, tables["nutzer"], "receiving_nutzer_id", "receiver"
    )
    return enriched_messages.select(
        "id", "sender", "receiver", "content", "zeitstempel"
    )


def list_user_interests(tables: Tables) -> DataFrame:
    """List the genders each user is interested in, sorted by email."""
    interests = with_email(
        _join_interest_labels(tables), tables["nutzer"], "nutzer_id", "nutzer"
    )
    return interests.select("nutzer", col("label").alias("interessiert_an")).orderBy(
        "nutzer", "interessiert_an"
    )


def find_users_with_multiple_interests(tables: Tables) -> DataFrame:
    """Return users interested in two or more genders, with sorted labels, ordered by interest count descending."""
    interests_by_user = (
        _join_interest_labels(tables)
        .groupBy(col("nutzer_id").alias("id"))
        .agg(
            size(collect_set("interesse")).cast("bigint").alias("interessen_anzahl"),
            array_join(sort_array(collect_set("label")), ", ").alias(
                "interessen_liste"
            ),
        )
    )
    users = (
        tables["nutzer"]
        .select("id", "email")
        .join(interests_by_user.filter("interessen_anzahl >= 2"), "id")
    )
    return users.orderBy(desc("interessen_anzahl"), "email")


def _select_users(tables: Tables, pattern: str) -> DataFrame:
    """Select matching users and broadcast them if few (typical for spot checks) to avoid shuffling large tables."""
    return broadcast_if_small(
        filter_users_by_email(tables, pattern).select("id", "email")
    )


def _join_interest_labels(tables: Tables) -> DataFrame:
    return with_label(
        tables["interessiert_an"], tables["geschlecht"], "interesse", "label", "inner"
    )
