"""Pseudonymized users, likes and messages for reporting roles, without ids, contact data, text or rare attribute combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aes_encrypt, col, count, count_if, lit, lower, when

from matchlake.functions.times import utc_day
from matchlake.model import Tables
from matchlake.operators.frames import union_all
from matchlake.operators.joins import lookup_join
from matchlake.operators.keys import with_label
from matchlake.privacy.encryption import key_literal
from matchlake.storage.store import Snapshot, Store

PSEUDONYMS = "pseudonyms"
USERS = "reporting_users"
LIKES = "reporting_likes"
MESSAGES = "reporting_messages"
MIN_GROUP_SIZE = 5

_QUASI_IDENTIFIERS = ("birth_decade", "region", "geschlecht")


def publish_copy(
    tables: Tables,
    target: Store,
    mapping_store: Store,
    key: bytes,
    min_group_size: int = MIN_GROUP_SIZE,
) -> Snapshot:
    """Commit the three reporting tables to ``target`` and the pseudonym-to-id mapping to ``mapping_store``.

    A pseudonym is the id encrypted with a block cipher, so it is unique and deterministic for a given key. A user's
    quasi-identifiers are suppressed unless at least ``min_group_size`` users share all three.
    """
    if target.root == mapping_store.root:
        raise ValueError("the mapping must be kept apart from the copy")
    pseudonym = lower(
        F.hex(aes_encrypt(col("id").cast("string"), key_literal(key), lit("ECB")))
    )
    users = tables["nutzer"].withColumn("pseudonym", pseudonym)
    pseudonyms = mapping_store.save(
        "pseudonymise", **{PSEUDONYMS: users.selectExpr("id AS nutzer_id", "pseudonym")}
    )[PSEUDONYMS]

    generalized = with_label(
        users, tables["geschlecht"], "geschlecht_id", "geschlecht"
    ).selectExpr(
        "pseudonym",
        "int(floor(year(geburtsdatum) / 10) * 10) AS birth_decade",
        "left(plz, 2) AS region",
        "geschlecht",
    )
    groups = generalized.groupBy(*_QUASI_IDENTIFIERS).agg(
        (count("*") < min_group_size).alias("suppressed")
    )
    masked_columns = {
        name: when(~col("suppressed"), col(name)) for name in _QUASI_IDENTIFIERS
    }

    def pseudonymize_interactions(
        df: DataFrame, sender_column: str, receiver_column: str, *extra_columns: str
    ) -> DataFrame:
        df = df.select(
            sender_column,
            receiver_column,
            utc_day("zeitstempel").alias("day"),
            *extra_columns,
        )
        pseudonymized = with_label(
            with_label(df, pseudonyms, sender_column, "sender"),
            pseudonyms,
            receiver_column,
            "receiver",
        )
        return pseudonymized.select("sender", "receiver", "day", *extra_columns)

    reporting_tables = {
        USERS: lookup_join(generalized, groups, _QUASI_IDENTIFIERS, match_nulls=True)
        .withColumns(masked_columns)
        .orderBy("pseudonym"),
        LIKES: pseudonymize_interactions(
            tables["likes"], "liker_id", "liked_nutzer_id", "zustand"
        ),
        MESSAGES: pseudonymize_interactions(
            tables["messages"], "sending_nutzer_id", "receiving_nutzer_id"
        ),
    }
    return target.save("publish_copy", **reporting_tables)


def activity_per_pseudonym(reporting_tables: Tables) -> DataFrame:
    """Return the reporting users with counts of likes and messages sent and received, and the last day they sent either."""
    events_by_role = {
        "likes_given": reporting_tables[LIKES].selectExpr("sender AS pseudonym", "day"),
        "likes_received": reporting_tables[LIKES].selectExpr("receiver AS pseudonym"),
        "messages_sent": reporting_tables[MESSAGES].selectExpr(
            "sender AS pseudonym", "day"
        ),
        "messages_received": reporting_tables[MESSAGES].selectExpr(
            "receiver AS pseudonym"
        ),
    }
    events = union_all(
        (df.withColumn("role", lit(role)) for role, df in events_by_role.items()),
        fill_missing=True,
    )
    counts = [count_if(col("role") == role).alias(role) for role in events_by_role]
    totals = events.groupBy("pseudonym").agg(
        *counts, F.max("day").alias("last_active_day")
    )
    return (
        reporting_tables[USERS]
        .join(totals, "pseudonym", "left")
        .fillna(0, list(events_by_role))
    )
