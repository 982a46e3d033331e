"""Aggregate each user's interests, hobbies and ratings into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, count, struct

from matchlake.model import MAX_RATING, MIN_RATING, Tables
from matchlake.operators.frames import union_all
from matchlake.operators.joins import broadcast_if_small, lookup_join
from matchlake.storage.scratch import materialize


def get_valid_ratings(tables: Tables) -> DataFrame:
    """Return the stored ratings between ``MIN_RATING`` and ``MAX_RATING``, inclusive."""
    return tables["nutzer_hobby_praeferenz"].filter(
        col("praeferenz").between(MIN_RATING, MAX_RATING)
    )


def with_owner_counts(user_hobbies: DataFrame) -> DataFrame:
    """Add ``owners``, the number of users with that hobby, to each user-hobby row."""
    counts = materialize(
        user_hobbies.groupBy("hobby_id").agg(count("*").alias("owners"))
    )
    return lookup_join(user_hobbies, broadcast_if_small(counts), "hobby_id")


def with_preferences(users: DataFrame, tables: Tables) -> DataFrame:
    """Add the arrays ``interests`` (gender ids), ``hobbies`` (hobby ids) and ``ratings`` (hobby_id, praeferenz).

    The arrays are deduplicated, so their size is bounded by the gender and hobby catalogues, not by data volume.
    """
    link_tables = {
        "interests": tables["interessiert_an"].select("nutzer_id", "interesse"),
        "hobbies": tables["nutzer_hobby"].select("nutzer_id", "hobby_id"),
        "ratings": get_valid_ratings(tables).select(
            "nutzer_id", struct("hobby_id", "praeferenz")
        ),
    }
    unioned = union_all(
        (df.toDF("id", name) for name, df in link_tables.items()), fill_missing=True
    )
    preferences = unioned.groupBy("id").agg(
        *(collect_set(name).alias(name) for name in link_tables)
    )
    return users.join(preferences, "id", "left").withColumns(
        {name: coalesce(name, array()) for name in link_tables}
    )
