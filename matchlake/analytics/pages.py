"""Denormalized serving table that lets the app load a profile with a single lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, count, sort_array, when

from matchlake.analytics.tastes import get_valid_ratings
from matchlake.model import ACCEPTED, Tables
from matchlake.operators.frames import union_all
from matchlake.operators.graph import symmetrize_edges
from matchlake.operators.joins import lookup_join, filter_existing_parents
from matchlake.operators.keys import USER_PAIR_COLUMNS, with_label
from matchlake.storage.store import Snapshot, Store

PROFILE_PAGES = "profile_pages"


def publish_pages(tables: Tables, target: Store) -> Snapshot:
    """Overwrite the ``PROFILE_PAGES`` table in the target store."""
    return target.save("publish_pages", **{PROFILE_PAGES: profile_pages(tables)})


def profile_pages(tables: Tables) -> DataFrame:
    """Return one row per user with the profile picture and five ``|``-delimited lists, each null if empty.

    Photos and accepted friends are sorted by id, the user's own hobbies by name, and liked and disliked hobbies
    by descending absolute rating.
    """
    pictures = tables["bild"].filter("bild_in_bytes IS NOT NULL OR link IS NOT NULL")
    profile_pictures = (
        pictures.filter("ist_profilbild")
        .groupBy("nutzer_id")
        .agg(F.min("id").alias("profile_picture_id"))
    )
    photos = lookup_join(
        pictures.select("nutzer_id", "id"), profile_pictures, "nutzer_id"
    ).filter("NOT id <=> profile_picture_id")
    accepted_pairs = (
        tables["freundschaften"]
        .filter(col("zustand") == ACCEPTED)
        .select(*USER_PAIR_COLUMNS)
    )
    friends = (
        symmetrize_edges(accepted_pairs)
        .toDF("nutzer_id", "friend")
        .filter("nutzer_id <> friend")
    )
    user_hobbies = with_label(
        tables["nutzer_hobby"], tables["hobby"], "hobby_id", "name", "inner"
    )
    rated_hobbies = with_label(
        get_valid_ratings(tables), tables["hobby"], "hobby_id", "name", "inner"
    )

    list_specs = {
        "photo_ids": (photos, "id", "id"),
        "friend_ids": (
            filter_existing_parents(friends, tables["nutzer"], "friend"),
            "friend",
            "friend",
        ),
        "hobbies": (user_hobbies, "0", "name"),
        "liked_hobbies": (
            rated_hobbies.filter("praeferenz > 0"),
            "-praeferenz",
            "name",
        ),
        "disliked_hobbies": (
            rated_hobbies.filter("praeferenz < 0"),
            "praeferenz",
            "name",
        ),
    }
    entries = [
        df.selectExpr(
            "nutzer_id",
            f"(bigint({sort_expr}) AS place, string({value_col}) AS text) AS {name}",
        )
        for name, (df, sort_expr, value_col) in list_specs.items()
    ]
    list_aggs = [
        when(
            count(name) > 0, array_join(sort_array(collect_set(name))["text"], "|")
        ).alias(name)
        for name in list_specs
    ]
    lists_by_user = (
        union_all(entries, fill_missing=True).groupBy("nutzer_id").agg(*list_aggs)
    )
    users = tables["nutzer"].selectExpr("id AS nutzer_id", "vorname", "ort")
    return users.join(profile_pictures, "nutzer_id", "left").join(
        lists_by_user, "nutzer_id", "left"
    )
