"""Predefined queries that run a job on a data folder and return its results.

The folder is never modified. Each job writes to a sandbox in scratch space, and the result is read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from matchlake.defaults import CUTOVER
from matchlake.errors import PublishValidationError
from matchlake.functions.genders import GENDER_SYNONYMS
from matchlake.functions.rules import any_of
from matchlake.model import GENDERS, HOBBIES, INTERESTS, MODEL, RATINGS, USERS
from matchlake.operators.differences import diff_tables
from matchlake.operators.frames import empty_frame, union_all
from matchlake.operators.joins import filter_existing_parents, with_totals
from matchlake.operators.keys import build_label_lookup, with_email, with_label
from matchlake.plans import (
    accounts,
    friendships,
    pictures,
    profiles,
    screening,
)
from matchlake.plans.profiles import PROFILE_FIELDS, ProfileOptions
from matchlake.plans.requests import OUTCOME_SCHEMA, process_backlog
from matchlake.plans.screening import OnViolation
from matchlake.plans.summaries import (
    hobby_lists,
    flag_new_rows,
    replayed_elements,
    row_counts,
    user_overview,
)
from matchlake.privacy.traces import REQUEST_LOG
from matchlake.sources.activity import LIKE
from matchlake.sources.data_folder import DataFolder

QUARANTINE = OnViolation.QUARANTINE


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users after the profile load, with their interest and rating counts.

    Unchanged users are included, so the result is the full user table as the app would read it.
    """
    data = DataFolder(spark, data_dir)
    store = data.sandbox(
        "nutzer", "geschlecht", "hobby", "interessiert_an", "nutzer_hobby_praeferenz"
    )
    before = store.current()
    after = profiles.load_profiles(
        data.source("profile_sheet"), store, CUTOVER, QUARANTINE
    )

    interests = filter_existing_parents(
        after["interessiert_an"].distinct(), after["geschlecht"], "interesse"
    )
    ratings = filter_existing_parents(
        after["nutzer_hobby_praeferenz"], after["hobby"], "hobby_id"
    )
    counts = {
        "interest_count": interests.selectExpr("nutzer_id", "1"),
        "rating_count": ratings.selectExpr("nutzer_id", "1"),
    }
    users = with_label(
        flag_new_rows(before, after, USERS),
        after["geschlecht"],
        "geschlecht_id",
        "geschlecht",
    )
    users_with_counts = with_totals(users, counts)
    return users_with_counts.select(
        "email", "id", *PROFILE_FIELDS, "created_at", "updated_at", *counts, "is_new"
    )


def merge_interest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's gender interests after merging the sheet's interests with the existing ones.

    Interests are append-only: omitting one from a later row does not delete it.
    """
    data = DataFolder(spark, data_dir)
    store = data.sandbox("nutzer", "geschlecht", "interessiert_an")
    before = store.current()
    options = ProfileOptions(ratings=False)
    after = profiles.load_profiles(
        data.source("profile_sheet"), store, CUTOVER, QUARANTINE, options
    )
    links = flag_new_rows(before, after, INTERESTS).distinct()
    links_with_labels = with_label(
        links, after["geschlecht"], "interesse", "label", "inner"
    )
    return with_email(links_with_labels, after["nutzer"], "nutzer_id").select(
        "email", "label", "is_new"
    )


def merge_hobby_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hobby ratings after merging the sheet's ratings with the existing ones.

    Legacy ratings never overwrite existing ones. For duplicates within the sheet, the first is kept.
    """
    data = DataFolder(spark, data_dir)
    store = data.sandbox("nutzer", "geschlecht", "hobby", "nutzer_hobby_praeferenz")
    before = store.current()
    options = ProfileOptions(interests=False)
    after = profiles.load_profiles(
        data.source("profile_sheet"), store, CUTOVER, QUARANTINE, options
    )
    ratings = with_label(
        flag_new_rows(before, after, RATINGS),
        after["hobby"],
        "hobby_id",
        "hobby_name",
        "inner",
    )
    return with_email(ratings, after["nutzer"], "nutzer_id").select(
        "email", "hobby_name", "praeferenz", "is_new"
    )


def load_signed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first rating of each hobby, including negative ratings.

    The model allows ratings down to -100, but the default load drops negative ones.
    """
    data = DataFolder(spark, data_dir)
    snapshot = profiles.load_signed_ratings(
        data.source("profile_sheet"), data.sandbox(), QUARANTINE
    )
    return snapshot[profiles.SIGNED_RATINGS]


def profile_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing user values that the profile load would overwrite.

    Each change references its source row in the sheet, so suspicious changes can be traced before they are applied.
    """
    data = DataFolder(spark, data_dir)
    return profiles.preview_changes(data["profile_sheet"], data)


def quarantine_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per violated rule for each sheet row and XML record that fails model validation.

    The invalid records are written out unchanged so they can be corrected and reloaded.
    """
    data = DataFolder(spark, data_dir)
    draft = data.sandbox().begin()
    draft.report(
        screening.SHEET_QUARANTINE,
        screening.get_invalid_records(screening.validate_sheet(data["profile_sheet"])),
    )
    draft.report(
        screening.XML_QUARANTINE,
        screening.get_invalid_records(
            screening.validate_hobby_records(data["hobby_xml"])
        ),
    )
    snapshot = draft.commit("screen_user_records")
    return union_all(
        snapshot[table_name].select(
            lit(source).alias("source"), "seq", explode("rules").alias("rule")
        )
        for source, table_name in (
            ("profile_sheet", screening.SHEET_QUARANTINE),
            ("hobby_xml", screening.XML_QUARANTINE),
        )
    )


def load_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendship table built from the friend requests.

    Friendships are undirected, so only the first request between two users is kept.
    """
    data = DataFolder(spark, data_dir)
    return friendships.load_friendships(
        data["account_requests"], data.sandbox("nutzer")
    )["freundschaften"]


def import_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user pairs from the documents' friend lists, flagging those that are mutual."""
    data = DataFolder(spark, data_dir)
    after = friendships.import_friend_lists(
        data.source("activity_docs"), data.sandbox("nutzer"), CUTOVER
    )
    return after[friendships.LISTED_PAIRS]


def load_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picture table built from the picture requests, with a size and SHA-256 hash in place of the bytes."""
    data = DataFolder(spark, data_dir)
    after = pictures.load_pictures(data["account_requests"], data.sandbox("nutzer"))
    picture_metadata = after["bild"].selectExpr(
        "id",
        "nutzer_id",
        "ist_profilbild",
        "link",
        "bigint(octet_length(bild_in_bytes)) AS byte_count",
        "sha2(bild_in_bytes, 256) AS sha256",
    )
    return picture_metadata.join(after[pictures.ORIGINS], "id").select(
        "request_id", *picture_metadata.columns
    )


def process_account_requests(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Process all requests against the ten model tables in ``num_batches`` batches, and return each outcome.

    Each request sees the effects of all earlier ones, so no request is applied for a user after their erasure.
    """
    data = DataFolder(spark, data_dir)
    after = process_backlog(
        data["account_requests"], data.sandbox(*MODEL), CUTOVER, num_batches
    )
    if REQUEST_LOG not in after:
        return empty_frame(spark, OUTCOME_SCHEMA)
    return after[REQUEST_LOG].drop("version")


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts into the earliest one with the same email, and return the action taken for each affected row."""
    data = DataFolder(spark, data_dir)
    return accounts.merge_duplicate_accounts(data.sandbox(*data.stored_names()))[
        accounts.MERGE_LOG
    ].drop("version")
