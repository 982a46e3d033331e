"""Load the wide profile sheet and normalize it into users, genders, hobbies, interests and ratings."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    inline,
    lit,
    posexplode,
    struct,
)

from matchlake.functions.genders import GENDER_SYNONYMS, Synonyms
from matchlake.model import (
    GENDERS,
    HOBBIES,
    INTERESTS,
    MASTER_DATA,
    RATINGS,
    USERS,
    Tables,
)
from matchlake.operators.keys import build_user_lookup, with_label
from matchlake.operators.merge import first_per_key, with_sort_key
from matchlake.plans.entities import (
    append_new_links,
    latest_per_email,
    upsert_users,
    register_entities,
    with_assigned_id,
)
from matchlake.plans.screening import (
    SHEET_QUARANTINE,
    OnViolation,
    accepted,
    accept_valid_records,
    accept_valid_files,
    validate_sheet,
)
from matchlake.privacy.suppression import begin_load
from matchlake.sources.exports import Source, read_profiles
from matchlake.storage.store import Draft, Snapshot, Store

PROFILE_FIELDS = (*MASTER_DATA, "geschlecht")
SIGNED_RATINGS = "signed_ratings"


@dataclass(frozen=True)
class ProfileOptions:
    """Profile load options: which link tables to populate, whether to accept negative ratings, and gender synonyms."""

    interests: bool = True
    ratings: bool = True
    signed: bool = False
    synonyms: Synonyms = field(default_factory=lambda: GENDER_SYNONYMS)


DEFAULT_OPTIONS = ProfileOptions()


def load_profiles(
    source: Source,
    target: Store,
    load_time: datetime,
    on_violation: OnViolation = OnViolation.FAIL,
    options: ProfileOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Merge the sheet into the five target tables. The load is atomic and idempotent.

    Users are matched by email, and each field takes its last non-null value. Interests are append-only. For each
    user and hobby, the first rating is kept, and an existing rating always takes precedence.
    """
    draft = begin_load(target)
    valid_rows = ingest_sheet(draft, source, on_violation, options)

    natural_keys = {
        USERS: valid_rows.select("email"),
        GENDERS: extract_gender_labels(valid_rows),
    }
    if options.ratings:
        natural_keys[HOBBIES] = extract_hobby_names(valid_rows)
    ids = register_entities(draft, natural_keys)

    profiles = with_assigned_id(
        latest_per_email(valid_rows, PROFILE_FIELDS),
        ids[GENDERS],
        "geschlecht",
        "geschlecht_id",
    )
    upsert_users(draft, profiles.drop("geschlecht"), ids[USERS], load_time)
    user_filter = ids[USERS].prefilter("nutzer_id")
    # Resolve user ids before exploding the arrays, so links are shuffled as ids only.
    rows_with_user_id = with_assigned_id(valid_rows, ids[USERS], "email", "nutzer_id")
    if options.interests:
        interests = rows_with_user_id.select(
            "nutzer_id", explode("interests").alias("label")
        )
        interests = with_assigned_id(interests, ids[GENDERS], "label", "interesse")
        append_new_links(
            draft,
            INTERESTS,
            interests.select(*INTERESTS.primary_key).distinct(),
            user_filter,
        )
    if options.ratings:
        exploded_ratings = rows_with_user_id.select(
            "nutzer_id", "seq", posexplode("ratings").alias("pos", "rating")
        )
        exploded_ratings = with_assigned_id(
            exploded_ratings.select("*", "rating.*"),
            ids[HOBBIES],
            "hobby_name",
            "hobby_id",
        )
        ratings = exploded_ratings.selectExpr(
            *RATINGS.primary_key, "weight AS praeferenz", "seq", "pos"
        )
        append_new_links(
            draft,
            RATINGS,
            first_per_key(ratings, RATINGS.primary_key, ["seq", "pos"]),
            user_filter,
        )
    return draft.commit("load_profiles")


def load_signed_ratings(
    source: Source, target: Store, on_violation: OnViolation = OnViolation.FAIL
) -> Snapshot:
    """Write the sheet's ratings, including negative ones, to a table outside the model, keyed by email and hobby name.

    This previews what a profile load with ``signed`` would add, without changing the model's tables.
    """
    draft = begin_load(target)
    valid_rows = ingest_sheet(draft, source, on_violation, ProfileOptions(signed=True))
    draft.replace(SIGNED_RATINGS, get_first_ratings(valid_rows))
    return draft.commit("load_signed_ratings")


def preview_changes(sheet: DataFrame, tables: Tables) -> DataFrame:
    """Return the existing user values that loading ``sheet`` would change, with the source row of each new value."""
    valid_rows = accepted(validate_sheet(sheet))
    latest = valid_rows.groupBy("email").agg(
        *(
            F.max(with_sort_key(name, "seq")).alias(f"new_{name}")
            for name in PROFILE_FIELDS
        )
    )
    users = tables[USERS.name]
    matched_users = (
        latest.join(build_user_lookup(users), "email").drop("email").join(users, "id")
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            col(name).cast("string").alias("old_value"),
            col(f"new_{name}.value").cast("string").alias("new_value"),
            col(f"new_{name}.seq").alias("seq"),
        )
        for name in PROFILE_FIELDS
    ]
    users_with_gender = with_label(
        matched_users, tables[GENDERS.name], "geschlecht_id", "geschlecht"
    )
    fields = users_with_gender.select(
        col("id").alias("nutzer_id"), inline(array(*comparisons))
    )
    return fields.filter("new_value IS NOT NULL AND NOT new_value <=> old_value")


def ingest_sheet(
    draft: Draft,
    source: Source,
    on_violation: OnViolation,
    options: ProfileOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Read, clean and validate the sheet, and return the accepted rows."""
    sheet = accept_valid_files(draft, read_profiles(draft.spark, source), on_violation)
    return accept_valid_records(
        draft,
        validate_sheet(sheet, options.signed, options.synonyms),
        SHEET_QUARANTINE,
        on_violation,
    )


def extract_gender_labels(profiles: DataFrame) -> DataFrame:
    """Return all gender labels in the cleaned profiles, from both the gender and interests columns."""
    return profiles.select(
        explode(array_append("interests", col("geschlecht"))).alias("label")
    ).dropna()


def extract_hobby_names(profiles: DataFrame) -> DataFrame:
    """Return all rated hobby names in the cleaned profiles."""
    return profiles.select(explode("ratings.hobby_name").alias("label"))


def get_first_ratings(profiles: DataFrame) -> DataFrame:
    """Return each user's first rating of each hobby as (email, hobby_name, praeferenz, seq)."""
    exploded_ratings = profiles.select(
        "email", "seq", posexplode("ratings").alias("pos", "rating")
    )
    ratings = exploded_ratings.selectExpr(
        "email", "rating.hobby_name", "rating.weight AS praeferenz", "seq", "pos"
    )
    return first_per_key(ratings, ["email", "hobby_name"], ["seq", "pos"]).drop("pos")
