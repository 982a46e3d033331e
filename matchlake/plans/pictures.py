"""Load uploaded or linked pictures, allowing at most one profile picture per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from matchlake.functions.rules import any_of
from matchlake.model import PICTURES, USERS, Tables
from matchlake.operators.ids import number_rows
from matchlake.operators.integrity import check_faults
from matchlake.operators.joins import lookup_join
from matchlake.operators.keys import resolve_users, build_user_lookup
from matchlake.operators.merge import filter_new_keys
from matchlake.plans.rejections import filter_rejected, rejection, filter_accepted
from matchlake.privacy.encryption import PictureKey, add_pictures, fitting_key
from matchlake.privacy.suppression import begin_load, drop_suppressed_rows
from matchlake.sources.requests import select_deliveries, deduplicate_requests
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Draft, Snapshot, Store

REJECTED_REQUESTS = "rejected_picture_requests"
ORIGINS = "picture_origins"


def load_pictures(
    requests: DataFrame, target: Store, key: PictureKey | None = None
) -> Snapshot:
    """Load valid picture requests that have not already been loaded into the target.

    An existing profile picture is kept; otherwise the user's first one is used. Validation excludes the image
    bytes, so they cross the network only once. ``key`` is required if the picture table is encrypted.
    """
    draft = begin_load(target)
    key = fitting_key(draft, key)
    pictures = to_picture_rows(requests)
    is_empty = any_of(check_faults(PICTURES).values())
    pending = deduplicate_requests(
        pictures.select(
            "request_id", "email", "ist_profilbild", is_empty.alias("empty")
        )
    )
    if ORIGINS in draft:
        pending = filter_new_keys(pending, draft[ORIGINS], ["request_id"])

    validated = drop_suppressed_rows(
        draft,
        materialize(_validate_requests(pending, draft)),
        "account_requests",
        owner="email",
    )
    stage_pictures(draft, requests, filter_accepted(validated), key)
    draft.report(REJECTED_REQUESTS, filter_rejected(validated))
    return draft.commit("load_pictures")


def stage_pictures(
    draft: Draft, requests: DataFrame, admitted: DataFrame, key: PictureKey | None
) -> None:
    """Stage pictures for the ``admitted`` (request_id, nutzer_id) rows with new ids, recording each source request."""
    picture_ids = number_rows(
        admitted["request_id", "nutzer_id"],
        ["request_id"],
        after=draft.last_id(PICTURES.name),
    )
    add_pictures(
        draft,
        deduplicate_requests(to_picture_rows(requests)).join(picture_ids, "request_id"),
        key,
    )
    draft.report(ORIGINS, picture_ids.select("request_id", "id"))


def to_picture_rows(requests: DataFrame) -> DataFrame:
    """Select picture request deliveries and map their content to the picture table's column names."""
    return select_deliveries(requests, "picture").selectExpr(
        "request_id",
        "email",
        "picture_bytes AS bild_in_bytes",
        "picture_link AS link",
        "coalesce(is_profile, false) AS ist_profilbild",
    )


def _validate_requests(pending: DataFrame, tables: Tables) -> DataFrame:
    resolved = resolve_users(
        pending, build_user_lookup(tables[USERS.name]), nutzer_id="email"
    )
    candidates = (
        resolved.filter("ist_profilbild AND NOT empty")
        .groupBy("nutzer_id")
        .agg(F.min("request_id").alias("first"))
    )
    new_profile_pictures = lookup_join(
        candidates,
        tables[PICTURES.name].filter("ist_profilbild"),
        "nutzer_id",
        "left_anti",
    ).select("first")
    rejection_column = rejection(
        skip={"unknown_user": isnull("nutzer_id")},
        quarantine={
            "picture_content": col("empty"),
            "profile_picture": col("ist_profilbild") & isnull("first"),
        },
    )
    joined = resolved.join(
        new_profile_pictures, col("request_id") == col("first"), "left"
    )
    return joined.select("request_id", "email", "nutzer_id", rejection_column)
