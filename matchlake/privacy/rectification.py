"""Apply users' rectification requests to their master data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, isnull, struct, when

from matchlake.functions.rules import exceeds_max_length
from matchlake.functions.text import strip_to_null
from matchlake.model import GENDERS, MASTER_DATA, USERS
from matchlake.operators.joins import SizeEstimate, measured, prefilter
from matchlake.operators.keys import resolve_label, resolve_users, build_user_lookup
from matchlake.operators.merge import last_value
from matchlake.plans.entities import bucket_users, update_users
from matchlake.plans.rejections import filter_rejected, rejection, filter_accepted
from matchlake.plans.screening import MAX_GENDER_LENGTH
from matchlake.privacy.suppression import begin_load, drop_suppressed_rows
from matchlake.sources.requests import get_unique_requests
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Draft, Snapshot, Store

CORRECTED_FIELDS = (*MASTER_DATA, "geschlecht_id")
RECTIFICATION_LOG = "rectification_log"
REJECTED_REQUESTS = "rejected_corrections"

TEXT_LIMITS = {
    **{name: limit for name, limit in USERS.max_lengths.items() if name in MASTER_DATA},
    "geschlecht": MAX_GENDER_LENGTH,
}


def rectify_users(requests: DataFrame, target: Store) -> Snapshot:
    """Apply corrections to existing users, ignoring blank fields and unknown gender labels.

    Each field takes the most recently requested value, so a late-arriving request cannot overwrite a newer
    correction, even in a later run.
    """
    draft = begin_load(target)
    corrections = get_unique_requests(requests, "rectify").withColumn(
        "correction", normalize_correction()
    )
    resolved = resolve_users(
        corrections, build_user_lookup(draft[USERS.name]), id="email"
    )
    flattened = resolved.select(
        "request_id", "email", "requested_at", "correction.*", "id"
    )
    rejection_column = rejection(
        skip={"unknown_user": isnull("id")},
        quarantine={"too_long": exceeds_max_length(TEXT_LIMITS)},
    )
    validated = drop_suppressed_rows(
        draft,
        materialize(flattened.select("*", rejection_column)),
        "account_requests",
        owner="email",
    )

    bucket_users(draft)
    stage_corrections(draft, filter_accepted(validated))
    draft.report(REJECTED_REQUESTS, filter_rejected(validated))
    return draft.commit("rectify_users")


def normalize_correction() -> Column:
    """Return a request's ``correction`` struct with strings trimmed and blanks converted to null."""
    return struct(
        "correction.geburtsdatum",
        *(strip_to_null(f"correction.{name}").alias(name) for name in TEXT_LIMITS),
    )


def stage_corrections(draft: Draft, accepted: DataFrame) -> None:
    """Stage user updates from requests with a user ``id``, ``request_id``, ``requested_at`` and the correction fields.

    The log records when each field's value was requested, but not the value, so later runs can detect late arrivals.
    """
    sort_key = struct("requested_at", "request_id")
    field_versions = [
        F.max(when(isnotnull(name), sort_key)).alias(name) for name in CORRECTED_FIELDS
    ]
    latest, size = measured(
        resolve_label(accepted, draft[GENDERS.name], "geschlecht", "geschlecht_id")
        .groupBy("id")
        .agg(
            *(last_value(name, sort_key) for name in CORRECTED_FIELDS),
            count("*").alias("requests_applied"),
            struct(*field_versions).alias("requested"),
        )
    )
    user_ids = latest.select("id")
    updates = latest
    user_prefilter = prefilter(
        user_ids, size=SizeEstimate.of_numbers(user_ids, size.rows)
    )
    if RECTIFICATION_LOG in draft:
        log_by_user = user_prefilter(draft[RECTIFICATION_LOG]).groupBy("id")
        logged_versions = [
            F.max(f"requested.{name}").alias(name) for name in CORRECTED_FIELDS
        ]
        non_stale_values = {
            name: expr(f"if(earlier.{name} > requested.{name}, NULL, {name})")
            for name in CORRECTED_FIELDS
        }
        updates = latest.join(
            log_by_user.agg(struct(*logged_versions).alias("earlier")), "id", "left"
        ).withColumns(non_stale_values)
    update_users(draft, updates, CORRECTED_FIELDS, user_prefilter)
    draft.report(
        RECTIFICATION_LOG, latest.select("id", "requests_applied", "requested")
    )
