"""Apply user requests of all kinds to the live tables, with the same result as processing them serially in id order.

This does not require iterating over the requests. Only an erasure changes which user an e-mail resolves to, so each
e-mail is valid until its first erase request. Among conflicting friend or profile picture requests, the first wins.
All of a batch's inserts for a user precede that user's erasure, so inserts can be staged first and erasures last.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
)

from matchlake.concurrency import run_concurrently
from matchlake.functions.contact import email_key
from matchlake.functions.rules import any_of, exceeds_max_length
from matchlake.model import (
    FRIENDSHIPS,
    PICTURES,
    USERS,
    ForeignKey,
    OnDelete,
    Tables,
    get_table_definitions,
)
from matchlake.operators.frames import empty_frame, union_all
from matchlake.operators.joins import (
    SizeEstimate,
    lookup_join,
    materialize_for_join,
    prefilter,
)
from matchlake.operators.keys import (
    USER_PAIR_COLUMNS,
    unordered_pair,
    build_user_lookup,
)
from matchlake.operators.merge import filter_new_keys
from matchlake.plans.entities import bucket_users
from matchlake.plans.pictures import stage_pictures
from matchlake.privacy.encryption import PictureKey, fitting_key
from matchlake.privacy.erasure import Erasure, stage_erase_requests
from matchlake.privacy.rectification import (
    TEXT_LIMITS,
    stage_corrections,
    normalize_correction,
)
from matchlake.privacy.subjects import get_requesters
from matchlake.privacy.suppression import begin_load
from matchlake.privacy.traces import REQUEST_LOG
from matchlake.sources.requests import PAYLOAD_COLUMNS, deduplicate_requests
from matchlake.storage.scratch import materialize_to_parquet
from matchlake.storage.store import Draft, Snapshot, Store
from matchlake.storage.tally import WriteMetrics

REJECTED_REQUESTS = "rejected_requests"
EXPORTS_DUE = "exports_due"
OUTCOME_SCHEMA = (
    "request_id bigint, nutzer_id bigint, outcome string, rows_touched bigint"
)

DONE = "done"
# Maps each rejection reason to its outcome, in order of precedence.
OUTCOMES = {
    "unknown_kind": "unknown_kind",
    "unknown_user": "unknown_user",
    "unknown_friend": "unknown_user",
    "self_friendship": "quarantined",
    "too_long": "quarantined",
    "picture_content": "quarantined",
    "profile_picture": "quarantined",
    "friendship_exists": "duplicate",
}


def process_requests(
    requests: DataFrame,
    target: Store,
    now: datetime,
    picture_key: PictureKey | None = None,
) -> Snapshot:
    """Apply one batch and commit the ten tables together with each request's outcome in ``REQUEST_LOG``.

    Requests already in the log are skipped, so the operation is idempotent. Only files containing a corrected or
    erased user are rewritten. ``EXPORTS_DUE`` lists the exports to deliver; entries remain until their user is erased.
    """
    draft = begin_load(target)
    audit = stage_requests(draft, requests, now, picture_key)
    return draft.commit("process_requests", audit) if audit else draft.base


def process_backlog(
    requests: DataFrame,
    target: Store,
    now: datetime,
    num_batches: int,
    picture_key: PictureKey | None = None,
) -> Snapshot:
    """Apply requests in up to ``num_batches`` batches in ascending id order. Rerun to resume after a failure."""
    request_id = col("request_id")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        requests.agg(
            percentile_approx(request_id, quantiles, 100 * num_batches)
        ).first()[0]
        if quantiles
        else None
    )
    for boundary in sorted({*(boundaries or ())}):
        process_requests(
            requests.filter(request_id <= boundary), target, now, picture_key
        )
        requests = requests.filter(request_id > boundary)
    return process_requests(requests, target, now, picture_key)


def stage_requests(
    draft: Draft,
    requests: DataFrame,
    now: datetime,
    picture_key: PictureKey | None = None,
) -> Callable[[Snapshot], None] | None:
    """Stage a batch's changes and outcomes in ``draft``. Return the commit's audit, or None if no request is new."""
    picture_key = fitting_key(draft, picture_key)
    metrics = WriteMetrics(requests=F.count("*"))
    batch = materialize_to_parquet(_get_unprocessed_requests(requests, draft), metrics)
    if not metrics.figures["requests"]:
        return None

    validated = _validate_requests(batch, metrics.figures["requests"], draft)
    accepted_by_kind = {
        kind: validated.filter(isnull("reason") & (col("kind") == kind))
        for kind in PAYLOAD_COLUMNS
    }
    friendships = accepted_by_kind["friend"].withColumnsRenamed(
        {"friend_status": "zustand", "requested_at": "send_at"}
    )
    corrections = accepted_by_kind["rectify"].selectExpr(
        "nutzer_id AS id", "request_id", "requested_at", "correction.*"
    )
    draft.append(FRIENDSHIPS.name, friendships)
    draft.report(
        EXPORTS_DUE,
        accepted_by_kind["export"].select("request_id", "nutzer_id", "requested_at"),
    )
    bucket_users(draft)
    stage_uploads = partial(
        stage_pictures, draft, requests, accepted_by_kind["picture"], picture_key
    )
    run_concurrently(
        draft.spark, [stage_uploads, partial(stage_corrections, draft, corrections)]
    )

    first_erase_requests = batch.join(
        get_requesters(batch, "erase"), "request_id", "left_semi"
    )
    erasure = stage_erase_requests(draft, first_erase_requests, now)

    outcome = coalesce(
        *(when(col("reason") == reason, name) for reason, name in OUTCOMES.items()),
        lit(DONE),
    )
    rows_touched = expr(
        "if(reason IS NOT NULL OR kind = 'export', 0L, coalesce(erased_rows, 1L)) AS rows_touched"
    )
    validated = validated.withColumn("outcome", outcome)
    with_counts = validated.join(_count_rows_per_erasure(erasure), "request_id", "left")
    draft.report(
        REQUEST_LOG,
        with_counts.select("request_id", "nutzer_id", "outcome", rows_touched),
    )
    draft.report(
        REJECTED_REQUESTS,
        validated.dropna(subset="reason").select(
            "request_id", "kind", "outcome", "reason"
        ),
    )
    return erasure.audit


def _get_unprocessed_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return deduplicated new requests with the columns that determine their outcome, excluding picture bytes."""
    if REQUEST_LOG in tables:
        logged = prefilter(requests.select("request_id"))(tables[REQUEST_LOG])
        requests = filter_new_keys(requests, logged, ["request_id"])
    projected = requests.select(
        *("request_id", "kind", "email", "requested_at", *PAYLOAD_COLUMNS["friend"]),
        expr("picture_bytes IS NULL AND picture_link IS NULL AS no_content"),
        expr("coalesce(is_profile, false) AS is_profile"),
        normalize_correction().alias("correction"),
    )
    return deduplicate_requests(projected.dropna(subset="request_id"))


def _validate_requests(batch: DataFrame, count: int, tables: Tables) -> DataFrame:
    """Add each request's ``nutzer_id``, friendship id pair and rejection ``reason`` (null if accepted)."""
    user_lookup = build_user_lookup(
        tables[USERS.name], among=batch.select("email", "friend_email")
    )
    erasure_cutoffs = get_requesters(batch, "erase").selectExpr(
        "email_key AS email", "request_id AS valid_until"
    )
    user_lookup = materialize_for_join(
        user_lookup.join(erasure_cutoffs, "email", "left")
    )
    for id_column, email_column in {
        "nutzer_id": "email",
        "friend_id": "friend_email",
    }.items():
        joined = lookup_join(
            batch.withColumn("_key", email_key(email_column)),
            user_lookup,
            {"_key": "email"},
        )
        batch = joined.selectExpr(
            *batch.columns, f"if(request_id > valid_until, NULL, id) AS {id_column}"
        )

    is_friend, is_picture, is_rectify = (
        col("kind") == kind for kind in ("friend", "picture", "rectify")
    )
    status_too_long = exceeds_max_length(
        {"friend_status": FRIENDSHIPS.max_lengths["zustand"]}
    )
    correction_too_long = exceeds_max_length(
        {f"correction.{name}": limit for name, limit in TEXT_LIMITS.items()}
    )
    row_error = _first_matching_condition(
        unknown_kind=isnull("kind") | ~col("kind").isin(*PAYLOAD_COLUMNS),
        unknown_user=isnull("nutzer_id"),
        unknown_friend=is_friend & isnull("friend_id"),
        self_friendship=is_friend & (col("nutzer_id") == col("friend_id")),
        too_long=is_friend & status_too_long | is_rectify & correction_too_long,
        picture_content=is_picture & col("no_content"),
    )
    validated = materialize_to_parquet(
        batch.select(
            "*", *unordered_pair("nutzer_id", "friend_id"), row_error.alias("reason")
        )
    )

    def get_first_per_new_key(condition: Column, stored_keys: DataFrame) -> DataFrame:
        """Return the first valid request matching ``condition`` for each key not in ``stored_keys``."""
        candidates = validated.filter(isnull("reason") & condition)
        keys = candidates.select(*stored_keys.columns)
        existing_keys = prefilter(keys, size=SizeEstimate.of_numbers(keys, count))(
            stored_keys
        )
        first_requests = candidates.groupBy(*keys.columns).agg(
            F.min("request_id").alias("request_id")
        )
        return filter_new_keys(first_requests, existing_keys, keys.columns).select(
            "request_id", lit(True).alias("won")
        )

    is_profile = is_picture & col("is_profile")
    new_pairs = get_first_per_new_key(
        is_friend, tables[FRIENDSHIPS.name].select(*unordered_pair(*USER_PAIR_COLUMNS))
    )
    new_profiles = get_first_per_new_key(
        is_profile, tables[PICTURES.name].filter("ist_profilbild").select("nutzer_id")
    )
    conflict_reason = when(
        isnull("won"),
        _first_matching_condition(
            profile_picture=is_profile, friendship_exists=is_friend
        ),
    )
    flagged = validated.join(new_pairs.union(new_profiles), "request_id", "left")
    return materialize_to_parquet(
        flagged.withColumn("reason", coalesce("reason", conflict_reason))
    )


def _first_matching_condition(**conditions: Column) -> Column:
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def _count_rows_per_erasure(erasure: Erasure) -> DataFrame:
    """Return (request_id, erased_rows). Deleted rows count toward their first request, updated rows toward each."""
    request_id_dfs = [empty_frame(erasure.users.sparkSession, "request_id bigint")]
    for table in get_table_definitions(erasure.searched):
        df = erasure.searched[table.name]
        user_keys = [
            key
            for key in (ForeignKey("id", table.name), *table.foreign_keys)
            if key.parent == USERS.name
        ]
        for key in user_keys:
            df = lookup_join(
                df,
                erasure.users.selectExpr("id", f"request_id AS by_{key.column}"),
                {key.column: "id"},
            )
        df = df.filter(any_of(isnotnull(f"by_{key.column}") for key in user_keys))
        request_ids = array_sort(
            array_distinct(
                array_compact(array(*(f"by_{key.column}" for key in user_keys)))
            )
        )
        has_cascade = any(key.on_delete is OnDelete.CASCADE for key in user_keys)
        request_id_dfs.append(
            df.select(
                explode(
                    F.slice(request_ids, 1, 1) if has_cascade else request_ids
                ).alias("request_id")
            )
        )
    return (
        union_all(request_id_dfs)
        .groupBy("request_id")
        .agg(F.count("*").alias("erased_rows"))
    )
