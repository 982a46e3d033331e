"""Load friendships from friend requests and activity documents' friend lists, storing each pair once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull

from matchlake.functions.rules import exceeds_max_length
from matchlake.model import FRIENDSHIPS, USERS
from matchlake.operators.keys import (
    USER_PAIR_COLUMNS,
    resolve_users,
    unordered_pair,
    build_user_lookup,
)
from matchlake.operators.merge import first_per_key, with_defaults
from matchlake.plans.entities import append_new_links
from matchlake.plans.rejections import filter_rejected, rejection, filter_accepted
from matchlake.privacy.suppression import begin_load, drop_suppressed_rows
from matchlake.sources.activity import parse_documents
from matchlake.sources.exports import Source, read_activity
from matchlake.sources.requests import select_deliveries, deduplicate_requests
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Snapshot, Store

REJECTED_REQUESTS = "rejected_friend_requests"
REJECTED_ENTRIES = "rejected_friend_list_entries"
LISTED_PAIRS = "listed_friend_pairs"


def load_friendships(requests: DataFrame, target: Store) -> Snapshot:
    """Store the first valid friend request of each pair of users. Pairs that are stored already stay as they are."""
    draft = begin_load(target)
    validated = materialize(validate_friend_requests(requests, draft[USERS.name]))
    validated = drop_suppressed_rows(
        draft, validated, "account_requests", owner="email", target="friend_email"
    )
    append_new_links(draft, FRIENDSHIPS, first_request_per_pair(validated))
    draft.report(REJECTED_REQUESTS, deduplicate_requests(filter_rejected(validated)))
    return draft.commit("load_friendships")


def import_friend_lists(source: Source, target: Store, load_time: datetime) -> Snapshot:
    """Load a friendship for each pair in the documents' friend lists, and report which pairs are mutual."""
    draft = begin_load(target)
    documents = parse_documents(read_activity(target.spark, source).records)
    entries = documents.select(
        "seq",
        "file_name",
        col("doc._id").alias("email"),
        explode("doc.friends").alias("friend_email"),
    )
    validated = materialize(_validate_user_pairs(entries, draft[USERS.name]))
    validated = drop_suppressed_rows(
        draft, validated, "friend_lists", owner="email", target="friend_email"
    )
    pairs = (
        filter_accepted(validated)
        .groupBy(*unordered_pair("from_id", "to_id"))
        .agg(
            count("*").alias("mentions"),
            (F.min("from_id") != F.max("from_id")).alias("mutual"),
        )
    )
    append_new_links(draft, FRIENDSHIPS, with_defaults(pairs, FRIENDSHIPS, load_time))
    draft.replace(LISTED_PAIRS, pairs)
    draft.report(REJECTED_ENTRIES, filter_rejected(validated))
    return draft.commit("import_friend_lists")


def validate_friend_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return friend request deliveries with both user ids and a ``rejection`` column that is null for valid rows."""
    too_long = exceeds_max_length({"friend_status": FRIENDSHIPS.max_lengths["zustand"]})
    return _validate_user_pairs(
        select_deliveries(requests, "friend"), users, too_long=too_long
    )


def first_request_per_pair(validated: DataFrame) -> DataFrame:
    """Build friendship rows from the earliest accepted request for each pair, regardless of sender."""
    friendships = filter_accepted(validated).select(
        *unordered_pair("from_id", "to_id"),
        col("friend_status").alias("zustand"),
        col("requested_at").alias("send_at"),
        "responded_at",
        "request_id",
    )
    return first_per_key(friendships, USER_PAIR_COLUMNS, ["request_id"]).drop(
        "request_id"
    )


def _validate_user_pairs(
    df: DataFrame, users: DataFrame, **extra_quarantine_rules: Column
) -> DataFrame:
    resolved = resolve_users(
        df, build_user_lookup(users), from_id="email", to_id="friend_email"
    )
    rejection_column = rejection(
        skip={"unknown_user": isnull("from_id"), "unknown_friend": isnull("to_id")},
        quarantine={
            "self_friendship": col("from_id") == col("to_id"),
            **extra_quarantine_rules,
        },
    )
    return resolved.select("*", rejection_column)
