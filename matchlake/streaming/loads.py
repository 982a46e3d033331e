"""Streaming jobs for loading profiles and activity and for processing user requests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from matchlake.model import LIKES, MESSAGES, Tables
from matchlake.operators.frames import rebalance_scan
from matchlake.operators.merge import with_sort_key
from matchlake.plans.activity import stage_activity
from matchlake.plans.profiles import PROFILE_FIELDS
from matchlake.plans.requests import stage_requests
from matchlake.plans.screening import (
    SHEET_QUARANTINE,
    OnViolation,
    accept_valid_records,
    validate_sheet,
)
from matchlake.privacy.encryption import PictureKey
from matchlake.privacy.erasure import stage_erase_requests
from matchlake.storage.partitions import by_key, by_time
from matchlake.storage.store import Draft, Snapshot, Store
from matchlake.streaming.batches import commit_batches
from matchlake.streaming.upserts import UpsertTable

PROFILES = UpsertTable("profiles", ("email",), by_key("email"))


def upsert_profiles(
    sheet: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert profiles by email and quarantine invalid rows. Read the result with ``get_current_profiles``.

    Every value is stored with its ``seq``, so a late row fills in missing values but never overwrites a newer one.
    """
    return commit_batches(sheet, target, "upsert_profiles", _stage_profiles, interval)


def get_current_profiles(tables: Tables) -> DataFrame:
    """Return the profiles as of the last batch, each with its merged row count and maximum ``seq``."""
    value_columns = [col(f"{name}.value").alias(name) for name in PROFILE_FIELDS]
    return PROFILES.read(tables).select(
        "email", *value_columns, "rows_merged", "last_seq"
    )


def load_activity(
    documents: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Run the activity load on each micro-batch. For duplicate likes or messages, keep the earliest batch's row.

    The first batch partitions both tables. Later batches read only the partitions that can contain their keys.
    """

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        draft.partition(LIKES.name, by_key("liker_id"))
        draft.partition(MESSAGES.name, by_time("zeitstempel"))
        stage_activity(draft, rebalance_scan(batch), OnViolation.QUARANTINE)

    return commit_batches(documents, target, "stream_activity", stage_batch, interval)


def erase_users(
    requests: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Atomically erase each micro-batch's users from all target tables, as the batch job does.

    Only files that contain those users' rows are rewritten. A batch that erases no users writes no data.
    """

    def stage_batch(draft: Draft, batch: DataFrame) -> Callable[[Snapshot], None]:
        return stage_erase_requests(draft, batch, datetime.now(timezone.utc)).audit

    return commit_batches(requests, target, "stream_erasures", stage_batch, interval)


def process_requests(
    requests: DataFrame,
    target: Store,
    interval: str | None = None,
    picture_key: PictureKey | None = None,
) -> StreamingQuery:
    """Process requests of all types as they arrive. Within a micro-batch, they are applied in id order."""

    def stage_batch(
        draft: Draft, batch: DataFrame
    ) -> Callable[[Snapshot], None] | None:
        return stage_requests(draft, batch, datetime.now(timezone.utc), picture_key)

    return commit_batches(requests, target, "stream_requests", stage_batch, interval)


def _stage_profiles(draft: Draft, batch: DataFrame) -> None:
    valid_df = accept_valid_records(
        draft,
        validate_sheet(rebalance_scan(batch)),
        SHEET_QUARANTINE,
        OnViolation.QUARANTINE,
    )
    profiles = valid_df.select(
        "email",
        *(with_sort_key(name, "seq").alias(name) for name in PROFILE_FIELDS),
        lit(1).alias("rows_merged"),
        col("seq").alias("last_seq"),
    )
    if PROFILES.name in draft:
        profiles = profiles.unionByName(PROFILES.find(draft, valid_df.select("email")))
    merged_profiles = profiles.groupBy("email").agg(
        *(F.max(name).alias(name) for name in (*PROFILE_FIELDS, "last_seq")),
        F.sum("rows_merged").alias("rows_merged"),
    )
    PROFILES.stage(draft, merged_profiles)
