"""Predefined queries that process a data folder's pending requests in a sandbox and return the results."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from matchlake.defaults import CUTOVER
from matchlake.errors import KeyMismatchError
from matchlake.model import MODEL, Tables
from matchlake.operators.frames import union_all
from matchlake.operators.joins import with_totals
from matchlake.plans import pictures
from matchlake.plans.profiles import PROFILE_FIELDS
from matchlake.plans.screening import OnViolation
from matchlake.plans.summaries import user_overview
from matchlake.privacy import (
    access,
    backup,
    expiry,
    rectification,
    reporting,
    residue,
    scrubbing,
)
from matchlake.quality.profiling import compute_column_stats
from matchlake.sources.activity import element_count, parse_documents
from matchlake.sources.data_folder import DataFolder
from matchlake.storage.scratch import new_scratch_path
from matchlake.storage.store import Store


def subject_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON document and its list lengths for each user who requested an export."""
    data = DataFolder(spark, data_dir)
    folder = new_scratch_path(spark, "export")
    access.export_subject_data(data, data["account_requests"], folder)
    return access.read_export(spark, folder).selectExpr(
        "nutzer_id",
        "email",
        "interests AS interest_count",
        "hobbies AS hobby_count",
        "ratings AS rating_count",
        "likes_given",
        "likes_received",
        "messages_sent",
        "messages_received",
        "requests AS request_count",
        "document",
    )


def rectify_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and return the updated master data of the affected users.

    A correction never creates a user or changes an e-mail.
    """
    data = DataFolder(spark, data_dir)
    after = rectification.rectify_users(
        data["account_requests"], data.sandbox("nutzer", "geschlecht")
    )
    corrected = after["nutzer"].join(after[rectification.RECTIFICATION_LOG], "id")
    return corrected.select("id", *rectification.CORRECTED_FIELDS, "requests_applied")


def erasure_residue_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export records that still reference a user who requested erasure.

    Unless these records are removed, reloading the exports would recreate those users.
    """
    data = DataFolder(spark, data_dir)
    return residue.scan_exports(data, data["account_requests"], data.sandbox())[
        "residue"
    ]


def erase_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erase requests to the exports. Return the action per record and remaining element counts per document."""
    data = DataFolder(spark, data_dir)
    cleaned = scrubbing.erase_from_exports(
        data, data["account_requests"], data.sandbox()
    )
    retained = union_all(
        cleaned[name].select(lit(name).alias("source"), "seq")
        for name in scrubbing.EXPORTS
    )
    actions = retained.join(
        cleaned[scrubbing.CLEANING_LOG], ["source", "seq"], "full"
    ).fillna("kept", "action")
    counts = parse_documents(cleaned["activity_docs"]).select(
        lit("activity_docs").alias("source"),
        "seq",
        *(
            element_count(f"doc.{name}s").alias(f"{name}_count")
            for name in ("friend", "like", "message")
        ),
    )
    return actions.join(counts, ["source", "seq"], "left")


def backup_and_restore(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Back up the ten tables, restore them without the users who requested erasure, and return column statistics."""
    data = DataFolder(spark, data_dir)
    key = secrets.token_bytes(32) if key is None else key
    backup_snapshot = backup.back_up(data.whole_model(), data.sandbox(), key)
    restored = backup.restore(
        backup_snapshot, key, data["account_requests"], data.sandbox(), CUTOVER
    )

    picture_bytes = (
        restored["bild"]
        .selectExpr("zeroifnull(sum(octet_length(bild_in_bytes)))")
        .scalar()
    )
    total_length = when(col("column_name") == "bild_in_bytes", picture_bytes).otherwise(
        col("total_chars")
    )
    column_stats = compute_column_stats({name: restored[name] for name in MODEL})
    return column_stats.join(
        backup.get_backup_row_counts(backup_snapshot), "table_name"
    ).select(
        *(
            "table_name",
            "column_name",
            "rows_backed_up",
            "row_count",
            "null_count",
            "distinct_count",
        ),
        total_length.alias("total_length"),
    )


def publish_reporting_copy(
    spark: SparkSession,
    data_dir: str,
    key: bytes | None = None,
    min_group: int = reporting.MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each user's record and activity from the pseudonymised reporting copy. The default key is random."""
    data = DataFolder(spark, data_dir)
    key = secrets.token_bytes(32) if key is None else key
    mapping_store = data.sandbox()
    reporting_copy = reporting.publish_copy(
        data, data.sandbox(), mapping_store, key, min_group
    )
    users = reporting.activity_per_pseudonym(reporting_copy)
    return (
        mapping_store.current()[reporting.PSEUDONYMS]
        .join(users, "pseudonym")
        .select("nutzer_id", *users.columns)
    )


def _assert_key_mismatch(load: Callable[[], object]) -> None:
    with suppress(KeyMismatchError):
        load()
        raise RuntimeError("a load without the right key was accepted")
