"""Steps shared by the profile and hobby loads: assigning ids, upserting users and appending links."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlake.concurrency import run_concurrently
from matchlake.model import USERS, Table
from matchlake.operators.ids import IdAssignment, assign_ids
from matchlake.operators.joins import lookup_join
from matchlake.operators.keys import get_account_email_keys
from matchlake.operators.merge import (
    last_value,
    filter_new_keys,
    apply_updates,
    with_defaults,
)
from matchlake.storage import buckets
from matchlake.storage.store import Draft

RowFilter = Callable[[DataFrame], DataFrame]


def register_entities(
    draft: Draft, natural_keys: Mapping[Table, DataFrame]
) -> dict[Table, IdAssignment]:
    """Look up or assign an id for each email, gender label and hobby name in ``natural_keys``.

    New labels are appended to their lookup table. Users are created later by ``upsert_users``.
    """

    def get_existing_keys(table: Table) -> DataFrame:
        existing = draft[table.name]
        return (
            get_account_email_keys(existing, natural_keys[table])
            if table is USERS
            else existing.select(table.columns[1], "id")
        )

    def assign_table_ids(table: Table) -> IdAssignment:
        existing_keys, last_id = run_concurrently(
            draft.spark,
            [partial(get_existing_keys, table), partial(draft.last_id, table.name)],
        )
        return assign_ids(natural_keys[table], existing_keys, last_id)

    ids = dict(
        zip(
            natural_keys,
            run_concurrently(
                draft.spark,
                [partial(assign_table_ids, table) for table in natural_keys],
            ),
            strict=True,
        )
    )
    for table, assignment in ids.items():
        if table is not USERS and (assignment.new or table.name not in draft):
            draft.append(
                table.name,
                assignment.ids.filter("is_new")
                .select("id", "key")
                .toDF(*table.columns),
            )
    return ids


def with_assigned_id(
    df: DataFrame, assignment: IdAssignment, key_column: str, id_column: str
) -> DataFrame:
    """Add the id that ``register_entities`` assigned to the value of ``key_column``."""
    return lookup_join(
        df,
        assignment.ids.select("key", col("id").alias(id_column)),
        {key_column: "key"},
    )


def latest_per_email(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per email, taking each column's last non-null value by ``seq`` independently."""
    return records.groupBy("email").agg(
        *(last_value(column, col("seq")) for column in columns)
    )


def upsert_users(
    draft: Draft, updates: DataFrame, assignment: IdAssignment, load_time: datetime
) -> None:
    """Insert new users from ``updates`` and update existing users with its non-null values.

    An existing user's id, email and audit timestamps never change.
    """
    columns = [column for column in updates.columns if column != "email"]
    updates_with_ids = updates.join(
        assignment.ids.withColumnRenamed("key", "email"), "email"
    )
    bucket_users(draft, arriving=assignment.new)
    if assignment.known:
        update_users(
            draft,
            updates_with_ids.filter("NOT is_new"),
            columns,
            assignment.prefilter("id"),
        )
    if assignment.new:
        draft.append(
            USERS.name,
            with_defaults(updates_with_ids.filter("is_new"), USERS, load_time),
        )


def bucket_users(draft: Draft, arriving: int = 0) -> None:
    """Bucket the user table by id unless already bucketed, sizing it for the existing plus ``arriving`` new users."""
    if not draft.is_bucketed(USERS.name):
        draft.bucket(
            USERS.name,
            buckets.compute_bucket_count(draft[USERS.name].count() + arriving),
        )


def update_users(
    draft: Draft, updates: DataFrame, columns: Sequence[str], user_filter: RowFilter
) -> None:
    """Update existing users by id with the non-null ``columns`` of ``updates``.

    Only files containing a user that matches ``user_filter`` are rewritten. If the table is bucketed, only the updates
    are redistributed; existing rows are rewritten without a shuffle.
    """
    existing = draft.take_out(USERS.name, user_filter)
    if existing is not None:
        draft.append(USERS.name, apply_updates(existing, updates, columns))


def append_new_links(
    draft: Draft, table: Table, links: DataFrame, prefilter: RowFilter | None = None
) -> None:
    """Append the ``links`` that are not already in the table. ``links`` must be unique by primary key.

    ``prefilter`` reduces the existing links to possible matches before the shuffle.
    """
    existing = draft[table.name]
    draft.append(
        table.name,
        filter_new_keys(
            links, prefilter(existing) if prefilter else existing, table.primary_key
        ),
    )
