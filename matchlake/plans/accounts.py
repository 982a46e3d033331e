"""Merge accounts that share an email key, so the unique email constraint can be enforced without data loss.

``repair`` would quarantine duplicates with all their likes and links. This job reassigns those to the first account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from matchlake.functions.rules import any_of, row_key
from matchlake.model import (
    FRIENDSHIPS,
    MASTER_DATA,
    PICTURES,
    USERS,
    Table,
    get_table_definitions,
)
from matchlake.operators.frames import union_all
from matchlake.operators.integrity import find_rows_sharing_key
from matchlake.operators.joins import lookup_join, materialize_for_join
from matchlake.operators.keys import USER_PAIR_COLUMNS, unordered_pair
from matchlake.operators.merge import first_per_key, filter_new_keys
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Snapshot, Store

MERGE_LOG = "account_merge_log"
MERGED_FIELDS = (*MASTER_DATA, "geschlecht_id")


def merge_duplicate_accounts(target: Store) -> Snapshot:
    """Keep the smallest id per email key, and log every other affected row as ``merged``, ``moved`` or ``dropped``.

    Null fields of the surviving account are filled from its duplicates, earliest first. A link is dropped if the
    surviving account already has it or if it would become a self-reference. All pictures are reassigned, and extra
    profile pictures are demoted. All messages are reassigned too; any resulting key conflicts are left to ``repair``.
    """
    draft = target.begin()
    [email_constraint] = USERS.unique_keys
    duplicate_ids = (
        find_rows_sharing_key(draft[USERS.name], email_constraint)
        .filter("id <> first_id")
        .select("id", "first_id")
    )
    duplicate_ids = materialize_for_join(duplicate_ids)

    logs = [
        duplicate_ids.selectExpr(
            f"'{USERS.name}' AS table_name",
            "string(id) AS row_key",
            "'merged' AS action",
        )
    ]
    draft.replace(USERS.name, _merge_duplicate_users(draft[USERS.name], duplicate_ids))
    for table in get_table_definitions(draft):
        if fk_columns := [
            key.column for key in table.foreign_keys if key.parent == USERS.name
        ]:
            remapped, log = _remap_user_references(
                draft[table.name], table, fk_columns, duplicate_ids
            )
            draft.replace(table.name, remapped)
            logs.append(log)
    draft.report(MERGE_LOG, union_all(logs))
    return draft.commit("merge_duplicate_accounts")


def _merge_duplicate_users(users: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    first_non_null = [
        min_by(name, when(isnotnull(name), col("id"))).alias(name)
        for name in MERGED_FIELDS
    ]
    fallback_values = (
        users.join(duplicate_ids, "id")
        .groupBy("first_id")
        .agg(struct(*first_non_null).alias("spare"))
    )
    surviving_users = lookup_join(
        users.join(duplicate_ids, "id", "left_anti"),
        fallback_values,
        {"id": "first_id"},
    )
    return surviving_users.withColumns(
        {name: coalesce(name, f"spare.{name}") for name in MERGED_FIELDS}
    )


def _demote_extra_profile_pictures(
    remapped: DataFrame, unchanged: DataFrame
) -> DataFrame:
    candidates = (
        remapped.filter("ist_profilbild")
        .groupBy("nutzer_id")
        .agg(F.min("id").alias("first"))
    )
    new_profile_pictures = filter_new_keys(
        candidates, unchanged.filter("ist_profilbild"), ["nutzer_id"]
    )
    is_profile_picture = expr("if(ist_profilbild, id <=> first, ist_profilbild)")
    return (
        lookup_join(remapped, new_profile_pictures, "nutzer_id")
        .withColumn("ist_profilbild", is_profile_picture)
        .drop("first")
    )


def _remap_user_references(
    df: DataFrame, table: Table, fk_columns: list[str], duplicate_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remap ``fk_columns`` to the surviving accounts, and return the updated table and a log of affected rows."""
    for column in fk_columns:
        df = lookup_join(
            df,
            duplicate_ids.withColumnRenamed("first_id", f"new_{column}"),
            {column: "id"},
        )
    is_affected = any_of(isnotnull(f"new_{column}") for column in fk_columns)
    unchanged = df.filter(~is_affected).select(*table.columns)

    fk_updates = {column: coalesce(f"new_{column}", column) for column in fk_columns}
    remapped = df.filter(is_affected).withColumns(
        {"old_key": array(*table.primary_key), **fk_updates}
    )
    if table is FRIENDSHIPS:
        remapped = remapped.withColumns(
            dict(
                zip(USER_PAIR_COLUMNS, unordered_pair(*USER_PAIR_COLUMNS), strict=True)
            )
        )
    retained = remapped = materialize(remapped.select(*table.columns, "old_key"))
    if set(fk_columns) <= set(table.primary_key):
        without_self_links = (
            remapped.filter(" <> ".join(fk_columns))
            if len(fk_columns) == 2
            else remapped
        )
        retained = filter_new_keys(
            first_per_key(without_self_links, table.primary_key, ["old_key"]),
            unchanged,
            table.primary_key,
        )
    if table is PICTURES:
        retained = _demote_extra_profile_pictures(remapped, unchanged)

    row_actions = remapped.join(
        retained.select("old_key", lit("moved").alias("action")), "old_key", "left"
    )
    log = row_actions.fillna("dropped", "action").select(
        lit(table.name).alias("table_name"),
        row_key([col("old_key").cast("array<string>")]).alias("row_key"),
        "action",
    )
    return unchanged.unionByName(retained.drop("old_key")), log
