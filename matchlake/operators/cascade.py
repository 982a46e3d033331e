"""Delete users, genders or hobbies and apply the ON DELETE action of every foreign key that references them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, isnotnull, lit, struct, when

from matchlake.functions.rules import any_of, matching_condition_names, row_key
from matchlake.model import ForeignKey, OnDelete, Table, Tables, get_table_definitions
from matchlake.operators.frames import union_all
from matchlake.operators.joins import lookup_join

DELETED = "deleted"
SET_NULL = "set_null"


@dataclass(frozen=True)
class DeletionResult:
    """The affected tables after the delete, and a log with one entry per deleted or updated row.

    The log columns are table_name, row_key, action, cleared (the columns set to null) and deleted_at (the
    earliest deletion time among the row's deleted parents).
    """

    tables: dict[str, DataFrame]
    log: DataFrame


def delete_rows(tables: Tables, deletions: Mapping[str, DataFrame]) -> DeletionResult:
    """Delete the rows in ``deletions``, which maps parent table names to distinct (id, deleted_at) rows.

    Only parent tables are deleted from by id, and no cascade target is itself a parent, so a single
    pass over each table is enough. Pre-existing dangling references are left unchanged.
    """
    updated_tables, log_dfs = {}, []
    for table in get_table_definitions(tables):
        keys = [
            key
            for key in (ForeignKey("id", table.name), *table.foreign_keys)
            if key.parent in deletions
        ]
        if keys:
            updated_tables[table.name], log_df = _apply_on_delete(
                tables[table.name], table, keys, deletions
            )
            log_dfs.append(log_df)
    return DeletionResult(updated_tables, union_all(log_dfs))


def _apply_on_delete(
    df: DataFrame,
    table: Table,
    keys: list[ForeignKey],
    deletions: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    for key in keys:
        deleted_parents_df = deletions[key.parent].select(
            "id", struct("deleted_at").alias(f"_hit_{key.column}")
        )
        df = lookup_join(df, deleted_parents_df, {key.column: "id"})
    parent_deleted = {key: isnotnull(f"_hit_{key.column}") for key in keys}
    is_deleted = any_of(
        parent_deleted[key] for key in keys if key.on_delete is OnDelete.CASCADE
    )
    should_nullify = {
        key.column: parent_deleted[key]
        for key in keys
        if key.on_delete is OnDelete.SET_NULL
    }

    remaining_df = df.filter(~is_deleted).withColumns(
        {name: when(~cond, col(name)) for name, cond in should_nullify.items()}
    )
    log_df = df.filter(any_of(parent_deleted.values())).select(
        lit(table.name).alias("table_name"),
        row_key(table.primary_key).alias("row_key"),
        when(is_deleted, DELETED).otherwise(SET_NULL).alias("action"),
        matching_condition_names(should_nullify).alias("cleared"),
        array_min(array(*(f"_hit_{key.column}.deleted_at" for key in keys))).alias(
            "deleted_at"
        ),
    )
    return remaining_df.select(*table.columns), log_df
