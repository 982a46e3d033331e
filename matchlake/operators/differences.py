"""Row-level diffs between two versions of the tables, such as a store before and after a load."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr, isnotnull, isnull, lit, struct, when

from matchlake.concurrency import run_concurrently
from matchlake.functions.rules import any_of, matching_condition_names, row_key
from matchlake.functions.text import empty_to_null
from matchlake.model import Table, Tables, get_table_definitions
from matchlake.operators.frames import empty_frame, union_all
from matchlake.operators.integrity import find_duplicate_primary_keys
from matchlake.operators.joins import measured, prefilter
from matchlake.storage.store import Dataset, Snapshot


def diff_tables(before: Tables, after: Tables) -> DataFrame:
    """Return (table_name, row_key, change, columns) for each key that was ``added``, ``removed`` or ``changed``.

    ``columns`` lists the changed columns. Their values are omitted, so the result contains no personal data.
    """
    if isinstance(before, Snapshot) and isinstance(after, Snapshot):
        tasks = [
            partial(_diff_table_versions, before, after, table)
            for table in get_table_definitions(after)
        ]
        return union_all(run_concurrently(after.spark, tasks))
    return union_all(
        _diff_table(before[table.name], after[table.name], table)
        for table in get_table_definitions(after)
    )


def _diff_table_versions(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Diff a table across snapshots, skipping rows in shared folders unless their key has a null or is duplicated."""
    old = before.datasets.get(table.name)
    new = after.datasets[table.name]
    if not old or not (shared := {*old.folders} & {*new.folders}):
        return _diff_table(before[table.name], after[table.name], table)

    def read(dataset: Dataset, folders: set[str]) -> DataFrame:
        subset = replace(dataset, folders=tuple(sorted(folders)))
        return (
            subset.read(after.spark)
            if folders
            else empty_frame(after.spark, dataset.schema)
        )

    removed_df = read(old, {*old.folders} - shared)
    added_df = read(new, {*new.folders} - shared)
    shared_df = read(new, shared)
    key_sources = (removed_df, added_df, find_duplicate_primary_keys(shared_df, table))
    keys_df, size = measured(
        union_all(df.select(*table.primary_key) for df in key_sources)
    )
    has_null_key = any_of(map(isnull, table.primary_key))
    candidates_df = prefilter(keys_df, size=size)(
        shared_df.filter(~has_null_key)
    ).unionByName(shared_df.filter(has_null_key))
    return _diff_table(
        removed_df.unionByName(candidates_df),
        added_df.unionByName(candidates_df),
        table,
    )


def _diff_table(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    join_keys = list(table.primary_key)
    old_df, new_df = (
        df.select(*join_keys, struct("*").alias(name))
        for name, df in (("old", before), ("new", after))
    )
    in_both = isnotnull("old") & isnotnull("new")
    changed_columns = matching_condition_names(
        {
            name: in_both & expr(f"NOT old.{name} <=> new.{name}")
            for name in table.columns
        }
    )
    return (
        old_df.join(new_df, join_keys, "full")
        .filter("NOT old <=> new")
        .select(
            lit(table.name).alias("table_name"),
            row_key(join_keys).alias("row_key"),
            when(in_both, "changed")
            .when(isnull("old"), "added")
            .otherwise("removed")
            .alias("change"),
            empty_to_null(array_join(changed_columns, ", ")).alias("columns"),
        )
    )
