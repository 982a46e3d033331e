"""Integrity checks that find the rows violating the model's constraints.

Each check covers the model tables present in the given mapping. Rows are identified by ``row_key``.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, isnull, lit

from matchlake.concurrency import run_concurrently
from matchlake.functions.contact import email_key
from matchlake.functions.rules import (
    any_of,
    exceeds_max_length,
    matching_condition_names,
    row_key,
)
from matchlake.model import (
    MODEL,
    Table,
    Tables,
    UniqueKey,
    get_table_definitions,
    get_referencing_keys,
)
from matchlake.operators.frames import union_all
from matchlake.operators.joins import lookup_join, materialize_for_join

ViolationConditions = Mapping[str, Column]


def null_faults(table: Table) -> ViolationConditions:
    """Map each required column to the condition that detects a NOT NULL violation."""
    return {column: isnull(column) for column in table.required}


def check_faults(table: Table) -> ViolationConditions:
    """Map each check constraint to its violation condition."""
    return {check.rule: expr(f"NOT ({check.condition})") for check in table.checks}


def row_faults(table: Table) -> ViolationConditions:
    """Map each row-level constraint (NOT NULL, maximum length and check) to its violation condition."""
    return {
        **{
            f"required:{column}": condition
            for column, condition in null_faults(table).items()
        },
        **{
            f"too_long:{column}": exceeds_max_length({column: limit})
            for column, limit in table.max_lengths.items()
        },
        **check_faults(table),
    }


def find_missing_values(tables: Tables) -> DataFrame:
    """Return (table_name, column_name, row_key) for each null in a required column."""
    return _find_violating_rows(tables, null_faults, "column_name")


def find_check_violations(tables: Tables) -> DataFrame:
    """Return (table_name, rule, row_key) for each check constraint violation."""
    return _find_violating_rows(tables, check_faults, "rule")


def find_length_violations(tables: Tables) -> DataFrame:
    """Return (table_name, column_name, row_key, actual_length, max_length) for each string over its length limit."""

    def find_in_table(table: Table) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', char_length({name}), {limit}"
            for name, limit in table.max_lengths.items()
        )
        unpivot_expr = expr(
            f"stack({len(table.max_lengths)}, {stack_args}) AS (column_name, actual_length, max_length)"
        )
        return (
            tables[table.name]
            .filter(exceeds_max_length(table.max_lengths))
            .select(*_row_identifier_columns(table), unpivot_expr)
        )

    lengths_df = union_all(
        find_in_table(table)
        for table in get_table_definitions(tables)
        if table.max_lengths
    )
    return lengths_df.filter("actual_length > max_length").select(
        "table_name", "column_name", "row_key", "actual_length", "max_length"
    )


def find_rows_sharing_key(df: DataFrame, key: UniqueKey) -> DataFrame:
    """Return (id, first_id, group_size) for each row with a duplicate value of ``key``."""
    return _join_duplicate_groups(
        _key_values(df, key), _find_duplicate_groups(df, key), key.columns
    ).drop(*key.columns)


def find_duplicate_primary_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return each duplicate primary key with its row count as ``group_size``."""
    return (
        df.groupBy(*table.primary_key)
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return (table_name, rule, row_key, first_row_key, group_size) per row with a duplicate primary or unique key."""

    def find_for_key(table: Table, key: UniqueKey | None) -> DataFrame:
        df = tables[table.name]
        if key:
            rule = key.rule
            duplicates_df = find_rows_sharing_key(df, key)
            first_key_columns = ["first_id"]
        else:
            duplicates_df = _join_duplicate_groups(
                df, find_duplicate_primary_keys(df, table), table.primary_key
            )
            rule = "primary_key"
            first_key_columns = table.primary_key
        table_name_col, row_key_col = _row_identifier_columns(table)
        return duplicates_df.select(
            table_name_col,
            lit(rule).alias("rule"),
            row_key_col,
            row_key(first_key_columns).alias("first_row_key"),
            "group_size",
        )

    definitions = get_table_definitions(tables)
    tasks = [
        partial(find_for_key, table, key)
        for table in definitions
        for key in (None, *table.unique_keys)
    ]
    return union_all(run_concurrently(tables[definitions[0].name].sparkSession, tasks))


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return (table_name, column_name, row_key, missing_id) for each non-null foreign key without a parent row.

    Only distinct ids are anti-joined to the parent. The missing ids are usually few enough to broadcast
    when joining back to the child rows.
    """

    def find_orphans(parent: str) -> list[DataFrame]:
        reference_dfs = [
            tables[table.name]
            .select(*_row_identifier_columns(table), lit(key.column), key.column)
            .toDF(*columns)
            for table, key in get_referencing_keys(tables, parent)
        ]
        referenced_ids_df = (
            union_all(reference_dfs).select("missing_id").dropna().distinct()
        )
        parent_ids_df = tables[parent].select(col("id").alias("missing_id"))
        missing_ids_df = materialize_for_join(
            referenced_ids_df.join(parent_ids_df, "missing_id", "left_anti")
        )
        return [
            lookup_join(df, missing_ids_df, "missing_id", "left_semi")
            for df in reference_dfs
        ]

    columns = ("table_name", "row_key", "column_name", "missing_id")
    tasks = [
        partial(find_orphans, parent)
        for parent in MODEL
        if get_referencing_keys(tables, parent)
    ]
    results = run_concurrently(
        tables[get_table_definitions(tables)[0].name].sparkSession, tasks
    )
    return union_all(chain(*results)).select(
        "table_name", "column_name", "row_key", "missing_id"
    )


def violations(tables: Tables) -> DataFrame:
    """Return (table_name, rule, row_key) for every violation across all constraint types."""
    orphans_df = find_foreign_key_violations(tables).withColumn(
        "rule", concat(lit("dangling:"), "column_name")
    )
    violation_dfs = [
        _find_violating_rows(tables, row_faults, "rule"),
        find_duplicate_keys(tables),
        orphans_df,
    ]
    return union_all(df.select("table_name", "rule", "row_key") for df in violation_dfs)


def count_violations(spark: SparkSession, tables: Tables) -> dict[str, int]:
    """Count the violating rows for each violated ``<table>.<rule>``.

    Unlike ``violations``, this never joins back to the rows, so each key is shuffled once, after partial aggregation.
    Each key runs as a separate query because, as a branch of a union, it would get only a few large tasks.
    """

    def build_queries(table: Table) -> list[DataFrame]:
        df = tables[table.name]
        conditions = row_faults(table)
        duplicates_by_rule = {"primary_key": find_duplicate_primary_keys(df, table)}
        for key in table.unique_keys:
            duplicates_by_rule[key.rule] = _find_duplicate_groups(df, key)
        other_queries = [
            df.filter(any_of(conditions.values())).select(
                explode(matching_condition_names(conditions)), lit(1)
            )
        ]
        for key in table.foreign_keys:
            id_counts_df = (
                df.groupBy(col(key.column).alias("id"))
                .agg(F.count("*").alias("group_size"))
                .dropna()
            )
            missing_ids_df = id_counts_df.join(tables[key.parent], "id", "left_anti")
            other_queries.append(
                missing_ids_df.select(lit(f"dangling:{key.column}"), "group_size")
            )
        duplicate_queries = [
            query.select(lit(rule), "group_size").toDF(*columns)
            for rule, query in duplicates_by_rule.items()
        ]
        return [
            *duplicate_queries,
            union_all(query.toDF(*columns) for query in other_queries),
        ]

    def collect_counts(table: Table, query: DataFrame) -> dict[str, int]:
        return {
            f"{table.name}.{rule}": count
            for rule, count in query.groupBy("rule").sum("offenders").collect()
        }

    columns = ("rule", "offenders")
    tasks = [
        partial(collect_counts, table, query)
        for table in get_table_definitions(tables)
        for query in build_queries(table)
    ]
    return dict(ChainMap(*run_concurrently(spark, tasks)))


def _key_values(df: DataFrame, key: UniqueKey) -> DataFrame:
    key_exprs = [
        email_key(column).alias(column) if key.as_email else column
        for column in key.columns
    ]
    return (
        df.filter(key.where or "true")
        .select("id", *key_exprs)
        .dropna(subset=key.columns)
    )


def _find_duplicate_groups(df: DataFrame, key: UniqueKey) -> DataFrame:
    by_key = _key_values(df, key).groupBy(*key.columns)
    return by_key.agg(
        F.min("id").alias("first_id"), F.count("*").alias("group_size")
    ).filter("group_size > 1")


def _join_duplicate_groups(
    df: DataFrame, groups_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join rows to their duplicate groups, which are usually few enough to broadcast, avoiding a second shuffle."""
    return lookup_join(df, materialize_for_join(groups_df), join_keys, "inner")


def _row_identifier_columns(table: Table) -> list[Column]:
    return [
        lit(table.name).alias("table_name"),
        row_key(table.primary_key).alias("row_key"),
    ]


def _find_violating_rows(
    tables: Tables,
    get_conditions: Callable[[Table], ViolationConditions],
    label_column: str,
) -> DataFrame:
    """Find row-level violations with one scan per table and no shuffle."""
    violation_dfs = [
        tables[table.name]
        .filter(any_of(conditions.values()))
        .select(
            *_row_identifier_columns(table),
            explode(matching_condition_names(conditions)).alias(label_column),
        )
        for table in get_table_definitions(tables)
        if (conditions := get_conditions(table))
    ]
    return union_all(violation_dfs).select("table_name", label_column, "row_key")
