"""Exact column statistics and pairwise functional dependency profiling.

Each profile first aggregates to value counts, which collapses frequent values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    char_length,
    col,
    count,
    count_if,
    isnull,
    min_by,
    split,
    struct,
    when,
    zeroifnull,
)

from matchlake.functions.text import has_content, strip
from matchlake.model import Tables
from matchlake.operators.frames import literal_frame, union_all
from matchlake.storage.scratch import materialize

LIST_SEPARATORS = "[,;]"

# SQL templates for the types that convert losslessly to bigint.
_NUMERIC_CASTS = {
    **dict.fromkeys(("boolean", "int", "bigint"), "bigint({})"),
    "date": "bigint(unix_date({}))",
    "timestamp": "unix_micros({})",
}


@dataclass(frozen=True)
class DependencyAudit:
    """Audit result with one ``summary`` row per ordered column pair, and the determinant values that violate a dependency."""

    summary: DataFrame
    counter_examples: DataFrame


def compute_column_stats(tables: Tables) -> DataFrame:
    """Compute row, null and distinct counts for every column, plus ``total_chars`` for string columns.

    Identical copies of a table produce identical statistics.
    """
    column_metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        stack_args = []
        for column, data_type in df.dtypes:
            number_sql = _NUMERIC_CASTS.get(data_type, "bigint(NULL)").format(column)
            text_sql = (
                "string(NULL)"
                if data_type in _NUMERIC_CASTS
                else _cast_to_string_sql(df, column)
            )
            stack_args.append(f"{len(column_metadata)}, {number_sql}, {text_sql}")
            column_metadata.append(
                {
                    "place": len(column_metadata),
                    "table_name": name,
                    "column_name": column,
                    "data_type": data_type,
                }
            )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, number, text)"
            )
        )

    # Group by column index and avoid casting numbers to strings. Table and column names are joined after aggregation.
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("place", "number", "text")
        .agg(count("*").alias("cells"))
    )
    is_null = isnull("number") & isnull("text")
    totals = value_counts.groupBy("place").agg(
        F.sum("cells").alias("row_count"),
        _count_cells_where(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(char_length("text") * col("cells")).alias("characters"),
    )
    schema = "place int, table_name string, column_name string, data_type string"
    stats = (
        literal_frame(totals.sparkSession, column_metadata, schema)
        .join(totals, "place", "left")
        .fillna(0)
    )
    total_chars = when(col("data_type") == "string", col("characters")).alias(
        "total_chars"
    )
    return stats.select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        total_chars,
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each text column: null, blank, padded and multi-valued cell counts, distinct count and maximum length."""
    value_counts = (
        _unpivot_cells(df, columns)
        .groupBy("column_name", "value")
        .agg(F.sum("cells").alias("cells"))
    )
    is_non_blank = has_content("value")
    item_count = array_size(F.filter(split("value", LIST_SEPARATORS), has_content))
    return value_counts.groupBy("column_name").agg(
        F.sum("cells").alias("row_count"),
        _count_cells_where(isnull("value")).alias("null_cells"),
        _count_cells_where(~is_non_blank).alias("blank_cells"),
        _count_cells_where(is_non_blank & (strip("value") != col("value"))).alias(
            "padded_cells"
        ),
        _count_cells_where(item_count > 1).alias("list_cells"),
        count_if(is_non_blank).alias("distinct_values"),
        F.max(when(is_non_blank, char_length("value"))).alias("max_length"),
    )


def audit_dependencies(df: DataFrame, columns: Sequence[str]) -> DependencyAudit:
    """Measure the functional dependency for each ordered pair of columns, using the rows where both are non-null.

    An exact or approximate dependency between two non-key columns suggests a third normal form violation.
    """
    string_df = df.selectExpr(
        *(f"{_cast_to_string_sql(df, column)} AS {column}" for column in columns)
    )
    stack_args = [
        f"'{left}', '{right}', {left}, {right}"
        for left, right in combinations(columns, 2)
    ]
    value_pairs = string_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (one, other, one_value, other_value)"
    )
    # Both directions of a pair reuse the same counts.
    pair_counts = value_pairs.dropna().groupBy(*value_pairs.columns).count()
    directed_counts = pair_counts.selectExpr(
        "stack(2, one, other, one_value, other, one, other_value) AS (determinant, dependent, value)",
        "count",
    )
    groups = materialize(
        directed_counts.groupBy("determinant", "dependent", "value").agg(
            F.sum("count").alias("row_count"),
            count("*").alias("dependent_values"),
            (F.sum("count") - F.max("count")).alias("rows_to_remove"),
        )
    )

    pair_records = [
        {"determinant": left, "dependent": right}
        for left, right in permutations(columns, 2)
    ]
    all_pairs = literal_frame(
        df.sparkSession, pair_records, "determinant string, dependent string"
    )
    is_violation = col("dependent_values") > 1
    summary = (
        union_all([all_pairs, groups], fill_missing=True)
        .groupBy("determinant", "dependent")
        .agg(
            zeroifnull(F.sum("row_count")).alias("rows_compared"),
            count("value").alias("value_groups"),
            count_if(is_violation).alias("violating_groups"),
            zeroifnull(F.sum("rows_to_remove")).alias("rows_to_remove"),
            (count_if(is_violation) == 0).alias("holds"),
        )
    )
    return DependencyAudit(summary, groups.filter(is_violation))


def extract_lookup(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Build the lookup table that a dependency would be extracted into to reach third normal form.

    Each determinant value maps to its most frequent dependent value, with ties broken by the smallest value.
    ``deviating_rows`` counts the rows with a different value, which must be corrected first.
    """
    counts = (
        df.select(determinant, dependent)
        .dropna()
        .groupBy(determinant, dependent)
        .count()
    )
    return counts.groupBy(determinant).agg(
        min_by(dependent, struct(-col("count"), dependent)).alias(dependent),
        F.max("count").alias("agreeing_rows"),
        (F.sum("count") - F.max("count")).alias("deviating_rows"),
    )


def _cast_to_string_sql(df: DataFrame, column: str) -> str:
    """Return SQL that casts a column to string while keeping distinct values distinct."""
    templates = {"timestamp": "string(unix_micros({}))", "binary": "hex({})"}
    return templates.get(dict(df.dtypes)[column], "string({})").format(column)


def _unpivot_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one (column_name, is_text, value, cells) row per cell, with ``cells`` set to 1.

    Each column also gets a zero-count placeholder row, so it appears even when the input is empty.
    """
    is_text = {column: data_type == "string" for column, data_type in df.dtypes}
    stack_args = ", ".join(
        f"'{column}', {is_text[column]}, {_cast_to_string_sql(df, column)}"
        for column in columns
    )
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, is_text, value)",
        "1 AS cells",
    )
    placeholders = [
        {"column_name": column, "is_text": is_text[column], "cells": 0}
        for column in columns
    ]
    schema = "column_name string, is_text boolean, value string, cells int"
    return unpivoted.unionByName(literal_frame(df.sparkSession, placeholders, schema))


def _count_cells_where(condition: Column) -> Column:
    return F.sum(when(condition, col("cells")).otherwise(0))
