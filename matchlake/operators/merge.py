"""Deterministic merges whose results depend on source record order, not on Spark partitioning.

Each uses map-side partial aggregation, so a hot key sends at most one row per task
to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from matchlake.functions.times import timestamp_literal
from matchlake.model import Default, Table


def last_value(column: str, order: Column) -> Column:
    """Return an aggregate expression for the last non-null value of ``column`` by ``order``."""
    return max_by(column, when(col(column).isNotNull(), order)).alias(column)


def with_sort_key(column: str, order: str) -> Column:
    """Wrap non-null values in an (order, value) struct, so ``max`` returns the last value with its sort key."""
    return when(col(column).isNotNull(), struct(order, col(column).alias("value")))


def first_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``. ``count_as`` names an optional per-key row count."""
    value_columns = [column for column in df.columns if column not in key_columns]
    aggregated = df.groupBy(*key_columns).agg(
        min_by(struct(*value_columns), struct(*order)).alias("_first"),
        count("*").alias("_rows"),
    )
    return aggregated.select(
        *key_columns, "_first.*", *([col("_rows").alias(count_as)] if count_as else [])
    )


def filter_new_keys(
    df: DataFrame, existing: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing``. Keys containing a null always count as new."""
    return df.join(existing.select(*key_columns), list(key_columns), "left_anti")


def apply_updates(
    existing: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    join_key: str = "id",
) -> DataFrame:
    """Overwrite values in ``existing`` with non-null values from ``updates``, which must have one row per key."""
    incoming = updates.select(join_key, struct(*columns).alias("_update"))
    merged_columns = {
        column: coalesce(f"_update.{column}", column) for column in columns
    }
    return (
        existing.join(incoming, join_key, "left")
        .withColumns(merged_columns)
        .select(*existing.columns)
    )


def with_defaults(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Select the columns of ``table``, filling missing ones with their defaults. Explicit nulls are preserved."""
    defaults = {
        Default.NULL: lit(None),
        Default.FALSE: lit(False),
        Default.LOAD_TIME: timestamp_literal(load_time),
    }
    input_columns = set(df.columns)
    missing_columns = {
        f.name: defaults[f.default].cast(f.data_type)
        for f in table.fields
        if f.name not in input_columns
    }
    return df.withColumns(missing_columns).select(*table.columns)
