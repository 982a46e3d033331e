"""Skew-safe window functions that stay parallel when one group is far larger than the others.

A standard window sorts each group in a single task. Here, oversized groups are detected by sampling and
range-partitioned by the window order. Each range is windowed independently, and one summary row per range carries
state into the next. Sampling only affects the execution path; every row is processed and results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, max_by, spark_partition_id, struct

from matchlake.operators.joins import lookup_join
from matchlake.storage.scratch import materialize, materialize_to_parquet

MAX_GROUP_ROWS = 25_000
_SAMPLE_ROWS_PER_MAX_GROUP = 100
_SAMPLE_SEED = 1
_RANGE_COLUMN = "_range"


def top_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    For limits up to 1000, Spark also applies the limit before the shuffle, so each group sends at most
    ``limit`` rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def with_previous(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``. It is null for the first row of each group."""
    value = struct(*columns)
    return _apply_skew_safe_window(
        df,
        group_columns,
        order,
        max_group_rows,
        name="previous",
        local=lambda window: lag(value).over(window),
        summary=max_by(value, struct(*order)),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def with_running_total(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
    name: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the cumulative sum of the non-null ``amount``, including the current row. An amount of 1 numbers the rows."""
    return _apply_skew_safe_window(
        df,
        group_columns,
        order,
        max_group_rows,
        name=name,
        local=lambda window: F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.sum(amount),
        carry=lambda summary, window: F.sum(summary).over(window) - summary,
        combine=lambda local, offset: local + offset,
    )


def _apply_skew_safe_window(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    max_group_rows: int,
    *,
    name: str,
    local: Callable[[WindowSpec], Column],
    summary: Column,
    carry: Callable[[Column, WindowSpec], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply ``local`` per group. For oversized groups, apply it per range and ``combine`` it with the carried state."""
    group_result = local(Window.partitionBy(*group_columns).orderBy(*order))
    oversized_groups = _find_oversized_groups(df, group_columns, max_group_rows)
    if oversized_groups.isEmpty():
        return df.withColumn(name, group_result)

    oversized_groups = materialize_to_parquet(oversized_groups)
    regular_rows = lookup_join(
        df, oversized_groups, group_columns, "left_anti", match_nulls=True
    )
    skewed_rows = lookup_join(
        df, oversized_groups, group_columns, "left_semi", match_nulls=True
    )
    # Materialize because range boundaries are resampled on each evaluation and the ranges are read twice.
    partitioned = materialize(
        skewed_rows.repartitionByRange(*group_columns, *order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    summaries = partitioned.groupBy(*group_columns, _RANGE_COLUMN).agg(
        summary.alias("_carry")
    )
    carried_state = summaries.withColumn(
        "_carry",
        carry(col("_carry"), Window.partitionBy(*group_columns).orderBy(_RANGE_COLUMN)),
    )
    range_result = local(
        Window.partitionBy(*group_columns, _RANGE_COLUMN).orderBy(*order)
    )
    combined = lookup_join(
        partitioned, carried_state, [*group_columns, _RANGE_COLUMN], match_nulls=True
    ).select(*df.columns, combine(range_result, col("_carry")).alias(name))
    return regular_rows.withColumn(name, group_result).unionByName(combined)


def _find_oversized_groups(
    df: DataFrame, group_columns: Sequence[str], max_group_rows: int
) -> DataFrame:
    fraction = min(1.0, _SAMPLE_ROWS_PER_MAX_GROUP / max_group_rows)
    sample_counts = (
        df.select(*group_columns)
        .sample(fraction, seed=_SAMPLE_SEED)
        .groupBy(*group_columns)
        .count()
    )
    return sample_counts.filter(col("count") > fraction * max_group_rows).drop("count")
