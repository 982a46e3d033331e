"""Surrogate key generation for new rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from matchlake.model import Tables, get_referencing_keys
from matchlake.operators.frames import union_all
from matchlake.operators.joins import (
    SizeEstimate,
    broadcast_if_small,
    prefilter,
    size_aggregates,
)
from matchlake.storage.scratch import materialize
from matchlake.storage.tally import WriteMetrics

# Number of low-order bits that ``monotonically_increasing_id`` uses for the row position within a partition.
_POSITION_BITS = 33


class IdAssignment(NamedTuple):
    """A materialized (key, id, is_new) mapping, with a broadcast hint if small, and counts of known and new keys."""

    ids: DataFrame
    known: int
    new: int

    def prefilter(self, column: str) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that drops stored rows whose ``column`` cannot match the id of a known key."""
        if not self.known:
            return lambda stored_df: stored_df.filter("false")
        known_ids_df = self.ids.filter("NOT is_new").select(col("id").alias(column))
        return prefilter(
            known_ids_df, size=SizeEstimate.of_numbers(known_ids_df, self.known)
        )


def get_max_id(tables: Tables, name: str) -> int:
    """Return the maximum id in a table or in any foreign key that references it, with a lower bound of 0.

    Dangling references are included so that a new row never inherits the relationships of a missing row.
    """
    id_dfs = [
        tables[table.name].select(col(key.column).alias("id"))
        for table, key in get_referencing_keys(tables, name)
    ]
    if name in tables:
        id_dfs.append(tables[name].select("id"))
    return max(union_all(id_dfs).agg(F.max("id")).first()[0] or 0, 0) if id_dfs else 0


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str = "id",
    after: int = 0,
    tally: WriteMetrics | None = None,
) -> DataFrame:
    """Materialize the rows and assign consecutive row numbers in the given order, starting at ``after + 1``.

    The sort is range-partitioned. Row counts are collected for all partitions but the last, so a single-partition
    batch needs no extra scan. If ``order`` has no ties, the numbering is independent of the input partitioning.
    """
    position_columns = {
        "_partition": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partition_metrics = WriteMetrics(last=F.max("_partition"))
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(position_columns), partition_metrics, tally
    )
    last_partition = partition_metrics.figures["last"]
    row_counts = (
        dict(
            sorted_df.filter(col("_partition") < last_partition)
            .groupBy("_partition")
            .count()
            .collect()
        )
        if last_partition
        else {}
    )

    start_ids = accumulate(
        (row_counts.get(partition, 0) for partition in range(last_partition)),
        initial=after + 1,
    )
    offsets = [
        start_id - (partition << _POSITION_BITS)
        for partition, start_id in enumerate(start_ids)
    ]
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_partition")
    return sorted_df.withColumn(name, col("_place") + offset).drop(*position_columns)


def assign_ids(mentions: DataFrame, directory: DataFrame, after: int) -> IdAssignment:
    """Assign a surrogate id to each distinct non-null key in the single-column DataFrame ``mentions``.

    Keys found in the (key, id) lookup table ``directory`` keep their minimum existing id. New keys are numbered
    from ``after + 1`` in sort order, so the assignment is deterministic. Only the new keys are sorted.

    Both inputs are combined in one aggregation, where partial aggregation reduces a hot key to one row per task.
    """
    input_dfs = [
        mentions.toDF("key").dropna().withColumn("mentioned", lit(True)),
        directory.toDF("key", "id"),
    ]
    by_key = union_all(input_dfs, fill_missing=True).groupBy("key")
    keys_df = (
        by_key.agg(F.min("id").alias("id"), bool_or("mentioned").alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )
    metrics = WriteMetrics(known=count("id"), **size_aggregates(keys_df))
    keys_df = materialize(keys_df, metrics).withColumn("is_new", isnull("id"))
    known_count = metrics.figures["known"]
    size = SizeEstimate(metrics.figures["rows"], metrics.figures["bytes"])
    if known_count < size.rows:
        keys_df = keys_df.filter("NOT is_new").unionByName(
            number_rows(keys_df.filter("is_new"), ["key"], after=after)
        )
    return IdAssignment(
        broadcast_if_small(keys_df, size=size), known_count, size.rows - known_count
    )
