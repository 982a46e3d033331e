"""Shared helpers for preparing corpus operator inputs and managing intermediate results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    max_by,
    struct,
    to_json,
)

from matchlake.operators.frames import literal_frame, rebalance_scan
from matchlake.operators.joins import broadcast_if_small, lookup_join
from matchlake.operators.windows import top_per_group
from matchlake.storage.scratch import materialize_to_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Keep one row per non-null ``key``: the maximum by ``content``, language, source and then the other columns.

    The duplicate check uses only the key column, so full rows are not shuffled when keys are already unique.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    packed = df.select(key, content, struct("*").alias("row"))
    tiebreak_cols = [
        f"row.{column}" for column in ("lang", "source") if column in df.columns
    ]
    max_row = max_by("row", struct(content, *tiebreak_cols, to_json("row")))
    return packed.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select a non-null (doc_id, text) per document, in enough partitions to use all cores."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return rebalance_scan(
        deduplicate_by_key(documents).select(
            col("doc_id").cast("long"), text, *extra_cols
        )
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the deduplicated documents with ``rejected`` on ``doc_id``, keeping all columns."""
    rejected_ids = broadcast_if_small(checkpoint_step(rejected.select("doc_id")))
    return (
        deduplicate_by_key(documents)
        .alias("kept")
        .join(
            rejected_ids.alias("gone"), expr("kept.doc_id = gone.doc_id"), "left_anti"
        )
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows in ``fold``, assigned by the CRC-32 of the ``doc_id`` string modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_per_class(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample the ``size`` rows per class with the smallest ``draw`` (a 64-bit hash), with a 1-based rank in ``place``.

    Each class is prefiltered by a hash threshold that passes about twice the sample size, so the number of rows a task
    ranks does not grow with the class.
    """
    class_counts = broadcast_if_small(checkpoint_step(df.groupBy(label_col).count()))
    candidates = lookup_join(df, class_counts, label_col).filter(
        col("draw") / 2.0**64 + 0.5 <= (2 * size + 50) / col("count")
    )
    return top_per_group(candidates.drop("count"), [label_col], ["draw"], size)


def sample_texts(
    labelled: DataFrame,
    texts: DataFrame,
    max_per_class: int,
    max_rows: int,
    max_bytes: int,
) -> list[Row]:
    """Collect a stratified sample as (doc_id, text, label) rows with their full text, sorted by ID.

    ``labelled`` has columns (doc_id, label, draw, size). The sample has at most ``max_per_class`` rows per label and
    ``max_rows`` in total. If its total size exceeds ``max_bytes``, the longest documents are dropped.
    """
    sampled = (
        sample_per_class(checkpoint_step(labelled), "label", max_per_class)
        .orderBy("place", "label")
        .limit(max_rows)
    )
    rows_by_size = sorted(sampled.collect(), key=lambda row: (row.size, row.doc_id))
    cumulative_bytes = accumulate(row.size for row in rows_by_size)
    labels = {
        row.doc_id: row.label
        for row, total in zip(rows_by_size, cumulative_bytes, strict=True)
        if total <= max_bytes
    }
    sampled_ids = literal_frame(
        texts.sparkSession, [{"doc_id": doc_id} for doc_id in labels], "doc_id long"
    )
    text_rows = sorted(
        texts.join(broadcast(sampled_ids), "doc_id").select("doc_id", "text").collect()
    )
    return [
        Row(doc_id=doc_id, text=text, label=labels[doc_id])
        for doc_id, text in text_rows
    ]


def group_into_balanced_partitions(
    df: DataFrame, group_col: str, num_groups: int, groups_per_task: int
) -> GroupedData:
    """Group by a zero-based integer ID, distributing the groups evenly across as many partitions as needed."""
    num_partitions = compute_shard_count(df.sparkSession, num_groups, groups_per_task)
    return df.repartitionById(num_partitions, group_col).groupBy(group_col)


def compute_shard_count(
    spark: SparkSession, num_items: int, items_per_shard: int
) -> int:
    """Return a shard count that caps shards at about ``items_per_shard`` items, with at least one shard per core."""
    return max(
        math.ceil(num_items / items_per_shard), spark.sparkContext.defaultParallelism
    )


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize_to_parquet(df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each write.

    Otherwise the files remain until the next garbage collection, and disk usage accumulates across a job's steps.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
