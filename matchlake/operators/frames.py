"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python worker."""
    values = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(values))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return literal_frame(spark, [], schema).filter("false")


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, ensuring it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. It does not push
    those filters through a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))


def rebalance_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits to parse at full parallelism.

    A scan with more splits than cores is returned unchanged, so large inputs are never shuffled here.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() <= parallelism
        else scan_df
    )


def rebalance_file_scan(scan_df: DataFrame) -> DataFrame:
    """Apply ``rebalance_scan`` to a plain file scan, unless it has enough files and splits to use most cores.

    Spark may divide even gigabytes of input into just one split per core, which needs no full shuffle before parsing.
    """
    scan_parallelism = min(len(scan_df.inputFiles()), scan_df.rdd.getNumPartitions())
    return (
        scan_df
        if 2 * scan_parallelism > scan_df.sparkSession.sparkContext.defaultParallelism
        else rebalance_scan(scan_df)
    )
