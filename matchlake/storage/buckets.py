"""Read and write Parquet folders in Spark's bucketed table layout to avoid a shuffle when joining on ``id``.

Spark tracks bucketing only in its catalog, so a folder is temporarily registered as an external table while it is
written or opened. The bucket count is encoded in the folder name's suffix, so it is preserved when the folder moves.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchlake.operators.frames import union_all

ROWS_PER_BUCKET = 100_000
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536

_FOLDER_OR_FILE = re.compile(r"-(\d+)-buckets(?:/[^/]+\.parquet)?$")


def compute_bucket_count(row_count: int) -> int:
    """Return the bucket count for ``row_count`` rows. Buckets are kept small, as a single-row update can rewrite one."""
    return min(max(-(-row_count // ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)


def infer_bucket_count(paths: Iterable[str]) -> int:
    """Return the bucket count shared by all the given folders and files, or 0 if there is none."""
    counts = {
        int(match[1]) if (match := _FOLDER_OR_FILE.search(path)) else 0
        for path in paths
    }
    return counts.pop() if len(counts) == 1 else 0


def repartition_by_bucket(df: DataFrame, count: int) -> DataFrame:
    """Repartition into one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
    return df.repartition(count, "id")


def write(df: DataFrame, path_prefix: str, count: int) -> str:
    """Write ``df`` to a new bucketed folder whose path starts with ``path_prefix``, and return that path.

    Ideally, partition ``df`` with ``repartition_by_bucket`` first.
    """
    folder = f"{path_prefix}-{count}-buckets"
    with _temp_table_name(df.sparkSession) as table:
        df.write.bucketBy(count, "id").sortBy("id").saveAsTable(
            table, "parquet", path=folder
        )
    return folder


def read(spark: SparkSession, schema: str, files: Iterable[str]) -> DataFrame:
    """Read the given bucketed files with one partition per bucket. Other files in their folders are not opened."""
    folder_dfs = []
    for folder, folder_files in groupby(sorted(files), dirname):
        layout = f"USING parquet CLUSTERED BY (id) SORTED BY (id) INTO {infer_bucket_count([folder])} BUCKETS"
        location = re.sub(r"['\\]", r"\\\g<0>", folder)
        with _temp_table_name(spark) as table:
            spark.sql(f"CREATE TABLE {table} ({schema}) {layout} LOCATION '{location}'")
            df = spark.table(table).filter(
                col("_metadata.file_name").isin([*map(basename, folder_files)])
            )
        # A union preserves bucketing only if each input's id is a new column without a table qualifier.
        folder_dfs.append(df.withMetadata("id", {"comment": "bucket key"}))
    return union_all(folder_dfs)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    name = f"spark_catalog.default.matchlake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
