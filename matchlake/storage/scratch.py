"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from matchlake.storage.tally import WriteMetrics

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder and set it as the checkpoint directory if none is set.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="matchlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_shared_folder(spark)}/matchlake-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *metrics: WriteMetrics | None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint, collecting ``metrics`` during the write."""
    _get_shared_folder(df.sparkSession)
    return _write_with_metrics(
        df, lambda observed_df: observed_df.checkpoint(), metrics
    )


def materialize_to_parquet(
    df: DataFrame, metrics: WriteMetrics | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, for results that many steps reuse.

    Slower to write than a checkpoint, but the data is compressed, and Spark knows its size and can prune columns.
    """
    folder = new_scratch_path(df.sparkSession, "table")

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(folder)
        return df.sparkSession.read.schema(df.schema).parquet(folder)

    return _write_with_metrics(df, write_and_reload, [metrics])


def _write_with_metrics(
    df: DataFrame,
    write: Callable[[DataFrame], DataFrame],
    metrics: Iterable[WriteMetrics | None],
) -> DataFrame:
    metrics = [metric for metric in metrics if metric]
    for metric in metrics:
        df = metric.watch(df)
    written_df = write(df)
    for metric in metrics:
        metric.finish(lambda: written_df)
    return written_df
