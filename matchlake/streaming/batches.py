"""Read file streams and commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchlake.sources.data_folder import SCHEMAS
from matchlake.storage.store import Draft, Snapshot, Store

# Stages a micro-batch's changes in a draft and optionally returns an audit callback for the commit.
Stage = Callable[[Draft, DataFrame], Callable[[Snapshot], None] | None]


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the declared schema of ``table``.

    Each micro-batch reads all new files, or only the oldest ``files_per_batch`` if set.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def commit_batches(
    stream: DataFrame, target: Store, job: str, stage: Stage, interval: str | None
) -> StreamingQuery:
    """Apply ``stage`` to each micro-batch and commit the changes atomically with the batch id.

    After a crash, Spark replays the last batch. It is skipped if its id has already been committed.
    The query triggers every ``interval``; without one, it processes all available data and stops.
    """
    progress_key = f"{job} batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = target.begin()
        if draft.progress.get(progress_key, -1) < batch_id:
            audit = stage(draft, batch)
            draft.progress[progress_key] = batch_id
            draft.commit(job, audit)
        else:
            # A skipped batch must still be evaluated so that stateful operators commit their state.
            batch.write.format("noop").mode("append").save()

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target.root}/streams/{job}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(commit_batch)
        .start()
    )
