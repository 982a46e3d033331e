"""Resumable pipeline execution. Stage outputs are persisted, so a restart resumes after the last completed stage."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, zeroifnull

from matchlake.llm.corpus import read_table, releasing_shuffles
from matchlake.operators.frames import union_all
from matchlake.storage.files import qualify_path
from matchlake.storage.store import Store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]], data_dir: str, target: Store
) -> dict[str, DataFrame]:
    """Run the stages, commit each output to ``target`` by name, and return the input ``documents`` and all outputs.

    A stage is skipped if the target already has its output for the same input, so changing the data directory or
    inserting a stage reruns everything downstream. Changes to files or settings are not detected; use a new target.
    """
    spark = target.spark
    docs = read_table(spark, data_dir, "documents")
    input_id = qualify_path(spark, data_dir)
    results = {"documents": docs}
    for name, stage in stages:
        transaction = target.begin()
        if transaction.progress.get(f"{name} input") != input_id:
            transaction.progress[f"{name} input"] = input_id
            transaction.replace(name, stage(spark, docs, data_dir))
            with releasing_shuffles(spark):
                transaction.commit(name)
        snapshot = target.current()
        docs = snapshot[name]
        input_id = f"version {snapshot.progress[name]}"
        results[name] = docs
    return results


def summarize_stage_sizes(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return (step, stage, n_rows, text_bytes) for each ``run_stages`` result, to show where the corpus shrinks."""
    metrics = [
        count("*").alias("n_rows"),
        zeroifnull(F.sum(octet_length("text"))).alias("text_bytes"),
    ]
    return union_all(
        docs.select(lit(step).alias("step"), lit(name).alias("stage"), *metrics)
        for step, (name, docs) in enumerate(results.items())
    )
