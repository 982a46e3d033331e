"""Build a training mix from raw documents: toxicity filtering, line and near deduplication, decontamination, mixing.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing ``documents``, ``labels``
and ``benchmark``. All stages except the last preserve the input columns. Every stage drops rows with a null id,
deduplicates by id, treats null text as empty, never truncates text, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.corpus import checkpoint_step, read_table
from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.lines import strip_boilerplate
from matchlake.llm.mixing import build_mixed_documents
from matchlake.llm.queries import TRAINING_MIX
from matchlake.llm.simhash import drop_near_duplicates
from matchlake.llm.stages import run_stages, summarize_stage_sizes
from matchlake.llm.toxicity import drop_toxic, train_toxicity_model
from matchlake.session import get_session
from matchlake.storage.store import Store


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic ones. If there are no labels, none are flagged."""
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources. Duplicates with no other lines are left to ``near_dedup``."""
    return strip_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, with its domain, epoch, position and tokens."""
    return build_mixed_documents(docs, TRAINING_MIX)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Keep every stage's result in a store, going on after the last finished one, and show their sizes."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("store", help="the folder of the store")
    args = parser.parse_args()
    summarize_stage_sizes(
        run_stages(STAGES, args.data_dir, Store(get_session(), args.store))
    ).orderBy("step").show()


if __name__ == "__main__":
    main()
