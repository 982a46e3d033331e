"""Toxicity scoring with bags of character n-grams, so a misspelled word shares most features with the original."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from matchlake.llm.arrays import map_text_blocks, to_utf8_bytes
from matchlake.llm.corpus import (
    deduplicate_by_key,
    sample_texts,
    select_texts,
    exclude_documents,
)
from matchlake.llm.subword_bags import SubwordClassifier, fit_classifier

THRESHOLD = 0.5
EXAMPLES_PER_CLASS = 1000
MAX_SAMPLE_BYTES = 8 * 1024 * 1024


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier on ``documents`` and the ``toxic`` column of ``labels``, ignoring labels other than 0 and 1.

    The model is fitted on a seeded sample of distinct, untruncated texts, capped at ``examples_per_class`` per label
    and ``max_sample_bytes`` in total by dropping the longest texts. The result is independent of partitioning.
    With a single class the model always predicts that class, and with no examples it always predicts non-toxic.
    """
    valid_labels = deduplicate_by_key(
        labels.filter("toxic IN (0, 1)").select("doc_id", col("toxic").cast("int")),
        content="toxic",
    )
    texts = select_texts(documents)
    sample_hash = xxhash64(lit(seed), "text")
    size = octet_length("text")
    metadata = texts.select("doc_id", sample_hash.alias("draw"), size.alias("size"))
    distinct = (
        metadata.join(valid_labels, "doc_id")
        .groupBy("toxic", "draw", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    labelled = distinct.withColumnRenamed("toxic", "label")
    sample = sample_texts(
        labelled, texts, examples_per_class, 2 * examples_per_class, max_sample_bytes
    )
    return fit_classifier(
        [row.text.encode() for row in sample],
        np.array([row.label for row in sample], int),
        seed,
    )


def score_toxicity(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return (doc_id, score), the probability that the whole text or its highest-scoring word span is toxic.

    Scoring spans keeps a toxic passage from being diluted in a long text. Null and empty texts are scored from the
    model's bias alone. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_block(block: pa.RecordBatch) -> dict:
        return {
            "doc_id": block["doc_id"],
            "score": broadcast_model.value.probabilities(to_utf8_bytes(block["text"]))[
                :, 1
            ],
        }

    return map_text_blocks(
        select_texts(documents), score_block, "doc_id long, score double"
    )


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return exclude_documents(
        documents, score_toxicity(documents, model).filter(col("score") >= threshold)
    )
