"""Corpus operators with production settings, each applied to a full table in a data directory.

The directory contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode, sha2

from matchlake.llm.corpus import checkpoint_step, in_fold, read_table
from matchlake.llm.decontamination import find_contamination
from matchlake.llm.language import identify_languages, train_language_model
from matchlake.llm.lines import remove_boilerplate
from matchlake.llm.lm_scoring import score_documents
from matchlake.llm.mixing import Mixture, mix_sources
from matchlake.llm.ranked_search import build_index, search
from matchlake.llm.simhash import find_near_duplicate_groups
from matchlake.llm.substrings import remove_duplicate_substrings
from matchlake.llm.token_counts import count_tokens
from matchlake.llm.top_k import top_k_search
from matchlake.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from matchlake.llm.vector_dedup import find_near_duplicate_vectors
from matchlake.llm.whitening import (
    fit_whitening,
    identity_error,
    quantize_vectors,
    whiten,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
GRID_STEPS, GRID_OFFSET = 64, 1_000_000

# Training mixture configuration. Unlisted sources default to the "web" domain.
TRAINING_MIX = Mixture(
    domains={
        **dict.fromkeys(
            ["src10", "src11", "src12", "src13", "src14", "src15"], "forums"
        ),
        **dict.fromkeys(["src16", "src17", "src18", "src19"], "books"),
    },
    domain_weights={"web": 0.5, "forums": 0.25, "books": 0.25},
    lang_weights={"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    max_epochs=2,
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return each document's word counts and the SHA-256 of its remaining text."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens, and flag documents over the token limit. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix with as many words as the corpus, returning one row per document occurrence."""
    return mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and report each document's total and removed line counts."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out a fifth of them from training."""
    scored = score_documents(read_table(spark, data_dir, "documents"), ~in_fold(1, 5))
    return scored.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and class. A fifth of the labels are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words, matched items and near matches."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector to a grid with a large offset and return its top 32 whitened components.

    Each row also includes the vector's exact distance from the mean, the component's explained variance ratio, and
    the deviation of the overall output covariance from the identity matrix.
    """
    vectors, deviation = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), GRID_STEPS, GRID_OFFSET
    )
    vectors = checkpoint_step(vectors)
    model = fit_whitening(vectors)
    whitened = checkpoint_step(
        whiten(vectors, model).select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.rows).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = checkpoint_step(build_index(read_table(spark, data_dir, "documents")))
    return search(index, read_table(spark, data_dir, "benchmark"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring vectors at a cosine similarity threshold of 0.95 and flag the first in each group as kept."""
    groups = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id") == col("component_id"))
