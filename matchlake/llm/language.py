"""Language identification: a recurrent network classifies each byte, and the predictions are mean-pooled per text."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from matchlake.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    map_text_blocks,
    to_utf8_bytes,
)
from matchlake.llm.corpus import sample_texts, select_texts
from matchlake.llm.gru import ByteGRU, extract_windows
from matchlake.llm.training import Adam

UNDETERMINED = "und"
MAX_EXAMPLES = 16_000
EXAMPLES_PER_LANGUAGE = 1000
MAX_SAMPLE_BYTES = 16 * 1024 * 1024
HIDDEN_UNITS = 8
TRAINING_STEPS = 300

_TRAINING_WINDOWS, _TRAINING_BYTES = 96, 64
_LEARNING_RATE = 0.04
_LANE_BYTES, _RUN_UP_BYTES = 2048, 512
_MAX_PROBABILITIES_PER_BATCH = 4 * 1024 * 1024
_WARMUP_BATCH_SIZE = 1024
# Hidden states that differ by no more than a few rounding errors are treated as equal.
_STATE_TOLERANCE = 1e-6


class LanguageModel(NamedTuple):
    """The sorted language labels and a network with one output class per language."""

    languages: list[str]
    network: ByteGRU


def train_language_model(
    documents: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    hidden_units: int = HIDDEN_UNITS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring documents with no language or no letters.

    The network is fitted on a seeded sample of whole texts, capped at ``examples_per_language`` per language and at
    ``max_examples`` and ``max_sample_bytes`` overall. The longest texts are dropped to meet the byte limit. The model
    does not depend on the input partitioning.
    """
    texts = select_texts(documents, col("lang").cast("string").alias("label"))
    sample_key = xxhash64(lit(seed), "doc_id").alias("draw")
    size = octet_length("text").alias("size")
    labelled = texts.filter(r"label IS NOT NULL AND text RLIKE r'\p{L}'").select(
        "doc_id", "label", sample_key, size
    )
    sample = sample_texts(
        labelled, texts, examples_per_language, max_examples, max_sample_bytes
    )

    languages, classes = np.unique(
        np.array([row.label for row in sample], object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = ByteGRU(max(len(languages), 1), hidden_units, rng)
    if len(languages) > 1:
        _fit(network, [row.text.encode() for row in sample], classes, steps, rng)
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score): the language with the highest mean per-byte probability, and that mean.

    The hidden state spans the whole text in both directions. Ties are broken by language name. The prediction is
    ``und`` with score 0 if the text is null, the text has no letters, or the model has no languages. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    schema = "doc_id long, lang_pred string, score double"
    return map_text_blocks(
        select_texts(documents), partial(_predict_languages, model), schema
    )


def mean_pool_probabilities(network: ByteGRU, texts: list[bytes]) -> np.ndarray:
    """Return each text's class probabilities averaged over all positions, or 0 for an empty text.

    Long texts are split into chunks that are processed in parallel. Each chunk's initial hidden states are first
    estimated by a warm-up pass. If they differ from its neighbours' final states, the chunk is recomputed from those
    until all states converge, so the result matches a single sequential pass.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    text_ids, chunk_indices = expand_runs(-(-lengths // _LANE_BYTES))
    starts = sizes_to_offsets(lengths)[text_ids] + chunk_indices * _LANE_BYTES
    sizes = np.minimum(lengths[text_ids] - chunk_indices * _LANE_BYTES, _LANE_BYTES)
    non_first = np.flatnonzero(chunk_indices)

    h_initial, h_final, h_expected = np.zeros(
        (3, 2, len(text_ids), network.inputs.shape[-1]), network.inputs.dtype
    )
    for batch in _split_into_batches(non_first, _WARMUP_BATCH_SIZE):
        left_context = extract_windows(
            data, starts[batch] - _RUN_UP_BYTES, sizes[batch - 1], _RUN_UP_BYTES
        )
        right_context = extract_windows(
            data, starts[batch], sizes[batch], _RUN_UP_BYTES
        )
        h_initial[0, batch], h_initial[1, batch - 1] = network.approach(
            left_context, right_context
        )

    chunk_sums = np.zeros((len(text_ids), len(network.bias)))
    pending = np.arange(len(text_ids))
    while len(pending):
        by_size = pending[np.argsort(sizes[pending], kind="stable")]
        for batch in _split_into_batches(
            by_size,
            _MAX_PROBABILITIES_PER_BATCH // (_LANE_BYTES * len(network.bias)) + 1,
        ):
            probs, h_final[:, batch] = network.label(
                extract_windows(data, starts[batch], sizes[batch]), h_initial[:, batch]
            )
            chunk_sums[batch] = probs.sum(axis=0, dtype=float).T
        h_expected[0, non_first], h_expected[1, non_first - 1] = (
            h_final[0, non_first - 1],
            h_final[1, non_first],
        )
        pending = np.flatnonzero(
            np.abs(h_expected - h_initial).max(axis=(0, 2)) > _STATE_TOLERANCE
        )
        h_initial[:, pending] = h_expected[:, pending]

    totals = np.zeros((len(texts), len(network.bias)))
    np.add.at(totals, text_ids, chunk_sums)
    return (totals / np.maximum(lengths, 1)[:, None]).clip(0, 1)


def _split_into_batches(values: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    ]


def _fit(
    network: ByteGRU,
    texts: list[bytes],
    classes: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the network on random byte windows, sampling each language with equal probability."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    offsets = sizes_to_offsets(lengths)
    sample_weights = 1 / np.bincount(classes)[classes]
    optimizer = Adam(network.parameters)
    for step in range(steps):
        batch = rng.choice(
            len(texts), _TRAINING_WINDOWS, p=sample_weights / sample_weights.sum()
        )
        sizes = np.minimum(lengths[batch], _TRAINING_BYTES)
        windows = extract_windows(
            data, offsets[batch] + rng.integers(lengths[batch] - sizes + 1), sizes
        )
        optimizer.step(
            network.gradients(windows, classes[batch]),
            _LEARNING_RATE * (1 - step / steps),
        )


def _predict_languages(model: LanguageModel, block: pa.RecordBatch) -> dict:
    probabilities = mean_pool_probabilities(model.network, to_utf8_bytes(block["text"]))
    is_classifiable = np.asarray(
        pc.match_substring_regex(block["text"], r"\pL")
    ) & bool(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED])
    return {
        "doc_id": block["doc_id"],
        "lang_pred": labels.take(
            np.where(
                is_classifiable, probabilities.argmax(axis=1), len(model.languages)
            )
        ),
        "score": probabilities.max(axis=1) * is_classifiable,
    }
