"""Test language identification: gradients, pooling and held-out accuracy."""

import numpy as np
import pytest

from matchlake.llm.corpus import read_table, sample_texts
from matchlake.llm.gru import PADDING, ByteGRU
from matchlake.llm.language import (
    identify_languages,
    mean_pool_probabilities,
    train_language_model,
)
from matchlake.llm.queries import language_id
from tests.llm.support import DOCUMENTS_SCHEMA, make_corpus, random_text, write_corpus
from tests.support import make_df, rows, values


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(3, 4, rng, np.float64)
    windows = rng.integers(0, 5, (9, 4))
    classes = np.array([0, 1, 2, 1])
    windows[5:, 1] = PADDING

    def compute_loss():
        return -np.log(
            network.label(windows)[0][:, classes, np.arange(4)][windows != PADDING]
        ).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, classes)
    ):
        perturbation = 1e-7 * rng.normal(size=parameter.shape) * (gradient != 0)
        baseline_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        assert gradient.any()


def test_batching_with_longer_texts_does_not_change_probabilities():
    network = ByteGRU(3, 8, np.random.default_rng(0))
    batch_probabilities = mean_pool_probabilities(
        network, [b"short", b"", b"a longer text " * 99]
    )
    assert batch_probabilities[0] == pytest.approx(
        mean_pool_probabilities(network, [b"short"])[0], rel=1e-5
    )
    assert batch_probabilities.sum(axis=1) == pytest.approx([1, 0, 1], rel=1e-5)


def reference_probabilities(network, text):
    """Compute mean-pooled probabilities with one unbatched pass over the full text in each direction."""

    def softsign(x):
        return x / (1 + np.abs(x))

    logits = np.tile(network.bias.T, (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.inputs.shape[-1])
        for position in positions:
            input_proj = network.inputs[:, direction * (PADDING + 1) + text[position]]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.readout[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("memory", [0, 500])
def test_long_text_probabilities_match_unchunked_reference(memory):
    network = ByteGRU(3, 6, np.random.default_rng(1), np.float64)
    network.inputs *= 20
    # Near-zero update gates retain the hidden state for about 1,000 bytes, far longer than any warm-up window.
    network.inputs[1] -= memory * (network.inputs[1] != 0)
    texts = [
        f"{'ä' * 700} {random_text(1, 900)} {'z' * 1500}".encode(),
        b"x" * 1024,
        b"xy" * 1024 + b"z",
        b"short",
    ]
    expected = [reference_probabilities(network, text) for text in texts]
    assert mean_pool_probabilities(network, texts) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_sampling_respects_byte_budget_without_truncating_texts(spark):
    texts = make_corpus(spark, ["a" * 3000, "b" * 9000, "c" * 2000, "d" * 10])
    labelled = texts.selectExpr(
        "doc_id", "doc_id % 2 AS label", "doc_id AS draw", "length(text) AS size"
    )
    assert [len(row.text) for row in sample_texts(labelled, texts, 2, 9, 14_010)] == [
        3000,
        9000,
        2000,
        10,
    ]
    assert [len(row.text) for row in sample_texts(labelled, texts, 2, 9, 14_009)] == [
        3000,
        2000,
        10,
    ]


def test_held_out_accuracy_exceeds_threshold(spark, corpora):
    predictions = language_id(spark, corpora["medium"]).join(
        read_table(spark, corpora["medium"], "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )


def test_prediction_uses_full_text_and_texts_without_letters_are_undetermined(spark):
    examples = [
        (1, "abba baab " * 9, "ab"),
        (2, "xyzzy zyx " * 9, "xy"),
        (3, "abba", None),
        (4, None, "none"),
    ]
    model = train_language_model(make_df(spark, DOCUMENTS_SCHEMA, examples), steps=40)
    texts = ["abba " * 5000 + "zyx " * 20_000, "baba", None, "", "12 ?!"]
    predictions = rows(identify_languages(make_corpus(spark, texts), model))
    assert model.languages == ["ab", "xy"]
    assert [language for _, language, _ in predictions] == [
        "xy",
        "ab",
        "und",
        "und",
        "und",
    ]
    assert [score for *_, score in predictions] == pytest.approx(
        [80 / 105, 1, 0, 0, 0], abs=0.1
    )


def test_language_seen_only_in_held_out_documents_is_not_learned(spark, tmp_path):
    # Document 5 is held out because the CRC-32 of "5" leaves remainder 2; that of "1" does not.
    data_dir = write_corpus(tmp_path, documents=[(1, "abba", "ab"), (5, "xyzzy", "xy")])
    predictions = language_id(spark, data_dir)
    assert (
        values(predictions.filter("held_out"), "doc_id"),
        values(predictions, "lang_pred"),
    ) == ([5], ["ab", "ab"])
