"""Test the toxicity classifier on held-out labels and unseen spellings."""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from matchlake.llm.corpus import in_fold, read_table
from matchlake.llm.queries import toxicity_scores
from matchlake.llm.subword_bags import (
    HASH_BITS,
    SubwordBags,
    SubwordClassifier,
    fit_classifier,
    hash_to_row_index,
)
from matchlake.llm.toxicity import drop_toxic, train_toxicity_model
from matchlake.llm.words import chain
from tests.llm.support import LABELS_SCHEMA, make_corpus, random_text, write_corpus
from tests.support import make_df, rows, values


def test_subword_bags_contain_boundary_padded_character_ngrams():
    bags = SubwordBags(["Äb, äb".encode(), b"", b"abcd"])
    assert (bags.word_counts.tolist(), bags.sizes.tolist()) == ([2, 0, 1], [3, 3, 10])
    assert [len(set(hashes)) for _, hashes in bags.subwords()] == [2 + 4, 1 + 3, 2, 1]


def reference_probability(model, words):
    """Compute the toxic-class softmax probability from the mean embedding of the words' character n-grams."""
    padded = [f" {word} " for word in words]
    ngrams = [
        word[i : i + size]
        for word in padded
        for size in range(3, 7)
        for i in range(len(word) - size + 1)
    ]
    hashes = [
        reduce(chain, np.array([[ord(char)] for char in ngram], np.uint64))
        for ngram in ngrams
    ]
    logits = (
        model.vectors[hash_to_row_index(np.concatenate(hashes))].mean(axis=0)
        @ model.weights
        + model.bias
    )
    return np.exp(logits[1]) / np.exp(logits).sum()


def test_score_is_max_probability_over_full_text_and_spans():
    rng = np.random.default_rng(0)
    model = SubwordClassifier(
        rng.normal(0, 9, (2**HASH_BITS, 3)),
        rng.normal(size=(3, 2)),
        np.array([0.3, 0.0]),
    )
    texts = [
        f"Äb {random_text(size, size - 1)}" for size in (1, 50, 128, 129, 192, 333)
    ]
    expected = []
    for words in (text.lower().split() for text in texts):
        spans = [words[start : start + 128] for start in range(0, len(words) - 128, 64)]
        expected.append(
            max(
                reference_probability(model, bag)
                for bag in [words, words[-128:], *spans]
            )
        )
    assert model.probabilities([text.encode() for text in texts])[
        :, 1
    ] == pytest.approx(expected)


def test_detects_toxic_passages_in_long_clean_text(spark, corpora):
    documents, labels = (
        read_table(spark, corpora["large"], name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(documents, labels.filter(~in_fold(0, 5)))
    held_out = documents.join(labels.filter(in_fold(0, 5)), "doc_id")
    clean, toxic = (
        values(held_out.filter(col("toxic") == label), "text") for label in (0, 1)
    )
    filler = " ".join(" ".join(clean).split()[:10_000])
    scores = model.probabilities(
        [filler.encode(), *(f"{text} {filler}".encode() for text in toxic)]
    )[:, 1]
    assert scores[0] < 0.5 and (scores[1:] >= 0.5).mean() > 0.85

    most_toxic = toxic[scores[1:].argmax()]
    assert (
        model.probabilities([(f"{filler} " * 300 + most_toxic).encode()])[0, 1] >= 0.5
    )


def test_detects_unseen_misspellings_at_any_position():
    # The insults and their obfuscated spellings are synthetic.
    texts = [
        f"{random_text(n, 40)} {'grumblewart' * (n % 4 == 0)}".encode()
        for n in range(200)
    ]
    model = fit_classifier(texts, (np.arange(200) % 4 == 0).astype(int))
    unseen = [
        f"{random_text(900, 20)} grumblew4rt",
        f"GRUMMBLEWARTS {random_text(901, 20)}",
        random_text(9, 5000) + " grumblewart" * 200,
    ]
    scores = model.probabilities(
        [text.encode() for text in [*unseen, random_text(902, 20), ""]]
    )[:, 1]
    assert (scores >= 0.5).tolist() == [True, True, True, False, False]


def test_held_out_recall_and_precision_meet_thresholds(spark, corpora):
    scored_df = toxicity_scores(spark, corpora["large"]).join(
        read_table(spark, corpora["large"], "labels"), "doc_id"
    )
    metric_exprs = [
        "avg(predicted) FILTER (WHERE toxic = 1)",
        "avg(toxic) FILTER (WHERE predicted = 1)",
    ]
    recall, precision = scored_df.filter("held_out").selectExpr(*metric_exprs).first()
    # About one in sixteen texts labelled toxic contains no insult, so perfect recall is not achievable.
    assert recall > 0.9 and precision > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, corpora, tmp_path):
    documents, labels = (
        read_table(spark, corpora["small"], name) for name in ("documents", "labels")
    )
    flipped = labels.select(
        "doc_id", when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    )
    folder = write_corpus(tmp_path, documents=rows(documents), labels=rows(flipped))
    assert rows(toxicity_scores(spark, folder)) == rows(
        toxicity_scores(spark, corpora["small"])
    )


def test_drops_no_documents_without_labels(spark):
    documents = make_corpus(spark, ["some text", None])
    model = train_toxicity_model(documents, make_df(spark, LABELS_SCHEMA, [(0, None)]))
    assert values(drop_toxic(documents, model), "doc_id") == [0, 1]
