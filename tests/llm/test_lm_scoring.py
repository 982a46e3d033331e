"""Test the n-gram automaton's scores against a direct implementation of the smoothing formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from matchlake.llm.lm_scoring import score_documents
from matchlake.llm.queries import lm_scores
from tests.llm.support import make_corpus, random_text
from tests.support import rows

END = " "


class ReferenceModel:
    def __init__(self, texts, order, prior):
        self.order, self.prior = order, prior
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.histories = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = (END, *(text or "").lower().split(), END)
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.histories[()] + 0.5 * (len(self.vocabulary) + 1)
            )
        return (self.counts[ngram] + self.prior * self.probability(ngram[1:])) / (
            self.histories[ngram[:-1]] + self.prior
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model_across_many_small_blocks(spark, order):
    rng = random.Random(0)
    texts = [
        "UNSEEN w1 W2",
        None,
        "",
        *(
            random_text(n, rng.choice([1, 2, 9, 300, 2500]), 4 + n // 9)
            for n in range(90)
        ),
    ]
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], order, 2.0
    )
    history = ("w1", "w2", "w0")[: order - 1]
    assert sum(
        model.probability((*history, token)) for token in [*model.vocabulary, "?"]
    ) == pytest.approx(1)

    scored = score_documents(
        make_corpus(spark, texts), expr("doc_id % 3 > 0"), order, 2.0, block_bytes=1500
    )
    assert [score for _, score in rows(scored, "doc_id", "score")] == pytest.approx(
        [*map(model.score, texts)]
    )


def test_scores_match_reference_model_with_multilevel_aggregation(spark):
    texts = [None, "w1 " * 3000, *(random_text(n, 200, 30) for n in range(40))]
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], 2, 2.0
    )
    scored = score_documents(
        make_corpus(spark, texts),
        expr("doc_id % 3 > 0"),
        2,
        2.0,
        block_bytes=1500,
        fan_in=4,
    )
    assert [score for _, score in rows(scored, "doc_id", "score")] == pytest.approx(
        [*map(model.score, texts)]
    )


def test_empty_training_set_yields_no_matches_and_zero_scores(spark):
    scored = score_documents(
        make_corpus(spark, ["a b", None]), lit(None).cast("boolean")
    )
    assert rows(scored) == [
        (0, False, 3, 0, 0, 0.0, 0.0),
        (1, False, 1, 0, 0, 0.0, 0.0),
    ]


def test_ngram_model_outperforms_unigram_baseline_on_held_out_text(spark, corpora):
    held_out = lm_scores(spark, corpora["medium"]).filter("held_out")
    gain, improved_fraction = held_out.selectExpr(
        "sum(score - base_score)", "avg(int(score > base_score))"
    ).first()
    assert gain > 0 and improved_fraction > 0.8
