"""A text classifier that averages character n-gram embeddings and applies a linear layer with softmax.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), and Bojanowski et al., "Enriching Word
Vectors with Subword Information" (2017). N-grams are mapped to embeddings with the hashing trick.

Averaging over a long text would dilute the signal from a single passage. Overlapping word spans are therefore scored
as separate bags alongside the full text, and the bag with the highest class 1 score determines the prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from matchlake.llm.arrays import sizes_to_offsets, expand_runs
from matchlake.llm.training import Adam, softmax
from matchlake.llm.words import LOWER_CASE, Words, chain, iter_pieces

SUBWORD_LENGTHS = range(3, 7)
HASH_BITS = 20
DIMENSIONS = 4
SPAN_WORDS = 128
EPOCHS = 40

_INIT_SCALE = 0.1
_VECTOR_RATE = 2.5
_LAYER_RATE = 0.02
_BIAS_RATE = 0.2
# An embedding gets half the maximum step size when its n-gram occurs about this many times in misclassified spans.
_REGULARIZATION = 2.0
# Split words on sentence punctuation. Keep other symbols, since obfuscated spellings use them as letters.
_TRANSLATION = LOWER_CASE.translate(bytes.maketrans(b'.,;:?"()', b" " * 8))


class SubwordBags:
    """Texts encoded as word id sequences, with a bag of lowercased character n-grams for each distinct word."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts, _TRANSLATION)
        self.word, data, offsets = words.encode()
        self.word_counts = words.counts
        self.distinct_words = len(offsets) - 1
        self._characters = np.frombuffer(
            (" " + data.tobytes().decode().lower()).encode("utf-32-le"), "<u4"
        )
        padded_lengths = np.diff(np.flatnonzero(self._characters == ord(" "))) + 1
        self.sizes = sum(
            np.maximum(padded_lengths - length + 1, 0) for length in SUBWORD_LENGTHS
        )[self.word]

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, embedding rows) for the n-grams of each length. Spaces mark word boundaries."""
        word_ids = np.cumsum(self._characters == ord(" "), dtype=np.int32) - 1
        hashes = self._characters.astype(np.uint64)
        for length in range(2, SUBWORD_LENGTHS.stop):
            hashes = chain(hashes[:-1], self._characters[length - 1 :])
            if length in SUBWORD_LENGTHS:
                within_word = word_ids[: len(hashes)] == word_ids[length - 2 : -1]
                yield word_ids[: len(hashes)][within_word], hash_to_row_index(
                    hashes[within_word]
                )

    def sums(
        self, subwords: Iterable[tuple[np.ndarray, np.ndarray]], values: np.ndarray
    ) -> np.ndarray:
        """Sum ``values``, indexed by embedding row, over the subwords of each word in the texts."""
        return sum(
            np.bincount(word_ids, values[rows], self.distinct_words)
            for word_ids, rows in subwords
        )[self.word]


class Spans:
    """Word ranges to score: each full text (indexed by ``whole``), followed by its overlapping spans."""

    def __init__(self, word_counts: np.ndarray, sizes: np.ndarray):
        stride = SPAN_WORDS // 2
        span_counts = 1 + np.where(
            word_counts > SPAN_WORDS, (word_counts - 1) // stride, 0
        )
        self._text, positions = expand_runs(span_counts)
        self.whole, text_lengths = (
            sizes_to_offsets(span_counts)[:-1],
            word_counts[self._text],
        )
        stops = np.where(
            positions, np.minimum(stride * (positions + 1), text_lengths), text_lengths
        )
        self.stops = sizes_to_offsets(word_counts)[self._text] + stops
        self.starts = self.stops - np.where(positions, SPAN_WORDS, text_lengths)
        self.sizes = self._sums(sizes).clip(1)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` in each range and divide by its n-gram count."""
        return self._sums(values) / self.sizes

    def highest(self, means: np.ndarray) -> np.ndarray:
        """Return the index of the range with the highest mean for each text."""
        return np.lexsort((-means, self._text))[self.whole]

    def _sums(self, values: np.ndarray) -> np.ndarray:
        bounds = np.stack([self.starts, self.stops], axis=1).ravel()
        return np.add.reduceat(np.append(values, 0), bounds)[::2] * (
            self.stops > self.starts
        )


class SubwordClassifier(NamedTuple):
    """A binary classifier consisting of a hashed n-gram embedding table and a linear layer."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict both class probabilities for each text. Texts without words are scored using only the bias."""
        margins = _compute_logit_margins(self.vectors, self.weights)
        word_counts = np.zeros(len(texts), np.int64)
        word_margins = []
        ngram_counts = []
        for text_indices, pieces in iter_pieces(texts, _TRANSLATION):
            bags = SubwordBags(pieces)
            np.add.at(word_counts, text_indices, bags.word_counts)
            word_margins.append(bags.sums(bags.subwords(), margins))
            ngram_counts.append(bags.sizes)
        spans = Spans(word_counts, np.concatenate(ngram_counts))
        means = spans.means(np.concatenate(word_margins))
        return _class_probabilities(means[spans.highest(means)], self.bias)


def fit_classifier(
    texts: Sequence[bytes], labels: np.ndarray, seed: int = 0
) -> SubwordClassifier:
    """Jointly train the n-gram embeddings and linear layer with cross-entropy loss on 0/1 labels.

    Only a few percent of the words determine a label, and plain gradient descent would overfit to the rest. Embeddings
    therefore start small and use exponentiated gradient updates (Kivinen and Warmuth, 1997), so only those with a
    consistent gradient direction grow. Early epochs score only full texts. The untrained model favours class 0.
    """
    bags = SubwordBags(texts)
    spans = Spans(bags.word_counts, bags.sizes)
    # Embeddings of unseen n-grams get no gradient, so exclude them from the training loop.
    seen = np.zeros(2**HASH_BITS, bool)
    for _, rows in bags.subwords():
        seen[rows] = True
    subwords = [
        (word_ids, np.cumsum(seen, dtype=np.int32)[rows] - 1)
        for word_ids, rows in bags.subwords()
    ]
    ngrams_per_span = max(SPAN_WORDS * bags.sizes.sum() / max(len(bags.sizes), 1), 1)

    rng = np.random.default_rng(seed)
    vectors = _INIT_SCALE * rng.lognormal(0, 0.1, (seen.sum(), DIMENSIONS))
    weights = np.resize(np.eye(2), (DIMENSIONS, 2))
    bias = np.array([1.0, 0.0])
    weight_optimizer = Adam([weights])
    bias_optimizer = Adam([bias])
    for epoch in range(EPOCHS if len(texts) else 0):
        means = spans.means(
            bags.sums(subwords, _compute_logit_margins(vectors, weights))
        )
        selected = spans.whole if 2 * epoch < EPOCHS else spans.highest(means)
        # Downweight short texts; otherwise each of their words would count as much as a full span of a longer text.
        errors = (
            _class_probabilities(means[selected], bias)[:, 1] - labels
        ) * np.minimum(spans.sizes[selected] / ngrams_per_span, 1)

        span_indices, positions = expand_runs(
            spans.stops[selected] - spans.starts[selected]
        )
        span_word_ids, token_grads = (
            bags.word[spans.starts[selected][span_indices] + positions],
            (errors / spans.sizes[selected])[span_indices],
        )
        grad_sums, abs_grad_sums = (
            sum(
                np.bincount(rows, word_grads[word_ids], len(vectors))
                for word_ids, rows in subwords
            )
            for word_grads in (
                np.bincount(span_word_ids, grads, bags.distinct_words)
                for grads in (token_grads, np.abs(token_grads))
            )
        )
        weight_diff = weights[:, 1] - weights[:, 0]
        lr_decay = 1 - epoch / EPOCHS
        weight_optimizer.step(
            [np.outer(grad_sums @ vectors, [-1, 1])], _LAYER_RATE * lr_decay
        )
        bias_optimizer.step([errors.sum() * np.array([-1, 1])], _BIAS_RATE * lr_decay)
        updates = np.outer(
            grad_sums / (abs_grad_sums + _REGULARIZATION / ngrams_per_span),
            weight_diff / np.abs(weight_diff).max(),
        )
        vectors *= np.exp(-_VECTOR_RATE * lr_decay * updates)

    embedding_table = np.full((len(seen), DIMENSIONS), _INIT_SCALE, np.float32)
    embedding_table[seen] = vectors
    return SubwordClassifier(embedding_table, weights, bias)


def hash_to_row_index(hashes: np.ndarray) -> np.ndarray:
    """Map each n-gram hash to a row of the embedding table."""
    return (chain(hashes, np.uint64(0)) >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def _compute_logit_margins(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each embedding's class 1 minus class 0 logit. The layer is linear, so it can be applied before pooling."""
    return vectors @ (weights[:, 1] - weights[:, 0]).astype(vectors.dtype)


def _class_probabilities(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return softmax(np.outer(margins, [0, 1]) + bias)
