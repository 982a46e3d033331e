"""Test BM25 search and its k2-treap index against brute force. All texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.corpus import checkpoint_step
from matchlake.llm.k2_treap import K2Treap, TopKResults
from matchlake.llm.ranked_search import Bm25, build_index, search
from matchlake.llm.words import PRESERVE_CASE, iter_pieces
from tests.llm.support import make_corpus, random_text
from tests.support import make_df, rows


def count_terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(texts, queries, k, k1=20, b=50):
    term_freqs_by_doc = {
        doc_id: term_freqs
        for doc_id, text in enumerate(texts)
        if (term_freqs := count_terms(text))
    }
    num_docs = len(term_freqs_by_doc)
    total_terms = sum(term_freqs.total() for term_freqs in term_freqs_by_doc.values())
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )

    def score_document(query_terms, term_freqs):
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms
        )

    results = []
    for item_id, text in queries:
        ranking = sorted(
            (-score_document(count_terms(text), term_freqs), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranking[:k], 1)
            if neg_score
        ]
    return sorted(results)


def searched(matrix, query_weights, k):
    top_k = TopKResults(len(query_weights), k)
    nonzero_indices = np.nonzero(query_weights)
    treap = K2Treap(K2Treap.encode(*np.nonzero(matrix), matrix[matrix > 0]))
    return top_k, treap.search(
        *nonzero_indices,
        query_weights[nonzero_indices],
        np.arange(matrix.shape[1]),
        top_k,
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 70),
    st.integers(1, 70),
    st.floats(0, 1),
    st.sampled_from([2, 4, 10**6]),
    st.integers(1, 9),
)
def test_treap_top_k_matches_dense_matrix_product(
    height, width, density, weight_bound, k
):
    rng = np.random.default_rng(height * width)
    matrix = rng.integers(1, weight_bound, (height, width)) * (
        rng.random((height, width)) < density
    )
    matrix[-1, -1] = 1
    query_weights = rng.integers(0, 3, (5, height))
    top_k, _ = searched(matrix, query_weights, k)
    for scores, ids, exact_scores in zip(
        top_k.scores, top_k.ids, query_weights @ matrix, strict=True
    ):
        expected = sorted(
            (-score, column) for column, score in enumerate(exact_scores) if score
        )[:k]
        assert [
            (-score, column) for score, column in zip(scores, ids, strict=True) if score
        ] == expected


def test_search_prunes_low_scoring_ranges_and_treap_encoding_is_compact():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 10, (64, 4096)) * (rng.random((64, 4096)) < 0.3)
    matrix[:8, 1234] = 1000
    top_k, num_expanded = searched(matrix, (np.arange(64) < 8)[None].astype(int), 1)
    assert (top_k.ids.tolist(), top_k.scores.tolist()) == ([[1234]], [[8000]])
    assert num_expanded < 100
    assert len(
        K2Treap.encode(*np.nonzero(matrix), matrix[matrix > 0])
    ) < 1.5 * np.count_nonzero(matrix)


@pytest.mark.parametrize(
    ("scoring", "shard_bytes", "block"),
    [(Bm25(), 10**7, 10**5), (Bm25(12, 75), 900, 1000)],
)
def test_results_do_not_depend_on_shard_or_block_size(
    spark, scoring, shard_bytes, block
):
    texts = [random_text(seed, 1 + seed % 70, 200) for seed in range(200)] + [
        random_text(7, 8, 200)
    ] * 100
    texts += [None, "", "?!", "Äpfel äpfel ÄPFEL a_b x-1\x00y 日本"]
    queries = [(f"item {seed}", random_text(seed, 12, 220)) for seed in range(9)]
    queries += [
        ("case", "Äpfel A Y"),
        ("null", None),
        ("unknown", "zzz"),
        ("twice", "w1 W1 w1"),
    ]
    index = checkpoint_step(
        build_index(make_corpus(spark, texts), scoring, shard_bytes)
    )
    result = search(
        index,
        make_df(spark, "item_id string, text string", [*queries * 2, (None, "w1")]),
        7,
        block,
    )
    assert rows(result) == brute_force(texts, queries, 7, *scoring)


def test_term_counts_cover_all_chunks_of_a_long_text(spark):
    texts = ["w1 w2", f"{random_text(1, 1000)} " * 5000 + "last", "last w3"]
    queries = [(1, f"last {random_text(1, 5)}")]
    result = search(
        checkpoint_step(build_index(make_corpus(spark, texts))),
        make_df(spark, "item_id long, text string", queries),
    )
    assert rows(result) == brute_force(texts, queries, 50)


@given(st.lists(st.text("ab \n", max_size=30), max_size=6), st.integers(1, 20))
def test_chunking_preserves_words(texts, chunk_size):
    words = [[] for _ in texts]
    for text_indices, chunks in iter_pieces(
        [text.encode() for text in texts], PRESERVE_CASE, chunk_size
    ):
        for text_index, chunk in zip(text_indices, chunks, strict=True):
            words[text_index] += chunk.decode().split()
    assert words == [text.split() for text in texts]
