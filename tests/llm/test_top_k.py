"""Test the top-k threshold algorithm against brute-force vector search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.top_k import SortedLists, top_k_search
from tests.llm.support import EMBEDDINGS_SCHEMA
from tests.support import make_df, rows

VECTORS = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=3, max_size=40
)


@settings(deadline=None)
@given(VECTORS, VECTORS, st.integers(1, 3))
def test_early_termination_preserves_results_and_tie_order(vectors, queries, k):
    index = SortedLists(np.array(vectors, float))
    expected = [
        np.argsort(-np.dot(vectors, query), kind="stable")[:k].tolist()
        for query in queries
    ]
    assert index.best(np.array(queries, float), k)[0].tolist() == expected
    assert [
        index.best(np.array([query], float), k)[0][0].tolist() for query in queries
    ] == expected


def test_score_bound_terminates_search_early():
    vectors = np.floor(256 * np.random.default_rng(0).normal(size=(20_000, 3)))
    assert SortedLists(vectors).best(vectors[:20], 5)[2].max() < len(vectors) / 10


@pytest.mark.parametrize("shard_size", [16, 1000])
def test_sharded_search_matches_brute_force(spark, shard_size):
    input_rows = list(
        enumerate(
            np.random.default_rng(1)
            .normal(0, 0.01, (300, 6))
            .astype(np.float32)
            .tolist()
        )
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in input_rows
    }
    expected = []
    for query_id in range(0, 300, 5):
        scored = sorted(
            (-np.dot(quantized[query_id], vector), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:4], 1)
        ]
    vectors = make_df(spark, EMBEDDINGS_SCHEMA, input_rows)
    assert (
        rows(
            top_k_search(
                vectors.filter("vec_id % 5 = 0"), vectors, 4, shard_size=shard_size
            )
        )
        == expected
    )


def test_large_scores_are_exact_or_saturate_and_all_candidates_are_returned_if_fewer_than_k(
    spark,
):
    vectors = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(0, [2.0**22, 2.0**-8]), (1, [2.0**22, 2.0**-8]), (2, [-1e30, 0.0])],
    )
    assert rows(top_k_search(vectors.filter("vec_id = 0"), vectors, 5)) == [
        (0, 1, 1, 2**60 + 1),
        (0, 2, 2, -(2**63)),
    ]
