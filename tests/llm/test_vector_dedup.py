"""Test near-duplicate vector detection and spherical cap filters against brute-force results."""

from itertools import product

import numpy as np
import pytest

from matchlake.llm.cap_filters import CapFilters
from matchlake.llm.queries import vector_groups
from matchlake.llm.vector_dedup import (
    RECALL,
    assign_cores,
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
    find_shared_filters,
    build_tile_pairs,
)
from matchlake.llm.vectors import normalize_rows
from tests.support import make_df, rows, values

DOUBLE_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(matrix):
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    components = np.arange(len(matrix))
    while (
        components
        != (min_labels := np.where(adjacency, components, len(matrix)).min(axis=1))
    ).any():
        components = min_labels
    return list(
        zip(range(len(matrix)), adjacency.sum(axis=1) - 1, components, strict=True)
    )


def test_decoding_returns_exactly_the_directions_above_threshold():
    filters = CapFilters.design(100, 64, 0.95, 0.7)
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 64)))
    directions = np.array(
        [sum(codewords) for code in filters.words for codewords in product(*code)]
    )
    assert np.linalg.norm(directions, axis=1).max() <= 1.0001
    assert sorted(zip(*filters.passed(vectors))) == sorted(
        zip(*np.nonzero(vectors @ directions.T >= filters.threshold))
    )


@pytest.mark.parametrize(
    ("count", "width"), [(10, 3), (10**4, 64), (10**4, 300), (10**10, 64)]
)
def test_pairs_at_similarity_threshold_share_a_filter(count, width):
    rng = np.random.default_rng(2)
    filters = CapFilters.design(count, width, 0.95, 0.999)
    base = normalize_rows(rng.normal(size=(1000, width)))
    base_hits, rotated_hits = (
        {*zip(*filters.passed(side))}
        for side in (base, rotate_to_cosine(base, 0.95, rng))
    )
    assert len({row for row, _ in base_hits & rotated_hits}) >= 990


@pytest.mark.parametrize("tile_size", [16, 256])
def test_neighbour_counts_and_components_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(300, 64)))
    chain = [base[2:3]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.97, rng))
    cluster = rotate_to_cosine(
        base[[0] * 150], rng.uniform(0.975, 0.999, (150, 1)), rng
    )
    pairs = [
        rotate_to_cosine(base[10:60], 0.9501, rng),
        rotate_to_cosine(base[60:110], 0.9499, rng),
    ]
    matrix = rng.permutation(
        np.vstack(
            [
                base,
                *chain,
                cluster,
                cluster[:9],
                base[[1] * 200],
                1e-200 * base[:5],
                *pairs,
            ]
        )
    )
    actual = find_near_duplicate_vectors(
        make_df(spark, DOUBLE_EMBEDDINGS_SCHEMA, list(enumerate(matrix.tolist()))),
        0.95,
        1 - 1e-7,
        tile_size,
    )
    assert rows(actual) == brute_force(matrix)


def test_default_recall_finds_nearly_all_duplicates_without_false_positives(spark):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(1000, 64)) + 0.5)
    matrix = np.vstack(
        [base, rotate_to_cosine(base, rng.uniform(0.94, 0.96, (1000, 1)), rng)]
    )
    actual = {
        *values(
            drop_near_duplicate_vectors(
                make_df(
                    spark, DOUBLE_EMBEDDINGS_SCHEMA, list(enumerate(matrix.tolist()))
                )
            ),
            "vec_id",
        )
    }
    expected = {
        vec_id for vec_id, _, component in brute_force(matrix) if vec_id == component
    }
    assert expected <= actual and len(actual - expected) <= 2 * (1 - RECALL) * (
        len(matrix) - len(expected)
    )


def test_dense_cluster_skips_pairwise_comparison(spark):
    rng = np.random.default_rng(5)
    cluster = rotate_to_cosine(normalize_rows(np.ones((3000, 64))), 0.993, rng)
    distinct_df = make_df(
        spark, "id long, embedding array<double>", list(enumerate(cluster.tolist()))
    )
    distinct_df = distinct_df.selectExpr("*", "1L AS copies")
    filter_entries = find_shared_filters(
        distinct_df, CapFilters.design(3000, 64, 0.95, 0.999)
    )
    core_members = assign_cores(distinct_df, filter_entries, 0.95)
    assert core_members.count() == 3000
    assert build_tile_pairs(distinct_df, filter_entries, core_members, 64).isEmpty()


def test_invalid_vectors_are_singletons_and_short_vectors_are_padded(spark, corpora):
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (-50, 0, 1, 2, 3, 50, 100, 150, 200)
    ]
    assert rows(vector_groups(spark, corpora["odd"])) == sorted(
        singletons + [(n, 7, 4, n == 4) for n in range(4, 12)]
    )
    ragged = make_df(
        spark,
        DOUBLE_EMBEDDINGS_SCHEMA,
        [(1, [2.0]), (2, [1.0, 0.1]), (3, [0.0]), (4, [0.0]), (5, None), (6, None)],
    )
    assert rows(find_near_duplicate_vectors(ragged)) == [
        (1, 1, 1),
        (2, 1, 1),
        *((n, 0, n) for n in range(3, 7)),
    ]
