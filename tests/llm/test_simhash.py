"""Test SimHash near-duplicate grouping against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from matchlake.llm.corpus import read_table
from matchlake.llm.queries import simhash_groups
from matchlake.llm.simhash import (
    compute_fingerprints,
    find_spanning_edges,
    generate_tile_pairs,
)
from tests.llm.support import make_corpus, random_text
from tests.support import make_df, rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def make_fingerprint_df(spark, fingerprints):
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    return make_df(spark, "id long, fingerprint long", list(zip(fingerprints, signed)))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_fingerprints_and_groups_match_brute_force(spark, corpora, folder):
    texts = rows(read_table(spark, corpora[folder], "documents"), "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    groups = connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    assert len(set(groups.values())) < len(groups)
    assert rows(simhash_groups(spark, corpora[folder])) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in fingerprints
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 200])
def test_chunking_preserves_fingerprints(spark, piece_bytes):
    padded_texts = [
        (" " * 30).join("ABCDE"[:num_words]) + "\n" * 30 for num_words in range(6)
    ]
    texts = [
        None,
        "",
        *padded_texts,
        "x" * 500,
        *(random_text(num_words, num_words) for num_words in (1, 3, 4, 5, 400)),
    ]
    result = rows(
        compute_fingerprints(make_corpus(spark, texts), piece_bytes=piece_bytes)
    )
    assert [signed % 2**64 for _, signed in result] == [*map(fingerprint, texts)]


@pytest.mark.parametrize("radius, tile_size", [(4, 1024), (4, 4), (1, 4), (30, 16)])
def test_spanning_edges_preserve_connectivity_of_chains_and_dense_clusters(
    spark, radius, tile_size
):
    rng = random.Random(0)
    values = {0, 15, 31, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            values.add(value)
    values.update(
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(300)
    )
    fingerprints = dict(enumerate(values))
    edges = rows(
        find_spanning_edges(make_fingerprint_df(spark, fingerprints), radius, tile_size)
    )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    assert len(edges) <= 8 * len(fingerprints)


def test_distant_tiles_are_pruned_and_comparisons_scale_linearly(spark):
    def get_comparison_stats(num_rows):
        pairs = generate_tile_pairs(
            spark.range(num_rows).withColumn("fingerprint", xxhash64("id")), 4, 64
        )
        max_gap_expr = (
            "max(abs(bit_count(tile[0].fingerprint) - bit_count(other[0].fingerprint)))"
        )
        return pairs.selectExpr("sum(size(tile) * size(other))", max_gap_expr).first()

    (comparisons_10k, max_popcount_gap), (comparisons_40k, _) = get_comparison_stats(
        10_000
    ), get_comparison_stats(40_000)
    assert max_popcount_gap == 4
    assert comparisons_40k < 4.5 * comparisons_10k
