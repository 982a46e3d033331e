"""Spherical-cap filters whose directions are the codewords of random product codes.

See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications to lattice
sieving" (2016). A vector passes a filter if its cosine similarity to the filter's direction exceeds a threshold. Each
code splits a randomly rotated space into blocks, and a direction combines one codeword from each block's small
codebook. A vector's similarities to millions of directions are therefore sums of a few hundred dot products, and only
the sums that reach the threshold need to be enumerated.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from matchlake.llm.arrays import sizes_to_offsets, expand_runs
from matchlake.llm.vectors import normalize_rows

# In fewer dimensions, a sufficiently selective cap would be narrower than the angle between near duplicates.
_MIN_DIMENSIONS = 64
# Larger codebooks are slower to decode, but their directions are more independent, so vectors need fewer filter hits.
_MAX_WORDS = 512
_PASSES_PER_CODE = 1.5
# For uniformly distributed vectors, about one in this many filter hits collides with an unrelated vector.
_SELECTIVITY = 128
_TRIAL_PAIRS = 4000


class CapFilters(NamedTuple):
    """``words`` holds vectors indexed by (code, block, codeword). Summing one per block gives a unit direction."""

    words: np.ndarray
    threshold: float

    @classmethod
    def design(
        cls, num_vectors: int, width: int, cosine: float, recall: float, seed: int = 0
    ) -> CapFilters:
        """Build filters for ``num_vectors`` so that a pair with similarity ``cosine`` collides with probability ``recall``.

        Codes are randomly rotated, so the collision probability depends only on the angle, not on the data. It is
        estimated for one code on synthetic pairs, which determines how many independent codes are needed.
        """
        rng = np.random.default_rng(seed)
        num_directions = _PASSES_PER_CODE * _SELECTIVITY * max(num_vectors, 1)
        num_blocks = math.ceil(math.log(num_directions, _MAX_WORDS))
        num_words = math.ceil(num_directions ** (1 / num_blocks))
        dimensions = num_blocks * -(-max(width, _MIN_DIMENSIONS) // num_blocks)
        threshold = _cap_threshold(dimensions, _PASSES_PER_CODE / num_words**num_blocks)

        def sample_code() -> np.ndarray:
            axes = np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q.reshape(
                num_blocks, -1, dimensions
            )
            codebooks = normalize_rows(
                rng.normal(size=(num_blocks * num_words, dimensions // num_blocks))
            ).reshape(num_blocks, num_words, -1)
            return (codebooks @ axes / math.sqrt(num_blocks)).astype(np.float32)

        miss_rate = _estimate_miss_rate(
            cls(sample_code()[None], threshold), cosine, rng
        )
        num_codes = math.ceil(math.log(1 - recall) / math.log(miss_rate))
        return cls(
            np.stack([sample_code()[..., :width] for _ in range(num_codes)]), threshold
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter ID for every filter that a unit vector passes, using list decoding."""
        _, num_blocks, num_words, width = self.words.shape
        unit_vectors = unit_vectors.astype(np.float32)
        rows = []
        filter_ids = []
        for code_index, code in enumerate(self.words):
            matched_rows, direction_ids = _list_decode(
                (code.reshape(-1, width) @ unit_vectors.T).reshape(
                    num_blocks, num_words, -1
                ),
                self.threshold,
            )
            rows.append(matched_rows)
            filter_ids.append(code_index * num_words**num_blocks + direction_ids)
        return np.concatenate(rows), np.concatenate(filter_ids)


def _list_decode(
    dot_products: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and direction ID of each combination of one codeword per block that reaches ``threshold``.

    ``dot_products`` is indexed by (block, codeword, vector), and a combination's score is the sum over its blocks.
    A vector's slack is its best score minus the threshold. Each suboptimal codeword reduces the slack, and a partial
    combination is pruned once its slack is negative, so every remaining one has a valid completion.
    """
    block_maxima = dot_products.max(axis=1)
    initial_slack = block_maxima.sum(axis=0) - np.float32(threshold)
    rows = np.flatnonzero(initial_slack >= 0)
    slack, direction_ids = initial_slack[rows], np.zeros(len(rows), np.int64)
    for block, block_max in zip(dot_products, block_maxima, strict=True):
        candidate_words, candidate_rows = np.divmod(
            np.flatnonzero(block >= block_max - initial_slack), len(block_max)
        )
        candidate_words = candidate_words[np.argsort(candidate_rows, kind="stable")]
        candidate_counts = np.bincount(candidate_rows, minlength=len(block_max))
        parents, positions = expand_runs(candidate_counts[rows])
        rows = rows[parents]
        word_ids = candidate_words[sizes_to_offsets(candidate_counts)[rows] + positions]
        slack, direction_ids = (
            slack[parents] - (block_max[rows] - block[word_ids, rows]),
            direction_ids[parents] * len(block) + word_ids,
        )
        rows, direction_ids, slack = (
            values[slack >= 0] for values in (rows, direction_ids, slack)
        )
    return rows, direction_ids


def _cap_threshold(dimensions: int, area_fraction: float) -> float:
    """Return the cosine threshold of a spherical cap that covers ``area_fraction`` of the unit sphere."""
    cosines = np.linspace(1, 0, 100_000)
    area = np.cumsum((1 - cosines**2) ** ((dimensions - 3) / 2))
    return float(cosines[np.searchsorted(area, 2 * area_fraction * area[-1])])


def _estimate_miss_rate(
    filters: CapFilters, cosine: float, rng: np.random.Generator
) -> float:
    """Estimate the fraction of random pairs with similarity ``cosine`` that share no filter."""
    anchors, orthogonal = (
        normalize_rows(rng.normal(size=(_TRIAL_PAIRS, filters.words.shape[-1])))
        for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    anchor_hits, neighbor_hits = (
        {*zip(*filters.passed(vectors))}
        for vectors in (
            anchors,
            cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal,
        )
    )
    return 1 - (len({row for row, _ in anchor_hits & neighbor_hits}) + 1) / (
        _TRIAL_PAIRS + 2
    )
