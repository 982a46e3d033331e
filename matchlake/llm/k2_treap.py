"""A sparse weighted grid stored as a K^2-treap (Brisaboa, de Bernardo, Konow and Navarro, 2014), with top-k search.

The grid is a quadtree with empty cells omitted. Each cell holds its highest-weight point not already stored in an
ancestor, so its weight is an upper bound for its subtree. Cells are stored in level order without pointers: a 4-bit
mask marks the non-empty quadrants, and popcounts locate the children. A cell's point is stored relative to the cell's
origin, and its weight is delta-encoded against its parent's.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from matchlake.llm.arrays import sizes_to_offsets, expand_runs

# Ranges expanded per query per iteration. The quota grows so that long searches need few array operations.
_FIRST_QUOTA, _QUOTA_GROWTH = 2, 1.25


class TraversalPaths(NamedTuple):
    """The ``cell`` and its ``weight`` at each intersection of an active column range and a queried row.

    A point found on the queried row continues as an extra path whose ``cell`` is the bitwise complement of its column.
    """

    range: np.ndarray
    term: np.ndarray
    cell: np.ndarray
    weight: np.ndarray

    def take(self, indices: np.ndarray) -> TraversalPaths:
        """Return the paths at the given indices."""
        return TraversalPaths(*(values.take(indices) for values in self))


class TopKResults:
    """The running top ``k`` ids per query, with ties broken by smaller id. A score of 0 marks an empty slot."""

    def __init__(self, num_queries: int, k: int):
        self.scores, self.ids = np.zeros((2, num_queries, k), np.int64)

    def bars(self) -> np.ndarray:
        """Return each query's minimum score for entering the top k. A tied score can still qualify by id."""
        return np.maximum(self.scores[:, -1], 1)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate results into the top k."""
        updated, candidate_counts = np.unique(queries, return_counts=True)
        k = self.scores.shape[1]
        queries = np.append(np.repeat(updated, k), queries)
        ids = np.append(self.ids[updated], ids)
        scores = np.append(self.scores[updated], scores)
        top_k = np.lexsort((ids, -scores, queries))[
            expand_runs(candidate_counts + k)[1] < k
        ]
        self.ids[updated], self.scores[updated] = ids[top_k].reshape(-1, k), scores[
            top_k
        ].reshape(-1, k)


class K2Treap:
    """A grid of side ``2 ** height``, loaded from the output of ``encode``. Only visited cells are fully decoded."""

    def __init__(self, encoded: bytes):
        self.height = encoded[0]
        planes = np.frombuffer(zstandard.decompress(encoded[1:]), np.uint8).reshape(
            13, -1
        )
        self._quarters = planes[0]
        fields = (
            np.ascontiguousarray(field.T).view("<i4").ravel()
            for field in planes[1:].reshape(3, 4, -1)
        )
        self._rows, self._columns, self._drops = fields
        self._first_child = (
            1 + sizes_to_offsets(np.bitwise_count(self._quarters))
        ).astype(np.int32)

    @staticmethod
    def encode(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> bytes:
        """Serialize one or more points with distinct coordinates as a treap. All values must be in [0, 2 ** 31)."""
        height = int(max(rows.max(), columns.max(), 1)).bit_length()
        morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(morton_codes)
        # In Z-order, each cell is a contiguous run of points. A run's maximum key identifies its highest-weight point.
        morton_codes = morton_codes[order]
        keys = weights[order].astype(np.int64) << 32 | order
        cells, max_keys = [], []
        for level in range(height, -1, -1):
            if not len(morton_codes):
                break
            starts = np.flatnonzero(np.diff(morton_codes >> 2 * level, prepend=-1))
            cells.append(morton_codes[starts] >> 2 * level)
            max_keys.append(np.maximum.reduceat(keys, starts))
            remaining = keys != np.repeat(
                max_keys[-1], np.diff(starts, append=len(keys))
            )
            morton_codes = morton_codes[remaining]
            keys = keys[remaining]

        child_masks, deltas = [], [max_keys[0] >> 32]
        for (parent_cells, parent_keys), (child_cells, child_keys) in pairwise(
            zip(cells, max_keys, strict=True)
        ):
            parents = np.searchsorted(parent_cells, child_cells >> 2)
            child_masks.append(
                np.bincount(parents, 1 << (child_cells & 3), len(parent_cells))
            )
            deltas.append((parent_keys[parents] >> 32) - (child_keys >> 32))
        points = np.concatenate(max_keys) & 0xFFFFFFFF
        coord_masks = np.repeat(
            (1 << height - np.arange(len(cells))) - 1, [len(level) for level in cells]
        )
        fields = np.stack(
            [
                rows[points] & coord_masks,
                columns[points] & coord_masks,
                np.concatenate(deltas),
            ]
        ).astype("<i4")
        # Split into byte planes so that the high bytes of the mostly small values compress to almost nothing.
        planes = fields.view(np.uint8).reshape(3, -1, 4).mT.tobytes()
        topology = (
            np.concatenate([*child_masks, np.zeros(len(cells[-1]))])
            .astype(np.uint8)
            .tobytes()
        )
        return bytes([height]) + zstandard.compress(topology + planes, 1)

    def search(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        factors: np.ndarray,
        ids: np.ndarray,
        top_k: TopKResults,
    ) -> int:
        """Merge every qualifying column into ``top_k`` by id, and return the number of ranges expanded.

        The first three arrays have one entry per query term. A column's score for a query is the sum, over its terms,
        of the factor times the weight in the term's row. The cells where a query's rows intersect a column range give
        an upper bound on that score. Each iteration bisects every query's highest-bound ranges and prunes those that
        cannot reach its top-k threshold.
        """
        query_ids, term_ranges = np.unique(queries, return_inverse=True)
        starts = np.zeros_like(query_ids)
        levels = np.full(len(query_ids), self.height, np.int32)
        terms = np.arange(len(rows), dtype=np.int32)
        rows = rows.astype(np.int32)
        factors = factors.astype(float)
        paths = TraversalPaths(
            term_ranges,
            terms,
            np.zeros_like(terms),
            np.full_like(terms, self._drops[0]),
        )
        num_expanded, quota = 0, _FIRST_QUOTA
        while len(query_ids):
            bounds = np.bincount(
                paths.range, factors.take(paths.term) * paths.weight, len(query_ids)
            ).astype(np.int64)
            is_result = (levels == 0) & (bounds >= top_k.bars()[query_ids])
            top_k.offer(query_ids[is_result], ids[starts[is_result]], bounds[is_result])
            candidates = np.flatnonzero(
                (levels > 0) & (bounds >= top_k.bars()[query_ids])
            )
            selected, deferred = _split_top_ranges(candidates, query_ids, bounds, quota)
            num_expanded += len(selected)
            if len(deferred):
                quota *= _QUOTA_GROWTH

            # Range selected[i] splits into ranges 2i and 2i + 1. Deferred ranges are numbered after them.
            new_indices = np.full(len(query_ids), -1)
            new_indices[selected], new_indices[deferred] = 2 * np.arange(
                len(selected)
            ), 2 * len(selected) + np.arange(len(deferred))
            paths = paths._replace(range=new_indices.take(paths.range))
            old_indices = np.append(np.repeat(selected, 2), deferred)
            query_ids = query_ids[old_indices]
            starts = starts[old_indices]
            levels = levels[old_indices]
            levels[: 2 * len(selected)] -= 1
            starts[1 : 2 * len(selected) : 2] += 1 << levels[1 : 2 * len(selected) : 2]

            is_deferred = paths.range >= 2 * len(selected)
            child_paths = self._descend(
                paths.take(np.flatnonzero(~is_deferred & (paths.range >= 0))),
                rows,
                starts,
                levels,
            )
            paths = TraversalPaths(
                *map(
                    np.concatenate,
                    zip(
                        paths.take(np.flatnonzero(is_deferred)),
                        *child_paths,
                        strict=True,
                    ),
                )
            )
        return num_expanded

    def _descend(
        self,
        paths: TraversalPaths,
        rows: np.ndarray,
        starts: np.ndarray,
        levels: np.ndarray,
    ) -> list[TraversalPaths]:
        """Advance the paths into both halves of their ranges. Input paths carry the index of the left half."""
        point_paths = paths.take(np.flatnonzero(paths.cell < 0))
        paths = paths.take(np.flatnonzero(paths.cell >= 0))
        row = rows.take(paths.term)
        child_level = levels.take(paths.range)
        hits = paths.take(
            np.flatnonzero(self._rows.take(paths.cell) == row & (2 << child_level) - 1)
        )
        hits = hits._replace(
            cell=~(starts[hits.range].astype(np.int32) + self._columns[hits.cell])
        )
        child_paths = [
            part._replace(range=part.range + (~part.cell >> levels[part.range] & 1))
            for part in (point_paths, hits)
        ]

        child_masks = self._quarters.take(paths.cell)
        bit_offset = (row >> child_level & 1).astype(np.uint8) * 2
        child = self._first_child.take(paths.cell) + np.bitwise_count(
            child_masks & (1 << bit_offset) - 1
        )
        for side in (0, 1):
            has_child = child_masks >> bit_offset + side & 1
            indices = np.flatnonzero(has_child.view(bool))
            cells = child.take(indices)
            weights = paths.weight.take(indices) - self._drops.take(cells)
            child_paths.append(
                TraversalPaths(
                    paths.range.take(indices) + side,
                    paths.term.take(indices),
                    cells,
                    weights,
                )
            )
            child += has_child
        return child_paths


def _split_top_ranges(
    ranges: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, quota: float
) -> list[np.ndarray]:
    """Split the ranges into each query's top ``quota`` by upper bound and the remainder."""
    ranges = ranges[np.lexsort((-bounds[ranges], query_ids[ranges]))]
    is_selected = expand_runs(np.bincount(query_ids[ranges]))[1] < quota
    return [ranges[is_selected], ranges[~is_selected]]


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit i of each value to position 2i, for Morton encoding."""
    table = np.zeros(1, np.int64)
    for bit in range(int(values.max()).bit_length()):
        table = np.append(table, table | 1 << 2 * bit)
    return table[values]
