"""A compressed FM-index over the words of one shard, with batched passage search.

Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on
Compressed Full-Text Indexes" (2010). The wavelet tree is laid out as in Claude, Navarro and Ordóñez, "The Wavelet
Matrix" (2015).
"""

from __future__ import annotations

import numpy as np

from matchlake.llm.arrays import sizes_to_offsets, expand_runs

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_FAN_OUT = 32


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words)).astype(np.int32)
        self.zeros = len(bits) - int(self._before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A sequence stored as one bit vector per level. Frequent symbols get shorter codes, giving near-entropy size."""

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self._depths = np.ceil(np.log2(len(sequence) / counts)).clip(1).astype(np.int8)
        self._codes = _assign_prefix_codes(self._depths)
        self._levels = []
        for level in range(self._depths.max()):
            is_right = (self._codes >> level & 1).astype(bool).take(sequence)
            self._levels.append(BitVector(is_right))
            next_level_size = counts[self._depths > level + 1].sum()
            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )[:next_level_size]
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before each position in its column of ``positions``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        depth_order = np.argsort(-depths, kind="stable")
        codes = self._codes[symbols[depth_order]]
        positions = positions.take(depth_order, axis=1)
        for level in range(depths.max(initial=0)):
            bits = self._levels[level]
            num_active = np.count_nonzero(depths > level)
            rank1 = bits.rank(positions[:, :num_active])
            rank0 = positions[:, :num_active] - rank1
            positions[:, :num_active] = rank0 + (codes[:num_active] >> level & 1) * (
                bits.zeros + rank1 - rank0
            )
        inverse_order = np.empty_like(depth_order)
        inverse_order[depth_order] = np.arange(len(symbols))
        return positions.take(inverse_order, axis=1)


class FMIndex:
    """An FM-index over passages given as symbols and offsets. Every symbol from 0 to the maximum must occur.

    The passages and suffix array are not retained. The index stores only the Burrows-Wheeler transform as a wavelet
    tree, the longest common prefix (LCP) array at one or two bytes per entry, and the first position of each distinct
    n-gram of ``window`` symbols.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, window: int):
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._smaller = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._shared = _build_range_min_tree(lcp)

        sizes = np.diff(offsets)
        passage_ids, positions = expand_runs(sizes + 1)
        is_full_window = (sizes[passage_ids] - positions >= window)[suffix_array]
        is_new_window = is_full_window & (lcp < window)
        self._windows = BitVector(is_new_window)
        starts = (suffix_array - passage_ids[suffix_array])[is_full_window]
        self._first_starts = np.minimum.reduceat(
            starts, np.flatnonzero(is_new_window[is_full_window])
        ).astype(np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, least: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and suffix array row of the longest match starting at each position of the query passages.

        ``least`` is the minimum occurrence count per passage. Use 2 to keep an indexed passage from matching itself.
        """
        lengths, rows = np.zeros((2, len(symbols)), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat([[0], [self._size]], len(positions), axis=1)
        match_lengths = np.zeros(len(positions), np.int64)
        # Backward search: at each step, each passage independently consumes a symbol or shortens its match.
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            least = least[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, -1)
            symbol = symbols[positions] + 1
            extended = self._smaller[symbol] + self._preceding.rank(symbol, intervals)
            can_extend = extended[1] - extended[0] >= least
            to_shorten = np.flatnonzero(~can_extend & (match_lengths > 0))
            intervals = np.where(can_extend, extended, intervals)
            match_lengths = match_lengths + can_extend
            lengths[positions], rows[positions] = match_lengths, intervals[0]
            intervals[:, to_shorten], match_lengths[to_shorten] = self._shorten(
                intervals.take(to_shorten, -1)
            )
            positions -= 1
            positions[to_shorten] += 1
        return lengths, rows

    def first_start(self, rows: np.ndarray) -> np.ndarray:
        """Return the earliest position of each match's first ``window`` symbols among the indexed symbols."""
        return self._first_starts[self._windows.rank(rows + 1) - 1]

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix that occurs more often than the match."""
        lengths = self._shared[0].ravel()[intervals].max(axis=0)
        parents = np.repeat([[0], [self._size]], len(lengths), axis=1)
        nonempty = lengths > 0
        for side, direction in enumerate((-1, 1)):
            parents[side, nonempty] = _find_nearest_below(
                self._shared, intervals[side, nonempty], lengths[nonempty], direction
            )
        return parents, lengths


def _assign_prefix_codes(depths: np.ndarray) -> np.ndarray:
    """Assign prefix codes for these leaf depths. Leaves come last in a level, so dropping them moves no other node."""
    codes = np.zeros(len(depths), np.int64)
    nodes = np.zeros(1, np.int64)
    for level in range(depths.max()):
        leaves = np.flatnonzero(depths == level + 1)
        children = np.concatenate([nodes, nodes | 1 << level])
        nodes, codes[leaves] = np.split(children, [len(children) - len(leaves)])
    return codes


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. Each zero is treated as a unique separator."""
    size = len(text)
    ranks = [np.where(text == 0, np.arange(size), text.astype(np.int64) + size)]
    num_distinct = 0
    while num_distinct < size:
        pairs = ranks[-1] * (2 * size) + np.roll(ranks[-1], -(1 << len(ranks) - 1))
        unique_pairs, next_ranks = np.unique(pairs, return_inverse=True)
        num_distinct = len(unique_pairs)
        ranks.append(next_ranks)
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks.pop()] = np.arange(size)
    lcp = np.zeros(size, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (
            rank[suffix_array[1:] + lcp[1:]] == rank[suffix_array[:-1] + lcp[1:]]
        ) * (1 << level)
    return suffix_array, lcp


def _build_range_min_tree(values: np.ndarray) -> list[np.ndarray]:
    """Build a range-minimum tree of zero-padded blocks, where each level holds the block minima of the previous one."""
    blocks = np.pad(values, (0, _FAN_OUT - len(values) % _FAN_OUT)).reshape(
        -1, _FAN_OUT
    )
    blocks = blocks.astype(np.min_scalar_type(values.max()))
    return (
        [blocks]
        if len(blocks) == 1
        else [blocks, *_build_range_min_tree(blocks.min(axis=1))]
    )


def _find_nearest_below(
    tree: list[np.ndarray], positions: np.ndarray, limits: np.ndarray, direction: int
) -> np.ndarray:
    """Find the nearest index with a value below the limit, searching in ``direction`` from each position inclusive."""
    block_ids, block_offsets = np.divmod(positions, _FAN_OUT)
    columns = np.arange(_FAN_OUT)[::direction]
    search_mask = (columns - np.arange(_FAN_OUT)[:, None]) * direction >= 0
    hits = (tree[0][block_ids][:, ::direction] < limits[:, None]) & search_mask[
        block_offsets
    ]
    misses = np.flatnonzero(~hits.any(axis=1))
    if len(misses):
        block_ids[misses] = _find_nearest_below(
            tree[1:], block_ids[misses] + direction, limits[misses], direction
        )
        hits[misses] = tree[0][block_ids[misses]][:, ::direction] < limits[misses, None]
    return block_ids * _FAN_OUT + columns[hits.argmax(axis=1)]
