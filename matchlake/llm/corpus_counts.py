"""Aggregate per-block hash counts into corpus-wide totals and return the totals to each block.

Hashes are range-partitioned across receivers and packed into one row per (sender, receiver) pair. With an all-to-all
shuffle, the row count would be quadratic in corpus size, and the receiver of a frequent hash would get a row from every
block. Tree aggregation avoids this: each receiver sums the rows of at most ``fan_in`` senders and forwards the partial
sums to receivers of narrower ranges. Totals propagate back along the same edges, so every group fits in a task
regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from matchlake.llm.arrays import sizes_to_offsets
from matchlake.llm.corpus import group_into_balanced_partitions, checkpoint_step

FAN_IN = 512
GROUPS_PER_TASK = 4
REQUEST_SCHEMA = "sender int, receiver int, hashes binary, counts binary"

_RESPONSE_SCHEMA = "sender int, receiver int, counts binary, known long"


class AggregationLevel(NamedTuple):
    """One level of the aggregation tree, with ``receivers`` nodes.

    Each sender owns one of ``ranges_before`` hash ranges, and each receiver one of ``ranges``. Both are numbered by
    corpus slice, then by hash range. A receiver's slice combines those of ``fan_in`` senders.
    """

    fan_in: int
    ranges_before: int
    ranges: int
    receivers: int

    def questions(
        self, sender: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build ``REQUEST_SCHEMA`` rows that report a sender's count per distinct hash and request the totals."""
        order, range_ids = self._by_owner(hashes)
        offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=self.ranges))
        hashes, counts, slice_id = (
            hashes[order],
            counts[order],
            sender // self.ranges_before // self.fan_in,
        )
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, sender, np.int32),
                "receiver": (slice_id * self.ranges + range_ids[offsets[:-1]]).astype(
                    np.int32
                ),
                "hashes": [
                    hashes[start:stop].tobytes() for start, stop in pairwise(offsets)
                ],
                "counts": [
                    compress_counts(counts[start:stop])
                    for start, stop in pairwise(offsets)
                ],
            }
        )

    def totals(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode each hash's total. ``hashes`` must have the same values and order used to build the requests."""
        totals = np.empty(len(hashes), np.int64)
        totals[self._by_owner(hashes)[0]] = _decode_counts(
            responses.sort_by("receiver")
        )
        return totals

    def _by_owner(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        range_ids = (hashes >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(self.ranges)), kind="stable"
        )
        return order, range_ids[order].view(np.int64)


def plan_aggregation_levels(
    num_blocks: int, min_shards: int, fan_in: int = FAN_IN
) -> Iterator[AggregationLevel]:
    """Yield the fewest levels that aggregate blocks with zero-based IDs into at least ``min_shards`` shards."""
    if fan_in < 2:
        raise ValueError("a receiver must take at least two senders")
    depth = next(n for n in count(1) if fan_in**n >= num_blocks)
    num_slices = max(num_blocks, 1)
    num_ranges = 1
    for levels_left in range(depth, 0, -1):
        level_fan_in = _ceil_root(num_slices, levels_left)
        fan_out = _ceil_root(math.ceil(min_shards / num_ranges), levels_left)
        num_slices = math.ceil(num_slices / level_fan_in)
        yield AggregationLevel(
            level_fan_in,
            num_ranges,
            num_ranges * fan_out,
            num_slices * num_ranges * fan_out,
        )
        num_ranges *= fan_out


def resolve_count_requests(
    questions: DataFrame, levels: Sequence[AggregationLevel]
) -> DataFrame:
    """Return a checkpointed (sender, receiver, counts, known) response for each first-level request.

    The ``known`` column sums to the number of distinct hashes with a positive total.
    """
    level, *next_levels = levels

    def group_by_node(df: DataFrame, node_col: str) -> GroupedData:
        return group_into_balanced_partitions(
            df, node_col, level.receivers, GROUPS_PER_TASK
        )

    if not next_levels:
        return checkpoint_step(
            group_by_node(questions, "receiver").applyInArrow(
                _build_responses, _RESPONSE_SCHEMA
            )
        )

    def forward_partial_sums(requests: pa.Table) -> pa.Table:
        sums = _AggregatedCounts(requests)
        return next_levels[0].questions(
            requests["receiver"][0].as_py(), sums.hashes, sums.counts
        )

    def propagate_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
        sums = _AggregatedCounts(requests)
        return sums.answers(
            next_levels[0].totals(sums.hashes, responses),
            responses["known"].to_numpy().sum(),
        )

    requests_df = checkpoint_step(questions)
    responses_df = resolve_count_requests(
        group_by_node(requests_df, "receiver").applyInArrow(
            forward_partial_sums, REQUEST_SCHEMA
        ),
        next_levels,
    )
    return checkpoint_step(
        group_by_node(requests_df, "receiver")
        .cogroup(group_by_node(responses_df, "sender"))
        .applyInArrow(propagate_totals, _RESPONSE_SCHEMA)
    )


def compress_counts(counts: np.ndarray) -> bytes:
    """Compress mostly small non-negative integers as byte planes, lowest first, omitting unused high planes."""
    byte_width = max(math.ceil(int(counts.max(initial=0)).bit_length() / 8), 1)
    planes = counts.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def decompressed(data: bytes) -> np.ndarray:
    """Decode the output of ``compress_counts``."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )


class _AggregatedCounts:
    """Distinct ``hashes`` and summed ``counts`` for one receiver's requests, independent of input row order."""

    def __init__(self, questions: pa.Table):
        self._questions = questions.sort_by("sender")
        packed_hashes = self._questions["hashes"].to_pylist()
        self._bounds = sizes_to_offsets([len(hashes) // 8 for hashes in packed_hashes])
        self._numbers, self.hashes = pd.factorize(
            np.frombuffer(b"".join(packed_hashes), np.uint64)
        )
        self.counts = np.bincount(
            self._numbers, _decode_counts(self._questions)
        ).astype(np.int64)

    def answers(self, totals: np.ndarray, num_known: int) -> pa.Table:
        """Build one response per request with the ``totals`` of its hashes. Only the first row holds ``num_known``."""
        counts = [
            compress_counts(totals[self._numbers[start:stop]])
            for start, stop in pairwise(self._bounds)
        ]
        routing_cols = {name: self._questions[name] for name in ("sender", "receiver")}
        return pa.table(
            {
                **routing_cols,
                "counts": counts,
                "known": np.pad([np.int64(num_known)], (0, len(counts) - 1)),
            }
        )


def _build_responses(questions: pa.Table) -> pa.Table:
    sums = _AggregatedCounts(questions)
    return sums.answers(sums.counts, np.count_nonzero(sums.counts))


def _decode_counts(table: pa.Table) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.int64), *map(decompressed, table["counts"].to_pylist())]
    )


def _ceil_root(value: int, degree: int) -> int:
    """Return the smallest integer ``root`` such that ``root**degree >= value``."""
    return next(
        root for root in count(int(value ** (1 / degree))) if root**degree >= value
    )
